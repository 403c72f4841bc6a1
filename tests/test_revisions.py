"""Applying corrections: order by revision time, last value set wins, copies count once."""

from __future__ import annotations

import datetime

from incidentlab.plans.feed import latest_changes, latest_revision_state

SCHEMA = (
    "revision_id long, eventid long, revised_at timestamp, batch_no int, nkill double, nwound double, "
    "success int, retracted boolean, editor_note string"
)


def _t(day: int) -> datetime.datetime:
    return datetime.datetime(2022, 1, day)


def test_last_set_value_wins_whatever_the_arrival_batch(spark):
    rows = [
        (1, 7, _t(1), 0, 1.0, None, 1, False, None),
        (3, 7, _t(3), 0, None, 4.0, None, True, None),
        (2, 7, _t(2), 5, 2.0, 3.0, 0, False, "late batch"),
        (2, 7, _t(2), 5, 2.0, 3.0, 0, False, "late batch"),
        (5, 8, _t(4), 1, None, None, None, False, None),
        (4, 8, _t(4), 1, 9.0, None, None, True, None),
    ]
    state = {r.eventid: r for r in latest_revision_state(spark.createDataFrame(rows, SCHEMA)).collect()}
    a, b = state[7], state[8]
    assert (a.rev_nkill, a.rev_nwound, a.rev_success, a.retracted, a.revision_count) == (2.0, 4.0, 0, True, 3)
    assert a.last_revised_at == _t(3)
    assert (b.rev_nkill, b.retracted, b.revision_count) == (9.0, False, 2)


def test_applying_again_changes_nothing(spark):
    rows = [(1, 7, _t(1), 0, 1.0, None, 1, False, None), (2, 7, _t(2), 0, None, 2.0, None, False, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    once = sorted(tuple(r) for r in latest_revision_state(df).collect())
    twice = sorted(tuple(r) for r in latest_revision_state(df.unionAll(df)).collect())
    assert once == twice


def test_later_lines_and_corrections_win_field_by_field(spark):
    revisions = spark.createDataFrame(
        [(1, 7, _t(2), 0, 1.0, None, 0, True, None), (2, 7, _t(4), 0, None, 5.0, None, False, None)], SCHEMA
    )
    lines = spark.createDataFrame(
        [(9, _t(2), 7, None, "A", "Bombing", 3, None, None), (8, _t(3), 8, None, None, None, None, None, None)],
        "feed_id long, received_at timestamp, eventid long, event_date date, country_txt string, attacktype1_txt string, "
        "nkill long, nwound long, success int",
    )
    state = {r.eventid: r for r in latest_changes(revisions, lines).collect()}
    a, b = state[7], state[8]
    # At equal times the correction comes first, so the line's count wins.
    assert (a.new_nkill, a.new_nwound, a.new_success, a.new_retracted) == (3.0, 5.0, 0, False)
    assert (a.new_attacktype1_txt, a.new_line.country_txt, a.last_changed_at) == ("Bombing", "A", _t(4))
    assert b.new_nkill is None and b.new_retracted is None and b.new_line is not None
