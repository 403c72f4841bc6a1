"""Parsing and validation of raw feed lines."""

from __future__ import annotations

import datetime

from incidentlab.sources import feed

# Made-up feed lines for the test, including malformed ones.
LINES = [
    (1, '20240101005000000,2024-01-01,Aland,North,Town,Bombing,Explosives,0,4,1,Short note.'),
    (2, '20240101005000001,2024-01-01,Aland,North,"Town, Old",Arson,Fire,,,,"He said ""go""\nand left"'),
    (3, '20240101005000002,2024-01-01,Aland,North,Town,Bombing,Explosives,0,4,1'),
    (4, '20240101005000003,2024-02-30,Aland,North,Town,Bombing,Explosives,0,4,1,x'),
    (5, '20240101005000004,2024-01-01,Aland,North,Town,Bombing,Explosives,-1,4,1,x'),
    (6, '20240101005000005,2024-01-01,Aland,North,Town,Bombing,Explosives,0,4,2,x'),
    (7, 'abc,2024-01-01,Aland,North,Town,Bombing,Explosives,0,4,1,x'),
    (8, '20240101005000006,2024-01-01,Aland,North,"Town,Bombing,Explosives,0,4,1,x'),
    (9, ''),
    (10, '20240101005000000,2024-01-01,Aland,North,Town,Bombing,Explosives,0,4,1,Short note.'),
]


def _feed(spark):
    ts = datetime.datetime(2024, 1, 2)
    return spark.createDataFrame(
        [(i, ts, "desk", line) for i, line in LINES], "feed_id long, received_at timestamp, channel string, raw_line string"
    )


def test_reasons_and_values(spark):
    parsed = {r.feed_id: r for r in feed.parse_feed_lines(_feed(spark)).collect()}
    assert parsed[1].reason is None and parsed[1].nkill == 0 and parsed[1].summary == "Short note."
    two = parsed[2]
    assert two.reason is None and two.city == "Town, Old" and two.summary == 'He said "go"\nand left'
    assert (two.nkill, two.nwound, two.success) == (None, None, None)
    assert parsed[3].reason == "field_count"
    assert parsed[4].reason == "bad_date"
    assert parsed[5].reason == "bad_count"
    assert parsed[6].reason == "bad_success"
    assert parsed[7].reason == "bad_eventid"
    assert parsed[8].reason == "bad_quoting"
    assert parsed[9].reason == "field_count"


def test_repeats_keep_first_delivery(spark):
    valid, invalid = feed.ingest_feed(_feed(spark))
    ids = sorted(r.feed_id for r in valid.collect())
    assert ids == [1, 2]
    assert invalid.count() == 7
