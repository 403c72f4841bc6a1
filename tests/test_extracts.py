"""The lasting incident table: loaded in parts, in any order, with lines that do not fit."""

from __future__ import annotations

import csv
import os
import tempfile

from pyspark.sql import Observation
from pyspark.sql import functions as F

from incidentlab.plans import extracts
from incidentlab.sources.batches import BatchStore


def _row(eventid, **values) -> list[str]:
    return [str(values.get(c, "")) if c != "eventid" else str(eventid) for c in extracts.COLUMNS]


def _deliver(folder: str, name: str, rows: list[list[str]]) -> None:
    with open(os.path.join(folder, name), "w", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows([list(extracts.COLUMNS), *rows])


# Made-up deliveries for the test, with repeats and lines that do not fit.
FIRST = [
    _row(1, city="  Old\nTown ", nkill=" 3.0 ", success="1", ingested_at="2001-02-03 04:05:06.123456+00:00", latitude="1.0000000000000002"),
    _row(2, summary='said "no", twice', nkill="n/a", property="-9", iyear="x"),
    _row(2, summary='said "no", twice', nkill="n/a", property="-9", iyear="x"),
    ["3", "too", "short"],
    _row("none"),
]
SECOND = [_row(1, city="Old\nTown", nkill="3", success="1", ingested_at="2001-02-03 04:05:06.123456+00:00", latitude="1.0000000000000002"), _row(4), [*_row(5), "too long"]]


def _content(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_loading_in_parts_and_at_once_agree(spark):
    folder, target, other = (tempfile.mkdtemp(prefix="extracts-") for _ in range(3))
    _deliver(folder, "a [1].csv", FIRST)
    table = extracts.load_extracts(spark, folder, target)
    assert [r.eventid for r in table.orderBy("eventid").collect()] == [1, 2]
    one, two = table.orderBy("eventid").collect()
    assert (one.city, one.nkill, one.success, one.latitude, one.provstate) == ("Old\nTown", 3.0, 1, 1.0000000000000002, None)
    assert one.ingested_at.microsecond == 123456
    assert (two.summary, two.nkill, two.property, two.iyear) == ('said "no", twice', None, -9, None)

    _deliver(folder, "b.csv", SECOND)
    in_parts = extracts.load_extracts(spark, folder, target)
    files = spark.read.parquet(f"{target}/log/*").count()
    assert _content(extracts.load_extracts(spark, folder, target)) == _content(in_parts)
    assert spark.read.parquet(f"{target}/log/*").count() == files == 2
    assert _content(extracts.load_extracts(spark, folder, other)) == _content(in_parts) and in_parts.count() == 3
    for place in (target, other):
        unfit = extracts.unfit_lines(spark, place).collect()
        assert sorted((os.path.basename(r.file), r.record.split(",")[0]) for r in unfit) == [("a [1].csv", "3"), ("a [1].csv", "none"), ("b.csv", "5")]


def test_a_stopped_load_leaves_no_rows(spark):
    folder, target = (tempfile.mkdtemp(prefix="extracts-") for _ in range(2))
    _deliver(folder, "a.csv", FIRST)
    spark.createDataFrame([], extracts.SCHEMAS["incidents"]).write.parquet(f"{target}/incidents/stopped")
    assert extracts.load_extracts(spark, folder, target).count() == 2


def test_records_are_parsed_once_and_read_again_only_for_unfit_ones(spark, monkeypatch):
    folder, target = (tempfile.mkdtemp(prefix="extracts-") for _ in range(2))
    plans, append = {}, BatchStore.append

    def watched(store, tables, entries):
        append(store, tables, entries)
        for name, rows in tables.items():
            plans[name] = (rows() if callable(rows) else rows)._jdf.queryExecution().optimizedPlan().toString()

    monkeypatch.setattr(BatchStore, "append", watched)
    _deliver(folder, "a.csv", [_row(1), _row(1), _row(2)])
    assert extracts.load_extracts(spark, folder, target).count() == 2
    assert plans["incidents"].count("from_csv(") == 1
    assert "from_csv(" not in plans["unfit_lines"]
    assert extracts.unfit_lines(spark, target).count() == 0

    # Made-up deliveries: without any record that fits, without any record, and with the same unfit record twice.
    _deliver(folder, "b.csv", [["3", "too", "short"]])
    assert extracts.load_extracts(spark, folder, target).count() == 2
    _deliver(folder, "c.csv", [])
    assert extracts.load_extracts(spark, folder, target).count() == 2
    _deliver(folder, "d.csv", [["4", "short"], ["4", "short"], _row("")])
    assert extracts.load_extracts(spark, folder, target).count() == 2
    unfit = [(os.path.basename(r.file), r.record.rstrip(",")) for r in extracts.unfit_lines(spark, target).collect()]
    assert sorted(unfit) == [("b.csv", "3,too,short"), ("d.csv", ""), ("d.csv", "4,short"), ("d.csv", "4,short")]


def test_lost_counts_are_not_taken_for_zero(spark):
    def counted(limit: int) -> Observation:
        counts = Observation()
        rows = spark.range(10).observe(counts, F.count_if(F.col("id") >= limit).alias("large")).where("id < 0")
        rows.join(spark.range(5).hint("merge"), "id").groupBy("id").count().collect()
        return counts

    # Nothing comes of the counted rows, so Spark drops their step once it has run.
    assert extracts.any_counted(counted(5), "large")
    kept = Observation()
    spark.range(10).observe(kept, F.count_if(F.col("id") >= 10).alias("large")).collect()
    assert not extracts.any_counted(kept, "large")
