"""Writing jobs run twice on one target: refused, replaced or appended as each promises."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from incidentlab.plans import exports, feed, records, training
from incidentlab.sources.tables import incident_feed


def _target() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="target-"), "out")


def test_clean_csv_is_never_overwritten(spark, small_dir):
    target = _target()
    exports.write_clean_csv(spark, small_dir, target)
    before = sorted(os.listdir(target))
    with pytest.raises(AnalysisException):
        exports.write_clean_csv(spark, small_dir, target)
    assert sorted(os.listdir(target)) == before


@pytest.mark.parametrize(
    "job",
    [
        exports.write_correlation_csv,
        exports.export_clean_by_year,
        feed.upsert_feed_into_records,
        feed.merge_revisions,
        records.quarantine_invalid_records,
        training.feature_table_export,
    ],
)
def test_earlier_output_is_replaced(spark, small_dir, job):
    target = _target()
    first = job(spark, small_dir, target).agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(30,0)"))).first()
    again = job(spark, small_dir, target)
    assert again.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(30,0)"))).first() == first
    assert all(target in path for path in again.inputFiles())


def test_feed_lines_are_appended_once(spark, small_dir):
    target, lines = _target(), incident_feed(spark, small_dir)
    at_once = feed.ingest_csv_feed(spark, small_dir, target).collect()
    again = feed.ingest_csv_feed(spark, small_dir, target)
    assert len(at_once) == again.count() and again.columns[0] == "feed_id"

    target = _target()
    middle = lines.agg(F.median("feed_id")).first()[0]
    part = feed.ingest_feed_lines(lines.where(F.col("feed_id") <= middle), target).count()
    in_parts = feed.ingest_feed_lines(lines.where(F.col("feed_id") > middle), target)
    assert 0 < part < len(at_once) and {r.feed_id for r in in_parts.collect()} == {r.feed_id for r in at_once}
    assert spark.read.parquet(f"{target}/quarantine/*").count() == feed.feed_source.ingest_feed(lines)[1].count()
