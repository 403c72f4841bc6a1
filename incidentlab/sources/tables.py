"""Standard incident tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENT_RECORDS = "incident_records"
INCIDENT_DIGEST = "incident_digest"
COUNTRY_LOOKUP = "country_lookup"
INCIDENT_REVISIONS = "incident_revisions"
INCIDENT_FEED = "incident_feed"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one standard table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))


def incident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INCIDENT_RECORDS)


def incident_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INCIDENT_DIGEST)


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTRY_LOOKUP)


def incident_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INCIDENT_REVISIONS)


def incident_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INCIDENT_FEED)
