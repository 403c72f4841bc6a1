"""Export jobs and the profiling job end to end.

Outputs go to the folder ``target``, or to a fresh one below the session's shared
folder if none is named; each job returns what it wrote, read back, so callers see
exactly what downstream jobs will read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlab.operators import cleaning, distributions, reports
from incidentlab.plans.eda import CORRELATION_MATRIX_SQL
from incidentlab.plans.sql_text import CLEAN_DIGEST_CTE, trim_sql
from incidentlab.sources import csv as csv_io
from incidentlab.sources.tables import INCIDENT_DIGEST, incident_digest, table_path
from incidentlab.sources.workspace import fresh_dir

# Declared types of the cleaned extract, used to read written CSV back.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("attacktype", T.StringType()),
        T.StructField("nkill", T.DoubleType()),
        T.StructField("nwound", T.DoubleType()),
        T.StructField("casualties", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("month", T.IntegerType()),
    ]
)

MATRIX_SCHEMA = "column_name string, casualties double, nkill double, nwound double"

# Reports with one row per year, month or category, or a single one.
SUMMARY_REPORTS = (
    "incidents_by_year", "casualties_by_year", "attack_type_distribution", "attacks_by_region", "max_casualties",
    "min_casualties", "attack_type_summary", "top_countries", "yearly_trend", "attacks_by_month",
)

# Report jobs of the profiling job that run at the same time.
REPORT_CONCURRENCY = 4


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_incidents(incident_digest(spark, data_dir))


def write_clean_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the cleaned extract as a CSV folder with a header (never overwriting) and read it back."""
    path = target or f"{fresh_dir(spark, 'write_clean_csv')}/clean"
    csv_io.write_csv(_clean(spark, data_dir), path)
    return csv_io.read_csv(spark, path, CLEAN_SCHEMA)


def _text_as_written(c: str) -> str:
    return f"nullif({trim_sql(c)}, '')"


WRITE_CLEAN_CSV_SQL = CLEAN_DIGEST_CTE + f"""
SELECT incident_id, year, {_text_as_written('date')} AS date, {_text_as_written('country')} AS country,
       {_text_as_written('region')} AS region, {_text_as_written('attacktype')} AS attacktype,
       nkill, nwound, casualties, {_text_as_written('source')} AS source, {_text_as_written('notes')} AS notes, month
FROM clean"""


def write_correlation_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the correlation matrix of the three counts as one labelled CSV, replacing an earlier one, and read it back."""
    path = target or f"{fresh_dir(spark, 'write_correlation_csv')}/correlation_matrix"
    matrix = distributions.correlation_matrix(_clean(spark, data_dir), distributions.MEASURES)
    csv_io.write_matrix_csv(matrix, path, distributions.MEASURES)
    return csv_io.read_csv(spark, path, MATRIX_SCHEMA)


WRITE_CORRELATION_CSV_SQL = f"""
SELECT col_x AS column_name,
       max(corr) FILTER (WHERE col_y = 'casualties') AS casualties,
       max(corr) FILTER (WHERE col_y = 'nkill') AS nkill,
       max(corr) FILTER (WHERE col_y = 'nwound') AS nwound
FROM ({CORRELATION_MATRIX_SQL}) m
GROUP BY col_x ORDER BY array_position(['casualties', 'nkill', 'nwound'], col_x)"""


def export_clean_by_year(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the cleaned extract as Parquet partitioned by year and read it back.

    A ``rebalance`` by year lets adaptive execution split a large year over
    several tasks and merge small ones, so files stay evenly sized.  The
    write replaces earlier output at the same path.
    """
    path = target or f"{fresh_dir(spark, 'export_clean_by_year')}/clean_by_year"
    clean = _clean(spark, data_dir)
    clean.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)
    return spark.read.parquet(path).select(*clean.columns)


EXPORT_CLEAN_BY_YEAR_SQL = CLEAN_DIGEST_CTE + "\nSELECT * FROM clean"


def profile_extract(extract: DataFrame, target: str) -> DataFrame:
    """Clean an incident extract and write every report about it to the folder ``target``.

    ``target`` gets ``clean`` (CSV; the job fails if it exists), ``correlation_matrix``
    (one labelled CSV, replaced) and ``reports/<name>`` (Parquet, replaced).  Returns the
    cleaned rows.  While the job runs they are kept on disk, so the extract is read and cleaned
    once; only the columns that reports count are cached in memory, not the long notes.
    Reports are independent Spark jobs and run a few at a time.
    """
    whole = cleaning.clean_incidents(extract).persist(StorageLevel.DISK_ONLY)
    clean = whole.drop("notes", "source", "date")
    try:
        csv_io.write_csv(whole, f"{target}/clean")
        clean.persist(StorageLevel.MEMORY_AND_DISK)
        matrix = distributions.correlation_matrix(clean).persist(StorageLevel.MEMORY_AND_DISK)
        tables = {name: getattr(reports, name)(clean) for name in SUMMARY_REPORTS} | {
            "describe_columns": reports.describe_columns(whole, [c for c in whole.columns if c != "month"]),
            "sort_rows": reports.sort_rows(whole, "casualties", descending=True, tie_break=["incident_id"]),
            "histogram": distributions.histogram(clean),
            "density_curve": distributions.density_curve(clean),
            "value_counts": distributions.value_counts(clean),
            "box_stats": distributions.box_stats(clean),
            "iqr_outliers": distributions.iqr_outliers(clean),
            "correlation_matrix": matrix,
        }
        with ThreadPoolExecutor(max_workers=REPORT_CONCURRENCY) as pool:
            writes = [pool.submit(t.write.mode("overwrite").parquet, f"{target}/reports/{name}") for name, t in tables.items()]
            writes.append(pool.submit(csv_io.write_matrix_csv, matrix, f"{target}/correlation_matrix", distributions.MEASURES))
            for done in writes:
                done.result()
        matrix.unpersist()
    finally:
        clean.unpersist()
        whole.unpersist()
    return whole


def profile_csv_extract(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Profile an extract delivered as CSV; returns the summary reports as written.

    One row per report, report row and value column: ``report, item, measure, value``,
    where ``item`` is the year, month, attack type, region or country of the row.
    """
    profile_extract(csv_io.read_csv(spark, path, csv_io.DIGEST_SCHEMA), target)
    parts = []
    for name in SUMMARY_REPORTS:
        table = spark.read.parquet(f"{target}/reports/{name}")
        item, values = (table.columns[0], table.columns[1:]) if len(table.columns) > 1 else (None, table.columns)
        cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in values])
        key = F.col(item) if item else F.lit(None)
        parts.append(table.select(F.lit(name).alias("report"), key.cast("string").alias("item"), F.inline(cells)))
    return reduce(DataFrame.unionByName, parts)


def eda_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiling job over the standard extract: all reports written, the cleaned rows returned."""
    extract = spark.read.schema(csv_io.DIGEST_SCHEMA).parquet(table_path(data_dir, INCIDENT_DIGEST))
    return profile_extract(extract, fresh_dir(spark, "eda_report_job"))


EDA_REPORT_JOB_SQL = EXPORT_CLEAN_BY_YEAR_SQL
