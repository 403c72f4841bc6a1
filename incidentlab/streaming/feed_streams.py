"""Structured Streaming jobs over the incident feed and the revision stream.

Sources are folders that receive Parquet files as data arrives (one or more
files per delivery).  Every query keeps a checkpoint folder, so stopping and
restarting it resumes where it stopped without losing or repeating rows:

* append-only results go to Parquet file sinks, whose commit log makes each
  micro-batch visible exactly once;
* "first row per key" results and running aggregates are written per
  micro-batch with ``foreachBatch`` into ``batch=<id>`` folders.  A replayed
  batch overwrites its own folder; for aggregates the current state is the
  latest row of every key.

Everything runs in the JVM: state lives in Spark's state store and no Python
worker is involved.

Parsing and validation are the batch functions of ``incidentlab.sources.feed``,
so the stream and the batch ingest agree line for line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from incidentlab.functions.parsing import utc_date
from incidentlab.sources import feed as feed_source

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("raw_line", T.StringType()),
    ]
)

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("eventid", T.LongType()),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("nkill", T.DoubleType()),
        T.StructField("nwound", T.DoubleType()),
        T.StructField("success", T.IntegerType()),
        T.StructField("retracted", T.BooleanType()),
        T.StructField("editor_note", T.StringType()),
    ]
)

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("eventid", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("country_txt", T.StringType()),
        T.StructField("region_txt", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("attacktype1_txt", T.StringType()),
        T.StructField("weaptype1_txt", T.StringType()),
        T.StructField("nkill", T.LongType()),
        T.StructField("nwound", T.LongType()),
        T.StructField("success", T.IntegerType()),
        T.StructField("summary", T.StringType()),
    ]
)


# --------------------------------------------------------------------------- sources


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw feed lines as they land, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def read_revision_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Revision rows as they land."""
    reader = spark.readStream.schema(REVISION_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


# --------------------------------------------------------------------------- first row per key

FIRST_SEEN = "_first_seen"
LAST_SEEN = "_last_seen"


def first_per_key(stream: DataFrame, key: str, order_col: str = "feed_id") -> DataFrame:
    """Running first row of every key: the row with the smallest ``order_col``.

    A streaming aggregation (run in update mode) keeps, per key, the
    earliest row and the micro-batch times at which the key was first and
    last seen.  A key whose first and last sighting are the same micro-batch
    is new in that batch; ``write_first_rows`` passes on exactly those rows,
    so every key is passed on once, with its smallest ``order_col`` among the
    rows of its first micro-batch.  ``min_by`` is a partial aggregate and the
    micro-batch time is fixed per batch (and kept on replay), so the result is
    the same whatever the partitioning or a restart.
    """
    columns = [c for c in stream.columns if c != key]
    seen = stream.withColumn("_seen", F.current_timestamp())
    return seen.groupBy(key).agg(
        F.min_by(F.struct(*columns), F.col(order_col)).alias("row"),
        F.min("_seen").alias(FIRST_SEEN),
        F.max("_seen").alias(LAST_SEEN),
    )


def write_first_rows(
    firsts: DataFrame,
    key: str,
    table_dir: str,
    checkpoint_dir: str,
    transform=None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append the rows of keys first seen in each micro-batch to a Parquet table.

    Each micro-batch is written to its own ``batch=<id>`` folder and a replayed
    batch overwrites it, so output is exactly once.  ``transform`` (a
    DataFrame -> DataFrame function) is applied to the new rows first.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter(F.col(FIRST_SEEN) == F.col(LAST_SEEN)).select(key, "row.*")
        if transform is not None:
            new = transform(new)
        new.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    writer = (
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(writer, firsts.sparkSession, state_partitions)


def valid_feed_stream(raw: DataFrame) -> DataFrame:
    """Parsed valid lines of a raw feed stream, repeats not yet removed."""
    return feed_source.valid_lines(feed_source.parse_feed_lines(raw))


def first_valid_lines(raw: DataFrame) -> DataFrame:
    """Running first delivery of every distinct valid line (write with ``write_first_rows``)."""
    return first_per_key(valid_feed_stream(raw), "raw_line")


# --------------------------------------------------------------------------- sinks

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _start(writer, spark: SparkSession, state_partitions: int | None, path: str | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` fixes its number of state partitions.

    A stateful query takes its partition count from the session when it first
    starts and keeps it in its checkpoint for life, so it should match the
    expected state size rather than whatever the session happens to use.  The
    query copies the session's settings when it starts; the session's own
    value is restored straight after.
    """
    if state_partitions is None:
        return writer.start(path) if path else writer.start()
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start(path) if path else writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)



def append_to_table(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table; the sink's commit log gives exactly-once output."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(writer, stream.sparkSession, state_partitions, table_dir)


def upsert_changes(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write the rows an aggregation changed in each micro-batch to a change table.

    Each micro-batch lands in its own ``batch=<id>`` folder, overwritten if
    the batch is replayed after a failure; ``current_state`` reads the latest
    row of every key.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start(writer, stream.sparkSession, state_partitions)


def current_state(spark: SparkSession, table_dir: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Latest row of every key in a change table written by ``upsert_changes``."""
    data_schema = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    changes = spark.read.schema(data_schema).parquet(table_dir)
    values = [f.name for f in schema.fields if f.name not in keys]
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.col("batch")).alias("v"))
        .select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
    )


# --------------------------------------------------------------------------- jobs


def ingest_stream(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Running first delivery of every valid line, and every invalid line with its reason."""
    parsed = feed_source.parse_feed_lines(raw)
    return first_per_key(feed_source.valid_lines(parsed), "raw_line"), feed_source.invalid_lines(parsed)


def drop_line_text(rows: DataFrame) -> DataFrame:
    return rows.select(*PARSED_SCHEMA.fieldNames())


def counts_by_year(raw: DataFrame) -> DataFrame:
    """Running count of distinct valid lines per event year."""
    lines = valid_feed_stream(raw).dropDuplicates(["raw_line"])
    return lines.groupBy(F.year("event_date").alias("year")).agg(F.count(F.lit(1)).alias("incidents"))


COUNTS_BY_YEAR_SCHEMA = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("incidents", T.LongType())]
)


def daily_counts_by_region(raw: DataFrame) -> DataFrame:
    """Running incident count and killed total per (event date, region); late lines still count."""
    lines = valid_feed_stream(raw).dropDuplicates(["raw_line"])
    return lines.groupBy("event_date", "region_txt").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum(F.coalesce(F.col("nkill"), F.lit(0))).cast("long").alias("killed")
    )


DAILY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("region_txt", T.StringType()),
        T.StructField("incidents", T.LongType()),
        T.StructField("killed", T.LongType()),
    ]
)


def windowed_counts(raw: DataFrame, watermark: str = "7 days", window: str = "1 day") -> DataFrame:
    """Daily counts per region with an event-time watermark.

    Lines whose event date is older than the watermark are dropped; each
    day's row is emitted once, when the watermark passes the end of the day.
    """
    lines = (
        valid_feed_stream(raw)
        # Midnight UTC whatever the session's zone, because windows are aligned to UTC.
        .withColumn("event_ts", F.timestamp_seconds(F.unix_date("event_date") * F.lit(86_400).cast("long")))
        .withWatermark("event_ts", watermark)
        .dropDuplicatesWithinWatermark(["raw_line"])
    )
    return lines.groupBy(F.window("event_ts", window).alias("w"), "region_txt").agg(
        F.count(F.lit(1)).alias("incidents"), F.sum(F.coalesce(F.col("nkill"), F.lit(0))).cast("long").alias("killed")
    ).select(
        F.date_from_unix_date((F.unix_seconds("w.start") / 86_400).cast("int")).alias("event_date"),
        "region_txt",
        "incidents",
        "killed",
    )


def late_lines(rows: DataFrame, days: int = 7) -> DataFrame:
    """Of parsed first deliveries, those arriving more than ``days`` days after the incident."""
    days_late = F.datediff(utc_date("received_at"), F.col("event_date"))
    return rows.withColumn("days_late", days_late.cast("int")).filter(F.col("days_late") > days).select(
        "feed_id", "eventid", "event_date", "received_at", "days_late"
    )


def dedupe_feed(raw: DataFrame) -> DataFrame:
    """Running first valid line of every eventid (write with ``write_first_rows``)."""
    return first_per_key(valid_feed_stream(raw).drop("raw_line"), "eventid")


def revision_state(revisions: DataFrame) -> DataFrame:
    """Latest corrected values per incident, whatever order revisions arrive in."""
    order = F.struct("revised_at", "revision_id")

    def last_set(c: str):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    return (
        revisions.dropDuplicates(["revision_id"])
        .groupBy("eventid")
        .agg(
            last_set("nkill").alias("nkill"),
            last_set("nwound").alias("nwound"),
            last_set("success").alias("success"),
            F.max_by("retracted", order).alias("retracted"),
            F.count(F.lit(1)).alias("revision_count"),
            F.max("revised_at").alias("last_revised_at"),
        )
    )


REVISION_STATE_SCHEMA = T.StructType(
    [
        T.StructField("eventid", T.LongType()),
        T.StructField("nkill", T.DoubleType()),
        T.StructField("nwound", T.DoubleType()),
        T.StructField("success", T.IntegerType()),
        T.StructField("retracted", T.BooleanType()),
        T.StructField("revision_count", T.LongType()),
        T.StructField("last_revised_at", T.TimestampType()),
    ]
)
