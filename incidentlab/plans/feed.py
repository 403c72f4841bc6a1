"""Batch jobs over the raw incident feed and the revision stream.

Tables that are "updated" (records merged with the feed, state merged with
revisions) are written as a complete new snapshot below the session's shared
folder.  A snapshot is a deterministic function of its inputs, so running a
merge again gives the same table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions.parsing import parse_decimal, parse_int
from incidentlab.operators import features, models, quality
from incidentlab.operators.features import CATEGORY_COLUMNS, FEATURES
from incidentlab.plans import training
from incidentlab.plans.sql_text import decimal_sql, int_sql, trim_sql
from incidentlab.sources import feed as feed_source
from incidentlab.sources.batches import BatchStore
from incidentlab.sources.tables import country_lookup, incident_feed, incident_records, incident_revisions
from incidentlab.sources.workspace import fresh_dir

# --------------------------------------------------------------------------- ingest


INGESTED = {
    "incidents": "feed_id long, received_at timestamp, eventid long, event_date date, country_txt string, region_txt string, "
    "city string, attacktype1_txt string, weaptype1_txt string, nkill long, nwound long, success int, summary string, line string",
    "quarantine": "feed_id long, received_at timestamp, raw_line string, reason string",
}


def ingest_feed_lines(lines: DataFrame, target: str) -> DataFrame:
    """Add the feed lines that ``target`` does not hold yet; returns all valid rows in it.

    Valid lines are appended to the incident table, once each however often and in
    however many runs they arrive; what was ingested first stays.  Invalid lines are appended to
    the quarantine table with their reason, once per ``feed_id``.
    """
    spark = lines.sparkSession
    store = BatchStore(spark, target, INGESTED)
    parsed = feed_source.parse_feed_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = feed_source.valid_lines(parsed).withColumn("line", F.sha2("raw_line", 256))
        known = store.read("incidents").select("line")
        firsts = feed_source.first_delivery(valid, "line").join(known, "line", "left_anti")
        invalid = feed_source.invalid_lines(parsed).join(store.read("quarantine").select("feed_id"), "feed_id", "left_anti")
        run = lines.agg(F.concat_ws(" to ", F.min("feed_id"), F.max("feed_id")).alias("entry"))
        store.append({"incidents": firsts.select(*feed_source.PARSED_COLUMNS, "line"), "quarantine": invalid}, run)
    finally:
        parsed.unpersist()
    return store.read("incidents").drop("line")


def ingest_csv_feed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Parse the feed, keep each valid line once, set invalid lines aside.

    Both go to ``target``, or to a fresh folder if none is named.
    """
    return ingest_feed_lines(incident_feed(spark, data_dir), target or fresh_dir(spark, "ingest_csv_feed"))


_FIELD = feed_source.FIELD_PATTERN.replace("'", "''")

# Feed lines split and checked with the same rules as the Spark parser.
FEED_PARSED_CTE = f"""
WITH lines AS (
  SELECT feed_id, received_at, raw_line,
         regexp_full_match(raw_line, '(?s)(?:{_FIELD})(?:,(?:{_FIELD}))*') AS well_formed
  FROM incident_feed
),
split AS (
  SELECT *, CASE WHEN well_formed THEN regexp_extract_all(raw_line, '(?:^|,)({_FIELD})', 1) END AS raw_fields
  FROM lines
),
fields AS (
  SELECT *, list_transform(raw_fields, lambda f:
           nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, '')) AS f
  FROM split
),
parsed AS (
  SELECT feed_id, received_at, raw_line,
         CASE WHEN NOT well_formed THEN 'bad_quoting'
              WHEN len(f) <> 11 THEN 'field_count'
              WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '[0-9]{{1,18}}') THEN 'bad_eventid'
              WHEN f[2] IS NULL OR NOT regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   OR try_strptime(f[2], '%Y-%m-%d') IS NULL THEN 'bad_date'
              WHEN (f[8] IS NOT NULL AND NOT regexp_full_match(f[8], '[0-9]+'))
                   OR (f[9] IS NOT NULL AND NOT regexp_full_match(f[9], '[0-9]+')) THEN 'bad_count'
              WHEN f[10] IS NOT NULL AND f[10] NOT IN ('0', '1') THEN 'bad_success'
         END AS reason,
         f
  FROM fields
),
valid AS (
  SELECT feed_id, received_at, raw_line,
         TRY_CAST(f[1] AS BIGINT) AS eventid, CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) AS event_date,
         f[3] AS country_txt, f[4] AS region_txt, f[5] AS city, f[6] AS attacktype1_txt, f[7] AS weaptype1_txt,
         TRY_CAST(f[8] AS BIGINT) AS nkill, TRY_CAST(f[9] AS BIGINT) AS nwound, TRY_CAST(f[10] AS INTEGER) AS success,
         f[11] AS summary
  FROM parsed WHERE reason IS NULL
),
ingested AS (
  SELECT * EXCLUDE (raw_line) FROM valid
  QUALIFY row_number() OVER (PARTITION BY raw_line ORDER BY feed_id) = 1
)"""

INGEST_CSV_FEED_SQL = FEED_PARSED_CTE + "\nSELECT * FROM ingested"


# --------------------------------------------------------------------------- upsert


def upsert_feed_into_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge valid feed lines into the records: new incidents inserted, known ones updated.

    Per incident the feed line received last (then largest feed_id) wins and
    replaces the carried fields, NULLs included.  The merged table replaces an
    earlier one at ``target`` (a fresh folder if none is named) and is read back.
    """
    base = quality.one_per_key(
        incident_records(spark, data_dir),
        "eventid",
        ["iyear", "imonth", "iday", "country_txt", "region_txt", "city", "attacktype1_txt", "weaptype1_txt",
         "nkill", "nwound", "success", "summary"],
    )
    valid, _ = feed_source.ingest_feed(incident_feed(spark, data_dir))
    carried = ["country_txt", "region_txt", "city", "attacktype1_txt", "weaptype1_txt", "summary"]
    winner = (
        valid.groupBy("eventid")
        .agg(
            F.max_by(
                F.struct("feed_id", "event_date", *carried, "nkill", "nwound", "success"),
                F.struct("received_at", "feed_id"),
            ).alias("w")
        )
        .select("eventid", "w.*")
    )
    b, w = base.alias("b"), winner.alias("w")
    has_feed = F.col("w.feed_id").isNotNull()

    def pick(name: str, feed_value) -> F.Column:
        return F.when(has_feed, feed_value).otherwise(F.col(f"b.{name}"))

    merged = b.join(w, F.col("b.eventid") == F.col("w.eventid"), "full_outer").select(
        F.coalesce(F.col("b.eventid"), F.col("w.eventid")).alias("eventid"),
        F.coalesce(F.col("b.iyear"), F.year("w.event_date")).alias("iyear"),
        F.coalesce(F.col("b.imonth"), F.month("w.event_date")).alias("imonth"),
        F.when(F.col("b.eventid").isNotNull(), F.col("b.iday")).otherwise(F.dayofmonth("w.event_date")).alias("iday"),
        *[pick(c, F.col(f"w.{c}")).alias(c) for c in carried[:-1]],
        pick("nkill", F.col("w.nkill").cast("string")).alias("nkill"),
        pick("nwound", F.col("w.nwound").cast("string")).alias("nwound"),
        pick("success", F.col("w.success").cast("string")).alias("success"),
        pick("summary", F.col("w.summary")).alias("summary"),
        F.col("w.feed_id").alias("updated_by_feed_id"),
    )
    out = target or f"{fresh_dir(spark, 'upsert_feed_into_records')}/records"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


UPSERT_FEED_INTO_RECORDS_SQL = FEED_PARSED_CTE + """,
winner AS (
  SELECT * FROM ingested
  QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY received_at DESC, feed_id DESC) = 1
),
base AS (SELECT DISTINCT ON (eventid) * FROM incident_records ORDER BY eventid)
SELECT coalesce(b.eventid, w.eventid) AS eventid,
       coalesce(b.iyear, CAST(year(w.event_date) AS INTEGER)) AS iyear,
       coalesce(b.imonth, CAST(month(w.event_date) AS INTEGER)) AS imonth,
       CASE WHEN b.eventid IS NOT NULL THEN b.iday ELSE CAST(day(w.event_date) AS INTEGER) END AS iday,
       CASE WHEN w.feed_id IS NOT NULL THEN w.country_txt ELSE b.country_txt END AS country_txt,
       CASE WHEN w.feed_id IS NOT NULL THEN w.region_txt ELSE b.region_txt END AS region_txt,
       CASE WHEN w.feed_id IS NOT NULL THEN w.city ELSE b.city END AS city,
       CASE WHEN w.feed_id IS NOT NULL THEN w.attacktype1_txt ELSE b.attacktype1_txt END AS attacktype1_txt,
       CASE WHEN w.feed_id IS NOT NULL THEN w.weaptype1_txt ELSE b.weaptype1_txt END AS weaptype1_txt,
       CASE WHEN w.feed_id IS NOT NULL THEN CAST(w.nkill AS VARCHAR) ELSE b.nkill END AS nkill,
       CASE WHEN w.feed_id IS NOT NULL THEN CAST(w.nwound AS VARCHAR) ELSE b.nwound END AS nwound,
       CASE WHEN w.feed_id IS NOT NULL THEN CAST(w.success AS VARCHAR) ELSE b.success END AS success,
       CASE WHEN w.feed_id IS NOT NULL THEN w.summary ELSE b.summary END AS summary,
       w.feed_id AS updated_by_feed_id
FROM base b FULL OUTER JOIN winner w ON b.eventid = w.eventid"""


# --------------------------------------------------------------------------- revisions


def latest_revision_state(revisions: DataFrame) -> DataFrame:
    """Per incident: last non-NULL value of each corrected field, retraction, count, time.

    Revisions are ordered by ``revised_at`` then ``revision_id`` whatever
    batch delivered them; a revision delivered twice (an exact copy) counts
    once.  Every
    value is a ``max_by`` partial aggregate, so an incident with very many
    revisions is reduced on each partition before the shuffle.
    """
    order = F.struct("revised_at", "revision_id")

    def last_set(c: str) -> F.Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    return (
        revisions.select("eventid", "revision_id", "revised_at", "nkill", "nwound", "success", "retracted")
        .distinct()
        .groupBy("eventid")
        .agg(
            last_set("nkill").alias("rev_nkill"),
            last_set("nwound").alias("rev_nwound"),
            last_set("success").alias("rev_success"),
            F.max_by("retracted", order).alias("retracted"),
            F.count(F.lit(1)).alias("revision_count"),
            F.max("revised_at").alias("last_revised_at"),
        )
    )


def merge_revisions(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Current counts, outcome and retraction of every incident after its corrections.

    The merged state, keyed by eventid, replaces an earlier one at ``target`` (a fresh
    folder if none is named) and is read back.
    """
    base = quality.one_per_key(incident_records(spark, data_dir), "eventid", ["nkill", "nwound", "success"]).select(
        "eventid",
        parse_decimal("nkill").alias("nkill"),
        parse_decimal("nwound").alias("nwound"),
        parse_int("success").alias("success"),
    )
    state = latest_revision_state(incident_revisions(spark, data_dir))
    merged = base.join(state, "eventid", "left").select(
        "eventid",
        F.coalesce("rev_nkill", "nkill").alias("nkill"),
        F.coalesce("rev_nwound", "nwound").alias("nwound"),
        F.coalesce("rev_success", "success").alias("success"),
        F.coalesce("retracted", F.lit(False)).alias("retracted"),
        F.coalesce("revision_count", F.lit(0)).cast("long").alias("revision_count"),
        "last_revised_at",
    )
    out = target or f"{fresh_dir(spark, 'merge_revisions')}/state"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


REVISION_STATE_CTE = """
WITH revs AS (SELECT DISTINCT ON (revision_id) * FROM incident_revisions ORDER BY revision_id),
state AS (
  SELECT eventid,
         arg_max(nkill, (revised_at, revision_id)) FILTER (WHERE nkill IS NOT NULL) AS rev_nkill,
         arg_max(nwound, (revised_at, revision_id)) FILTER (WHERE nwound IS NOT NULL) AS rev_nwound,
         arg_max(success, (revised_at, revision_id)) FILTER (WHERE success IS NOT NULL) AS rev_success,
         arg_max(retracted, (revised_at, revision_id)) AS retracted,
         count(*) AS revision_count, max(revised_at) AS last_revised_at
  FROM revs GROUP BY eventid
)"""

MERGE_REVISIONS_SQL = REVISION_STATE_CTE + f""",
records AS (SELECT DISTINCT ON (eventid) * FROM incident_records ORDER BY eventid)
SELECT r.eventid, coalesce(s.rev_nkill, {decimal_sql('r.nkill')}) AS nkill,
       coalesce(s.rev_nwound, {decimal_sql('r.nwound')}) AS nwound,
       coalesce(s.rev_success, {int_sql('r.success')}) AS success,
       coalesce(s.retracted, false) AS retracted, coalesce(s.revision_count, 0) AS revision_count,
       s.last_revised_at
FROM records r LEFT JOIN state s ON r.eventid = s.eventid"""


# --------------------------------------------------------------------------- current state


def latest_changes(revisions: DataFrame, lines: DataFrame) -> DataFrame:
    """Per incident: the last value set by any correction or feed line, and when.

    Changes apply in order of time; at equal times corrections come first, then smaller
    ids.  A missing value changes nothing.  ``line`` holds date and country of the last
    feed line.  All values are partial aggregates, so an incident with very many changes
    is reduced before the shuffle.
    """
    corrections = revisions.select(
        "eventid", F.struct(F.col("revised_at").alias("at"), F.lit(0).alias("kind"), F.col("revision_id").alias("id")).alias("order"),
        F.lit(None).cast("string").alias("attacktype1_txt"), "nkill", "nwound", "success", "retracted",
        F.lit(None).cast("struct<event_date:date,country_txt:string>").alias("line"),
    )
    reports = lines.select(
        "eventid", F.struct(F.col("received_at").alias("at"), F.lit(1).alias("kind"), F.col("feed_id").alias("id")).alias("order"),
        "attacktype1_txt", F.col("nkill").cast("double"), F.col("nwound").cast("double"), "success",
        F.lit(None).cast("boolean").alias("retracted"), F.struct("event_date", "country_txt").alias("line"),
    )
    fields = ("attacktype1_txt", "nkill", "nwound", "success", "retracted", "line")
    return corrections.unionByName(reports).groupBy("eventid").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("order"))).alias(f"new_{c}") for c in fields],
        F.max("order.at").alias("last_changed_at"),
    )


def refresh_current_incidents(
    records: DataFrame, feed: DataFrame, revisions: DataFrame, lookup: DataFrame, target: str
) -> DataFrame:
    """Combine records, feed and corrections into one table with the current state of every incident.

    Writes ``current`` and ``invalid_lines`` (with reasons) below ``target``, replacing those
    of an earlier run, and returns the current table.  Corrections of unknown incidents are
    ignored.  Country and region names come from the reference table: by the record's
    country code, or by the name in the last feed line if there is no record.
    """
    lines, invalid = feed_source.ingest_feed(feed)
    invalid.write.mode("overwrite").parquet(f"{target}/invalid_lines")
    base = quality.one_per_key(records, "eventid", ["iyear", "country", "attacktype1_txt", "nkill", "nwound", "success"]).select(
        "eventid", "iyear", "country", "attacktype1_txt", parse_decimal("nkill").alias("nkill"),
        parse_decimal("nwound").alias("nwound"), parse_int("success").alias("success"), F.lit(True).alias("recorded"),
    )
    known = base.join(latest_changes(revisions, lines), "eventid", "full_outer").where("recorded OR new_line IS NOT NULL")
    codes = lookup.groupBy(quality.lookup_key(F.col("country_txt")).alias("name")).agg(F.min("country_code").alias("named_code"))
    names = lookup.select("country_code", "country_txt", "region_txt")
    code = F.when(F.col("recorded"), F.col("country")).otherwise(F.col("named_code"))
    current = (
        known.join(codes, quality.lookup_key(F.col("new_line.country_txt")) == F.col("name"), "left")
        .withColumn("code", code)
        .join(names, F.col("code") == F.col("country_code"), "left")
        .select(
            "eventid",
            F.when(F.col("recorded"), F.col("iyear")).otherwise(F.year("new_line.event_date")).alias("iyear"),
            "country_txt",
            "region_txt",
            *[F.coalesce(f"new_{c}", c).alias(c) for c in ("attacktype1_txt", "nkill", "nwound", "success")],
            F.coalesce("new_retracted", F.lit(False)).alias("retracted"),
            "last_changed_at",
        )
    )
    current.write.mode("overwrite").parquet(f"{target}/current")
    return records.sparkSession.read.parquet(f"{target}/current")


def current_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regular refresh over the standard tables, written to a fresh folder."""
    tables = [read(spark, data_dir) for read in (incident_records, incident_feed, incident_revisions, country_lookup)]
    return refresh_current_incidents(*tables, fresh_dir(spark, "current_incidents_job"))


CURRENT_INCIDENTS_JOB_SQL = FEED_PARSED_CTE + f""",
changes AS (
  SELECT eventid, revised_at AS changed_at, 0 AS kind, revision_id AS id, NULL AS attacktype1_txt, nkill, nwound, success,
         retracted, NULL AS line
  FROM (SELECT DISTINCT ON (revision_id) * FROM incident_revisions ORDER BY revision_id)
  UNION ALL
  SELECT eventid, received_at, 1, feed_id, attacktype1_txt, nkill, nwound, success, NULL,
         {{'event_date': event_date, 'country_txt': country_txt}}
  FROM ingested
),
latest AS (
  SELECT eventid, {', '.join(f'arg_max({c}, (changed_at, kind, id)) FILTER (WHERE {c} IS NOT NULL) AS {c}'
                             for c in ('attacktype1_txt', 'nkill', 'nwound', 'success', 'retracted', 'line'))},
         max(changed_at) AS last_changed_at
  FROM changes GROUP BY eventid
),
base AS (SELECT DISTINCT ON (eventid) * FROM incident_records ORDER BY eventid),
joined AS (
  SELECT coalesce(b.eventid, l.eventid) AS eventid, coalesce(b.iyear, CAST(year(l.line.event_date) AS INTEGER)) AS iyear,
         CASE WHEN b.eventid IS NOT NULL THEN b.country
              ELSE (SELECT min(country_code) FROM country_lookup c
                    WHERE lower({trim_sql('c.country_txt')}) = lower({trim_sql('l.line.country_txt')})) END AS code,
         coalesce(l.attacktype1_txt, b.attacktype1_txt) AS attacktype1_txt,
         coalesce(l.nkill, {decimal_sql('b.nkill')}) AS nkill, coalesce(l.nwound, {decimal_sql('b.nwound')}) AS nwound,
         coalesce(l.success, {int_sql('b.success')}) AS success, coalesce(l.retracted, false) AS retracted,
         l.last_changed_at
  FROM base b FULL OUTER JOIN latest l ON b.eventid = l.eventid
  WHERE b.eventid IS NOT NULL OR l.line IS NOT NULL
)
SELECT j.eventid, j.iyear, c.country_txt, c.region_txt, j.attacktype1_txt, j.nkill, j.nwound, j.success, j.retracted,
       j.last_changed_at
FROM joined j LEFT JOIN country_lookup c ON c.country_code = j.code"""


# --------------------------------------------------------------------------- scoring


def new_feed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed incidents unknown to the records, latest received line per eventid."""
    valid, _ = feed_source.ingest_feed(incident_feed(spark, data_dir))
    known = incident_records(spark, data_dir).select("eventid")
    return (
        valid.join(known, "eventid", "left_anti")
        .groupBy("eventid")
        .agg(F.max_by(F.struct(*feed_source.PARSED_COLUMNS), F.struct("received_at", "feed_id")).alias("r"))
        .select("r.*")
    )


def score_feed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new feed incidents with the tuned logistic regression trained on the records.

    Category values are indexed with the records' dictionaries; unseen or
    missing values (the feed carries no target type) get the dictionary size.
    """
    indexer = features.fit_category_index(incident_records(spark, data_dir), CATEGORY_COLUMNS)
    model = training.tuned_logistic_model(spark, data_dir)
    incidents = new_feed_incidents(spark, data_dir)
    rows = incidents.select(
        "eventid",
        F.year("event_date").cast("double").alias("iyear"),
        F.month("event_date").cast("double").alias("imonth"),
        F.dayofmonth("event_date").cast("double").alias("iday"),
        "country_txt",
        "region_txt",
        "city",
        "attacktype1_txt",
        F.lit(None).cast("string").alias("targtype1_txt"),
        "weaptype1_txt",
        F.coalesce(F.col("nkill").cast("double"), F.lit(0.0)).alias("nkill"),
        F.coalesce(F.col("nwound").cast("double"), F.lit(0.0)).alias("nwound"),
        F.lit(0.0).alias("property"),
        F.lit(0.0).alias("suicide"),
    )
    ready = features.index_categories(rows, indexer).transform(features.assemble_features, FEATURES)
    return models.predict(model, ready).select("eventid", "probability", "prediction")
