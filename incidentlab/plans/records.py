"""Data-quality and reporting jobs over the raw incident records.

Each function reads the standard tables from ``data_dir``.  Jobs that count
incidents keep one row per ``eventid`` first, because re-delivered records
are exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.functions.parsing import parse_decimal, parse_int, place_key
from incidentlab.operators import distributions, quality, reports
from incidentlab.plans.sql_text import RECORDS_ONCE_CTE, decimal_sql, int_sql, trim_sql
from incidentlab.sources.tables import country_lookup, incident_records
from incidentlab.sources.workspace import fresh_dir


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per incident, re-delivered copies removed."""
    return quality.dedupe_records(incident_records(spark, data_dir))


DEDUPE_RECORDS_SQL = RECORDS_ONCE_CTE + "\nSELECT * FROM records"


def normalize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparable country, province and city keys per incident."""
    return quality.normalize_place_names(incident_records(spark, data_dir))


def country_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents whose country name disagrees with the reference name of their code."""
    return quality.country_code_mismatch(incident_records(spark, data_dir), country_lookup(spark, data_dir))


_LOWER_TRIM = "lower(" + trim_sql("{}") + ")"

COUNTRY_CODE_MISMATCH_SQL = RECORDS_ONCE_CTE + f"""
SELECT r.eventid, r.country, r.country_txt, l.country_txt AS expected_country_txt,
       CASE WHEN l.country_code IS NULL THEN 'unknown_code'
            WHEN r.country_txt IS NULL THEN 'missing'
            WHEN {_LOWER_TRIM.format('r.country_txt')} = {_LOWER_TRIM.format('l.country_txt')} THEN 'variant'
            ELSE 'conflict' END AS kind
FROM records r LEFT JOIN country_lookup l ON r.country = l.country_code
WHERE l.country_code IS NULL OR r.country_txt IS NULL OR r.country_txt <> l.country_txt"""


def quarantine_invalid_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Incidents breaking at least one rule, with every reason.

    Flagged and clean incidents are written apart, as ``flagged`` and ``clean`` below
    ``target`` (a fresh folder if none is named), replacing those of an earlier run.  The
    flagged table is read back.
    """
    records = incident_records(spark, data_dir)
    out = target or fresh_dir(spark, "quarantine_invalid_records")
    tagged = quality.one_per_key(records).transform(quality.with_reasons)
    flagged = F.size("reasons") > 0
    tagged.filter(flagged).select("eventid", "reasons").write.mode("overwrite").parquet(f"{out}/flagged")
    tagged.filter(~flagged).drop("reasons").write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/flagged")


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and distinct values of every raw column."""
    return quality.column_quality_profile(incident_records(spark, data_dir))


def success_rate_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of successful incidents per attack type."""
    rows = quality.one_per_key(incident_records(spark, data_dir), "eventid", ["attacktype1_txt", "success"])
    rows = rows.withColumn("success", F.coalesce(parse_int("success"), F.lit(0)))
    return reports.success_rate_by_attack_type(rows).select("attacktype1_txt", "incidents", "successes", "success_rate")


SUCCESS_RATE_BY_ATTACK_TYPE_SQL = RECORDS_ONCE_CTE + f"""
SELECT attacktype1_txt, count(*) AS incidents,
       count(*) FILTER (WHERE coalesce({int_sql('success')}, 0) = 1) AS successes,
       count(*) FILTER (WHERE coalesce({int_sql('success')}, 0) = 1) / count(*) AS success_rate
FROM records GROUP BY attacktype1_txt ORDER BY incidents DESC, attacktype1_txt"""


def top_cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cities (by place key) with most incidents in each country."""
    rows = quality.one_per_key(incident_records(spark, data_dir), "eventid", ["country", "city"])
    keyed = rows.select("country", place_key("city").alias("city_key"))
    return reports.top_per_group(keyed, "country", "city_key", 3).select(
        "country", F.col("rank").cast("int"), "city_key", F.col("incidents").cast("long")
    )


def correlation_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's r of killed and wounded counts within each region code."""
    rows = quality.one_per_key(incident_records(spark, data_dir), "eventid", ["region", "nkill", "nwound"])
    counts = rows.select(
        "region",
        F.coalesce(parse_decimal("nkill"), F.lit(0.0)).alias("nkill"),
        F.coalesce(parse_decimal("nwound"), F.lit(0.0)).alias("nwound"),
    )
    return distributions.correlation_by_group(counts, "region", "nkill", "nwound")


CORRELATION_BY_REGION_SQL = RECORDS_ONCE_CTE + f""",
c AS (
  SELECT region, coalesce({decimal_sql('nkill')}, 0.0) AS x, coalesce({decimal_sql('nwound')}, 0.0) AS y
  FROM records
)
SELECT region, count(*) AS n,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS corr
FROM c GROUP BY region ORDER BY region"""


def approx_distinct_cities_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of distinct city spellings per country code (HyperLogLog++).

    The sketch is a fixed-size partial aggregate, so a country holding a large
    share of the rows costs no more memory than any other.
    """
    return (
        incident_records(spark, data_dir)
        .groupBy("country")
        .agg(F.approx_count_distinct("city", rsd=0.02).alias("approx_cities"))
        .orderBy("country")
    )


def incident_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per one-degree map cell and year, the data behind a heat map."""
    return quality.map_grid(incident_records(spark, data_dir))


def surge_months_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a country had unusually many incidents for its preceding twelve months."""
    return quality.surge_months(incident_records(spark, data_dir))


def _place_key_sql(x: str) -> str:
    k = f"lower(regexp_replace({trim_sql(f'nfc_normalize({x})')}, '\\s+', ' ', 'g'))"
    return f"(CASE WHEN {k} NOT IN ('', 'unknown') THEN {k} END)"


NORMALIZE_PLACE_NAMES_SQL = RECORDS_ONCE_CTE + f"""
SELECT eventid, {_place_key_sql('country_txt')} AS country_key, {_place_key_sql('provstate')} AS provstate_key,
       {_place_key_sql('city')} AS city_key
FROM records"""

TOP_CITIES_PER_COUNTRY_SQL = RECORDS_ONCE_CTE + f""",
k AS (SELECT country, {_place_key_sql('city')} AS city_key FROM records),
c AS (SELECT country, city_key, count(*) AS incidents FROM k WHERE city_key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY incidents DESC, city_key) AS rank FROM c)
SELECT country, CAST(rank AS INTEGER) AS rank, city_key, incidents FROM r WHERE rank <= 3"""

QUARANTINE_INVALID_RECORDS_SQL = RECORDS_ONCE_CTE + f""",
checks AS (
  SELECT eventid,
    [CASE WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
               OR (latitude = 0 AND longitude = 0) THEN 'bad_coords' END,
     CASE WHEN (nkill IS NOT NULL AND {trim_sql('nkill')} <> '' AND {decimal_sql('nkill')} IS NULL)
               OR (nwound IS NOT NULL AND {trim_sql('nwound')} <> '' AND {decimal_sql('nwound')} IS NULL)
          THEN 'bad_count' END,
     CASE WHEN imonth < 0 OR imonth > 12 OR iday < 0 OR iday > 31
               OR (imonth BETWEEN 1 AND 12 AND iday BETWEEN 1 AND 31
                   AND try_strptime(printf('%04d-%02d-%02d', iyear, imonth, iday), '%Y-%m-%d') IS NULL)
          THEN 'bad_date' END,
     CASE WHEN (suicide IS NOT NULL AND suicide NOT IN ('0', '1'))
               OR (success IS NOT NULL AND success NOT IN ('0', '1'))
               OR (property IS NOT NULL AND property NOT IN ('0', '1', '-9')) THEN 'bad_flag' END,
     CASE WHEN {decimal_sql('nkill')} < 0 OR {decimal_sql('nwound')} < 0 THEN 'negative_count' END
    ] AS r
  FROM records
)
SELECT eventid, list_filter(r, lambda x: x IS NOT NULL) AS reasons FROM checks
WHERE len(list_filter(r, lambda x: x IS NOT NULL)) > 0"""


# Columns of the raw records in table order: (name, kind) with kind text, float or other.
_RECORD_COLUMNS = (
    ("eventid", "other"), ("iyear", "other"), ("imonth", "other"), ("iday", "other"), ("approxdate", "text"),
    ("extended", "other"), ("country", "other"), ("country_txt", "text"), ("region", "other"),
    ("region_txt", "text"), ("provstate", "text"), ("city", "text"), ("latitude", "float"),
    ("longitude", "float"), ("attacktype1_txt", "text"), ("targtype1_txt", "text"), ("weaptype1_txt", "text"),
    ("nkill", "text"), ("nwound", "text"), ("property", "text"), ("suicide", "text"), ("success", "text"),
    ("summary", "text"), ("ingested_at", "other"), ("source_file", "text"),
)


def _profile_sql(position: int, name: str, kind: str) -> str:
    present = f"(CASE WHEN NOT isnan({name}) THEN {name} END)" if kind == "float" else name
    blanks = f"count(*) FILTER (WHERE {trim_sql(name)} = '')" if kind == "text" else "0"
    return (
        f"SELECT {position} AS position, '{name}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {present} IS NULL) AS null_count, CAST({blanks} AS BIGINT) AS blank_count, "
        f"count(DISTINCT {present}) AS distinct_count FROM incident_records"
    )


COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL ".join(
    _profile_sql(i + 1, name, kind) for i, (name, kind) in enumerate(_RECORD_COLUMNS)
)
