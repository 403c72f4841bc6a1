"""Profiling jobs over the incident extract (``incident_digest``).

Each function reads the standard tables from ``data_dir`` and returns one
report as a DataFrame.  The ``*_SQL`` constants state the same result in
plain SQL over the same tables; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.operators import cleaning, distributions, reports
from incidentlab.operators.quality import fill_region_from_lookup as _fill_region
from incidentlab.plans.sql_text import CAST_DIGEST_SELECT, CLEAN_DIGEST_CTE, decimal_sql, month_sql
from incidentlab.sources.tables import country_lookup, incident_digest


def clean_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_incidents(incident_digest(spark, data_dir))


# --------------------------------------------------------------------------- cleaning steps


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year to int, the three counts to double; unreadable text becomes NULL."""
    return cleaning.cast_columns(incident_digest(spark, data_dir), cleaning.EDA_TYPES)


CAST_COLUMNS_SQL = CAST_DIGEST_SELECT


def null_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-typed counts with NULL replaced by 0 (NaN and negatives kept)."""
    return cleaning.null_to_zero(cast_columns(spark, data_dir), cleaning.EDA_MEASURES)


NULL_TO_ZERO_SQL = f"""
SELECT incident_id, year, date, country, region, attacktype,
       coalesce(nkill, 0.0) AS nkill, coalesce(nwound, 0.0) AS nwound, coalesce(casualties, 0.0) AS casualties,
       source, notes
FROM ({CAST_DIGEST_SELECT})"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that have both a country and an attack type."""
    return cleaning.drop_missing(incident_digest(spark, data_dir), cleaning.EDA_REQUIRED)


DROP_MISSING_SQL = "SELECT * FROM incident_digest WHERE country IS NOT NULL AND attacktype IS NOT NULL"


def with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar month of each incident date."""
    return cleaning.with_month(incident_digest(spark, data_dir).select("incident_id", "date"))


WITH_MONTH_SQL = f"SELECT incident_id, date, {month_sql('date')} AS month FROM incident_digest"


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned extract: cast, fill, drop, month."""
    return clean_digest(spark, data_dir)


CLEAN_INCIDENTS_SQL = CLEAN_DIGEST_CTE + "\nSELECT * FROM clean"


# --------------------------------------------------------------------------- grouped reports


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of every numeric and text column."""
    df = clean_digest(spark, data_dir)
    return reports.describe_columns(df, [c for c in df.columns if c != "month"])


def incidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.incidents_by_year(clean_digest(spark, data_dir))


INCIDENTS_BY_YEAR_SQL = CLEAN_DIGEST_CTE + """
SELECT year, count(*) AS incident_count FROM clean GROUP BY year ORDER BY year NULLS FIRST"""


def casualties_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.casualties_by_year(clean_digest(spark, data_dir))


CASUALTIES_BY_YEAR_SQL = CLEAN_DIGEST_CTE + """
SELECT year, avg(casualties) AS average_casualties, sum(casualties) AS total_casualties
FROM clean GROUP BY year ORDER BY year NULLS FIRST"""


def attack_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attack_type_distribution(clean_digest(spark, data_dir))


ATTACK_TYPE_DISTRIBUTION_SQL = CLEAN_DIGEST_CTE + """
SELECT attacktype, count(*) AS count FROM clean GROUP BY attacktype ORDER BY count DESC, attacktype"""


def attacks_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attacks_by_region(clean_digest(spark, data_dir))


ATTACKS_BY_REGION_SQL = CLEAN_DIGEST_CTE + """
SELECT region, count(*) AS count FROM clean GROUP BY region ORDER BY count DESC, region NULLS FIRST"""


def max_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.max_casualties(clean_digest(spark, data_dir))


MAX_CASUALTIES_SQL = CLEAN_DIGEST_CTE + "\nSELECT max(casualties) AS max_casualties FROM clean"


def min_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.min_casualties(clean_digest(spark, data_dir))


MIN_CASUALTIES_SQL = CLEAN_DIGEST_CTE + "\nSELECT min(casualties) AS min_casualties FROM clean"


def attack_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attack_type_summary(clean_digest(spark, data_dir))


ATTACK_TYPE_SUMMARY_SQL = CLEAN_DIGEST_CTE + """
SELECT attacktype, count(*) AS total_attacks, avg(casualties) AS average_casualties
FROM clean GROUP BY attacktype ORDER BY total_attacks DESC, attacktype"""


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_trend(clean_digest(spark, data_dir))


YEARLY_TREND_SQL = CLEAN_DIGEST_CTE + """
SELECT year, count(*) AS total_attacks FROM clean GROUP BY year ORDER BY year NULLS FIRST"""


def attacks_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attacks_by_month(clean_digest(spark, data_dir))


ATTACKS_BY_MONTH_SQL = CLEAN_DIGEST_CTE + """
SELECT month, count(*) AS count FROM clean GROUP BY month ORDER BY month NULLS FIRST"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned rows from most to fewest casualties, ties by id."""
    return reports.sort_rows(clean_digest(spark, data_dir), "casualties", descending=True, tie_break=["incident_id"])


SORT_ROWS_SQL = CLEAN_DIGEST_CTE + "\nSELECT * FROM clean ORDER BY casualties DESC, incident_id"


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_countries(clean_digest(spark, data_dir), 5)


TOP_COUNTRIES_SQL = CLEAN_DIGEST_CTE + """
SELECT country, count(*) AS count FROM clean GROUP BY country ORDER BY count DESC, country LIMIT 5"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five raw rows with the smallest ids."""
    return reports.preview(incident_digest(spark, data_dir), 5, order_by="incident_id")


PREVIEW_SQL = "SELECT * FROM incident_digest ORDER BY incident_id LIMIT 5"


def casualties_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.casualties_by_country_year(clean_digest(spark, data_dir))


CASUALTIES_BY_COUNTRY_YEAR_SQL = CLEAN_DIGEST_CTE + """
SELECT country, year, count(*) AS incident_count, sum(casualties) AS total_casualties,
       avg(casualties) AS average_casualties
FROM clean GROUP BY country, year ORDER BY country, year NULLS FIRST"""


def attack_type_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per (attack type, region) of the cleaned extract, the breakdown behind a stacked bar chart.

    Long form, one row per pair that occurs (NULL region is its own group),
    so the width does not grow with the number of regions.
    """
    return reports.group_summary(
        clean_digest(spark, data_dir),
        ["attacktype", "region"],
        {"count": F.count(F.lit(1))},
        [F.col("attacktype").asc(), F.col("count").desc(), F.col("region").asc_nulls_first()],
    )


ATTACK_TYPE_BY_REGION_SQL = CLEAN_DIGEST_CTE + """
SELECT attacktype, region, count(*) AS count FROM clean GROUP BY attacktype, region
ORDER BY attacktype, count DESC, region NULLS FIRST"""


def monthly_trend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per region and calendar month of the incident date, pooled over years."""
    return reports.group_summary(
        clean_digest(spark, data_dir),
        ["region", "month"],
        {"count": F.count(F.lit(1))},
        [F.col("region").asc_nulls_first(), F.col("month").asc_nulls_first()],
    )


MONTHLY_TREND_BY_REGION_SQL = CLEAN_DIGEST_CTE + """
SELECT region, month, count(*) AS count FROM clean GROUP BY region, month
ORDER BY region NULLS FIRST, month NULLS FIRST"""


# --------------------------------------------------------------------------- distributions

_VALUES_CTE = """,
vals AS (
  SELECT 'casualties' AS column_name, 0 AS pos, casualties AS v FROM clean WHERE isfinite(casualties)
  UNION ALL SELECT 'nkill', 1, nkill FROM clean WHERE isfinite(nkill)
  UNION ALL SELECT 'nwound', 2, nwound FROM clean WHERE isfinite(nwound)
)"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.histogram(clean_digest(spark, data_dir), distributions.MEASURES, 30)


HISTOGRAM_SQL = CLEAN_DIGEST_CTE + _VALUES_CTE + """,
rng AS (
  SELECT column_name, pos,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals GROUP BY column_name, pos
),
edges AS (
  SELECT column_name, pos, b, lo + b * ((hi - lo) / 30) AS lower,
         CASE WHEN b = 29 THEN hi ELSE lo + (b + 1) * ((hi - lo) / 30) END AS upper
  FROM rng, range(30) t(b)
)
SELECT e.column_name, CAST(e.b AS INTEGER) AS bin, e.lower, e.upper, count(v.v) AS count
FROM edges e LEFT JOIN vals v
  ON v.column_name = e.column_name AND v.v >= e.lower AND (v.v < e.upper OR e.b = 29)
GROUP BY e.column_name, e.pos, e.b, e.lower, e.upper
ORDER BY e.pos, e.b"""


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.density_curve(clean_digest(spark, data_dir), distributions.MEASURES, 200, 30)


DENSITY_CURVE_SQL = CLEAN_DIGEST_CTE + _VALUES_CTE + """,
stats AS (
  SELECT column_name, pos, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi
  FROM vals GROUP BY column_name, pos HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
pts AS (
  SELECT column_name, pos, n, s * pow(n, -0.2) AS h, lo, hi, j, lo + j * (hi - lo) / 199 AS x
  FROM stats, range(200) t(j)
)
SELECT p.column_name, CAST(p.j AS INTEGER) AS point, p.x,
       sum(exp(-pow((p.x - v.v) / p.h, 2) / 2)) / (p.n * p.h * sqrt(2 * pi())) AS density,
       sum(exp(-pow((p.x - v.v) / p.h, 2) / 2)) / (p.n * p.h * sqrt(2 * pi())) * p.n * (p.hi - p.lo) / 30
         AS scaled_count
FROM pts p JOIN vals v ON v.column_name = p.column_name
GROUP BY p.column_name, p.pos, p.j, p.x, p.n, p.h, p.lo, p.hi
ORDER BY p.pos, p.j"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.value_counts(clean_digest(spark, data_dir), distributions.CATEGORIES)


VALUE_COUNTS_SQL = CLEAN_DIGEST_CTE + """,
cats AS (
  SELECT 'attacktype' AS column_name, 0 AS pos, attacktype AS value FROM clean
  UNION ALL SELECT 'region', 1, region FROM clean
  UNION ALL SELECT 'country', 2, country FROM clean
)
SELECT column_name, value, count(*) AS count FROM cats WHERE value IS NOT NULL
GROUP BY column_name, pos, value ORDER BY pos, count DESC, value"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.box_stats(clean_digest(spark, data_dir), distributions.MEASURES)


_FENCES_CTE = """,
q AS (
  SELECT column_name, pos, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY column_name, pos
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)"""

BOX_STATS_SQL = CLEAN_DIGEST_CTE + _VALUES_CTE + _FENCES_CTE + """
SELECT f.column_name, q1, median, q3, iqr,
       least(min(v) FILTER (WHERE v >= lf), q1) AS whisker_low,
       greatest(max(v) FILTER (WHERE v <= hf), q3) AS whisker_high,
       count(*) FILTER (WHERE v < lf OR v > hf) AS outlier_count
FROM f JOIN vals USING (column_name)
GROUP BY f.column_name, f.pos, q1, median, q3, iqr ORDER BY f.pos"""


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.iqr_outliers(clean_digest(spark, data_dir), distributions.MEASURES, ["incident_id"])


IQR_OUTLIERS_SQL = CLEAN_DIGEST_CTE + """,
vals AS (
  SELECT incident_id, 'casualties' AS column_name, 0 AS pos, casualties AS v FROM clean WHERE isfinite(casualties)
  UNION ALL SELECT incident_id, 'nkill', 1, nkill FROM clean WHERE isfinite(nkill)
  UNION ALL SELECT incident_id, 'nwound', 2, nwound FROM clean WHERE isfinite(nwound)
)""" + _FENCES_CTE + """
SELECT incident_id, column_name, v AS value, CASE WHEN v < lf THEN 'low' ELSE 'high' END AS side
FROM vals JOIN f USING (column_name) WHERE v < lf OR v > hf"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.correlation_matrix(clean_digest(spark, data_dir), distributions.MEASURES)


CORRELATION_MATRIX_SQL = CLEAN_DIGEST_CTE + """,
fin AS (
  SELECT CASE WHEN isfinite(casualties) THEN casualties END AS casualties,
         CASE WHEN isfinite(nkill) THEN nkill END AS nkill,
         CASE WHEN isfinite(nwound) THEN nwound END AS nwound
  FROM clean
),
names AS (SELECT * FROM (VALUES ('casualties', 0), ('nkill', 1), ('nwound', 2)) t(name, pos)),
pairs AS (
  SELECT a.name AS col_x, b.name AS col_y, a.pos AS px, b.pos AS py FROM names a, names b
),
vals AS (
  SELECT p.col_x, p.col_y, p.px, p.py,
         CASE p.px WHEN 0 THEN casualties WHEN 1 THEN nkill ELSE nwound END AS x,
         CASE p.py WHEN 0 THEN casualties WHEN 1 THEN nkill ELSE nwound END AS y
  FROM pairs p, fin
)
SELECT col_x, col_y,
       CASE WHEN px = py THEN (CASE WHEN stddev_pop(x) > 0 THEN 1.0 END)
            ELSE (CASE WHEN var_pop(x) FILTER (WHERE y IS NOT NULL) > 0
                        AND var_pop(y) FILTER (WHERE x IS NOT NULL) > 0 THEN corr(y, x) END) END AS corr
FROM vals GROUP BY col_x, col_y, px, py ORDER BY px, py"""


def approx_casualty_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.approx_quantiles(clean_digest(spark, data_dir), "casualties")


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.box_stats(clean_digest(spark, data_dir), distributions.MEASURES, approximate=True)


def box_stats_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.box_stats_by_group(clean_digest(spark, data_dir), "region", "casualties")


BOX_STATS_BY_REGION_SQL = CLEAN_DIGEST_CTE + """,
vals AS (SELECT region, casualties AS v FROM clean WHERE isfinite(casualties)),
q AS (
  SELECT region, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY region
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.region, q1, median, q3, iqr,
       least(min(v) FILTER (WHERE v >= lf), q1) AS whisker_low,
       greatest(max(v) FILTER (WHERE v <= hf), q3) AS whisker_high,
       count(*) FILTER (WHERE v < lf OR v > hf) AS outlier_count
FROM f JOIN vals ON f.region IS NOT DISTINCT FROM vals.region
GROUP BY f.region, q1, median, q3, iqr ORDER BY f.region NULLS FIRST"""


def outliers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.outliers_by_group(clean_digest(spark, data_dir), "country", "casualties", ["incident_id"])


OUTLIERS_BY_COUNTRY_SQL = CLEAN_DIGEST_CTE + """,
vals AS (SELECT incident_id, country, casualties AS v FROM clean WHERE isfinite(casualties)),
q AS (SELECT country, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM vals GROUP BY country),
f AS (SELECT country, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT incident_id, country, v AS casualties, CASE WHEN v < lf THEN 'low' ELSE 'high' END AS side
FROM vals JOIN f USING (country) WHERE v < lf OR v > hf"""


# --------------------------------------------------------------------------- reference data


def fill_region_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing regions of the extract filled from the country reference table."""
    return _fill_region(incident_digest(spark, data_dir), country_lookup(spark, data_dir))


FILL_REGION_FROM_LOOKUP_SQL = """
WITH ref AS (
  SELECT lower(trim(country_txt, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS k,
         min(region_txt) AS r
  FROM country_lookup GROUP BY 1
)
SELECT incident_id, country, coalesce(region, ref.r) AS region,
       CASE WHEN region IS NOT NULL THEN 'given' WHEN ref.r IS NOT NULL THEN 'lookup' ELSE 'none' END
         AS region_source
FROM incident_digest
LEFT JOIN ref ON lower(trim(country, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = ref.k"""


# Columns of the cleaned extract covered by describe_columns, with their kind.
_DESCRIBED = (
    ("incident_id", "number"), ("year", "number"), ("date", "text"), ("country", "text"), ("region", "text"),
    ("attacktype", "text"), ("nkill", "number"), ("nwound", "number"), ("casualties", "number"),
    ("source", "text"), ("notes", "text"),
)


def _describe_sql(position: int, name: str, kind: str) -> str:
    value = f"CAST({name} AS DOUBLE)" if kind == "number" else decimal_sql(name)
    return (
        f"SELECT {position} AS position, '{name}' AS column_name, count({name}) AS count, avg({value}) AS mean, "
        f"stddev_samp({value}) AS stddev, CAST(min({name}) AS VARCHAR) AS min, CAST(max({name}) AS VARCHAR) AS max "
        "FROM clean"
    )


DESCRIBE_COLUMNS_SQL = CLEAN_DIGEST_CTE + "\n" + "\nUNION ALL ".join(
    _describe_sql(i + 1, name, kind) for i, (name, kind) in enumerate(_DESCRIBED)
)
