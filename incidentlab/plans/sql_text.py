"""Building blocks of the reference SQL that states what each job returns.

The SQL runs on an independent engine (DuckDB) over the same tables and is
used by the tests to check the Spark jobs.  The fragments below spell out
the text-reading rules once: trim white space, accept only plain decimal
numbers, truncate toward zero for integers, accept only real yyyy-mm-dd dates.
"""

from __future__ import annotations

from incidentlab.functions.parsing import DECIMAL_PATTERN, ISO_DATE_PATTERN

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def trim_sql(x: str) -> str:
    return f"trim({x}, {_WS})"


def decimal_sql(x: str) -> str:
    t = trim_sql(x)
    return f"(CASE WHEN regexp_matches({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END)"


def int_sql(x: str) -> str:
    d = decimal_sql(x)
    return f"(CASE WHEN {d} > -2147483649 AND {d} < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END)"


def month_sql(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '{ISO_DATE_PATTERN}') "
        f"THEN CAST(month(try_strptime(substr({x}, 1, 10), '%Y-%m-%d')) AS INTEGER) END)"
    )


CAST_DIGEST_SELECT = f"""
SELECT incident_id, {int_sql('year')} AS year, date, country, region, attacktype,
       {decimal_sql('nkill')} AS nkill, {decimal_sql('nwound')} AS nwound,
       {decimal_sql('casualties')} AS casualties, source, notes
FROM incident_digest"""

CLEAN_DIGEST_CTE = f"""
WITH cast_digest AS ({CAST_DIGEST_SELECT}),
clean AS (
  SELECT incident_id, year, date, country, region, attacktype,
         coalesce(nkill, 0.0) AS nkill, coalesce(nwound, 0.0) AS nwound,
         coalesce(casualties, 0.0) AS casualties, source, notes, {month_sql('date')} AS month
  FROM cast_digest
  WHERE country IS NOT NULL AND attacktype IS NOT NULL
)"""

RECORDS_ONCE_CTE = """
WITH records AS (SELECT DISTINCT ON (eventid) * FROM incident_records ORDER BY eventid)"""
