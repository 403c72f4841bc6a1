"""Grouped, sorted and top-k reports over the cleaned incident table.

All grouped reports are one ``group_summary`` call: a hash aggregate with a
map-side partial step, so a key holding a large share of the rows is reduced
on every partition before the shuffle.  Sort order always ends in the key,
so ties come out the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlab.functions.parsing import parse_decimal


def group_summary(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Aggregate ``measures`` per distinct ``keys`` (NULL is a group) and sort."""
    out = df.groupBy(*keys).agg(*[c.alias(n) for n, c in measures.items()])
    if order is not None:
        out = out.orderBy(*order)
    return out


def _key_asc(keys: Iterable[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def incidents_by_year(df: DataFrame, year_col: str = "year") -> DataFrame:
    """Rows per year, year ascending, NULL first."""
    return group_summary(df, [year_col], {"incident_count": F.count(F.lit(1))}, _key_asc([year_col]))


def casualties_by_year(df: DataFrame, year_col: str = "year", measure: str = "casualties") -> DataFrame:
    """Mean and total casualties per year, year ascending; zero-filled rows count."""
    return group_summary(
        df,
        [year_col],
        {"average_casualties": F.avg(measure), "total_casualties": F.sum(measure)},
        _key_asc([year_col]),
    )


def _count_desc(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    return group_summary(
        df, [key], {count_name: F.count(F.lit(1))}, [F.col(count_name).desc(), F.col(key).asc_nulls_first()]
    )


def attack_type_distribution(df: DataFrame, key: str = "attacktype") -> DataFrame:
    """Rows per attack type, most frequent first."""
    return _count_desc(df, key)


def attacks_by_region(df: DataFrame, key: str = "region") -> DataFrame:
    """Rows per region, NULL included, most frequent first."""
    return _count_desc(df, key)


def max_casualties(df: DataFrame, measure: str = "casualties") -> DataFrame:
    """Largest value of the measure; one NULL row on empty input."""
    return df.agg(F.max(measure).alias("max_casualties"))


def min_casualties(df: DataFrame, measure: str = "casualties") -> DataFrame:
    """Smallest value of the measure; one NULL row on empty input."""
    return df.agg(F.min(measure).alias("min_casualties"))


def attack_type_summary(df: DataFrame, key: str = "attacktype", measure: str = "casualties") -> DataFrame:
    """Count and mean casualties per attack type, count descending."""
    return group_summary(
        df,
        [key],
        {"total_attacks": F.count(F.lit(1)), "average_casualties": F.avg(measure)},
        [F.col("total_attacks").desc(), F.col(key).asc_nulls_first()],
    )


def yearly_trend(df: DataFrame, year_col: str = "year") -> DataFrame:
    """Yearly incident counts, year ascending; a plain grouped count."""
    return group_summary(df, [year_col], {"total_attacks": F.count(F.lit(1))}, _key_asc([year_col]))


def attacks_by_month(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Rows per calendar month pooled over years, month ascending, NULL first."""
    return group_summary(df, [month_col], {"count": F.count(F.lit(1))}, _key_asc([month_col]))


def casualties_by_country_year(
    df: DataFrame, country_col: str = "country", year_col: str = "year", measure: str = "casualties"
) -> DataFrame:
    """Count, total and mean casualties per (country, year)."""
    return group_summary(
        df,
        [country_col, year_col],
        {
            "incident_count": F.count(F.lit(1)),
            "total_casualties": F.sum(measure),
            "average_casualties": F.avg(measure),
        },
        _key_asc([country_col, year_col]),
    )


def success_rate_by_attack_type(df: DataFrame, key: str = "attacktype1_txt", flag: str = "success") -> DataFrame:
    """Incidents, successes and their share per attack type, most incidents first."""
    return group_summary(
        df,
        [key],
        {"incidents": F.count(F.lit(1)), "successes": F.count_if(F.col(flag) == 1)},
        [F.col("incidents").desc(), F.col(key).asc_nulls_first()],
    ).withColumn("success_rate", F.col("successes") / F.col("incidents"))


def sort_rows(
    df: DataFrame, by: str | Sequence[str], descending: bool = False, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Order rows by ``by`` (ascending or descending), then ``tie_break`` ascending.

    A global sort: Spark samples the keys and range-partitions, so no single
    task holds the whole table.
    """
    by = [by] if isinstance(by, str) else list(by)
    primary = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in by]
    return df.orderBy(*primary, *[F.col(c).asc_nulls_first() for c in tie_break])


def top_k(df: DataFrame, key: str, k: int, count_name: str = "count") -> DataFrame:
    """The k most frequent values of ``key``; ties at the cut add no rows.

    Spark plans the ordered limit as a per-partition top-k followed by a
    merge of k rows per partition, never a full sort.
    """
    return _count_desc(df, key, count_name).limit(k)


def top_countries(df: DataFrame, k: int = 5, key: str = "country") -> DataFrame:
    """The k countries with most incidents, ties by name."""
    return top_k(df, key, k)


def top_per_group(
    df: DataFrame, group: str, key: str, k: int, count_name: str = "incidents", rank_name: str = "rank"
) -> DataFrame:
    """The k most frequent non-NULL ``key`` values within each ``group``.

    Rows are first reduced to one per (group, key) with a partial aggregate,
    so the window only sees distinct keys and a hot group stays small.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(group, key).agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(group).orderBy(F.col(count_name).desc(), F.col(key).asc())
    return (
        counts.withColumn(rank_name, F.row_number().over(w))
        .filter(F.col(rank_name) <= k)
        .select(group, rank_name, key, count_name)
    )


def preview(df: DataFrame, n: int = 5, order_by: str | Sequence[str] | None = None) -> DataFrame:
    """First n rows, by ``order_by`` when given so the result is repeatable."""
    if order_by is not None:
        cols = [order_by] if isinstance(order_by, str) else list(order_by)
        df = df.orderBy(*cols)
    return df.limit(n)


_DESCRIBED = (T.NumericType, T.StringType)


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric and text column.

    One pass over the table: every statistic of every column is one
    aggregate of a single ``agg``, then the wide row is turned into one row
    per column.  Text columns are averaged over the values that read as
    numbers; their min and max compare text by code point.  Min and max are
    returned as text so both kinds fit one table.
    """
    fields = [f for f in df.schema.fields if (cols is None or f.name in cols) and isinstance(f.dataType, _DESCRIBED)]
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        number = parse_decimal(c) if isinstance(f.dataType, T.StringType) else c.cast("double")
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(number).alias(f"mean{i}"),
            F.stddev_samp(number).alias(f"sd{i}"),
            F.min(c).cast("string").alias(f"min{i}"),
            F.max(c).cast("string").alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    positions = {f.name: df.columns.index(f.name) + 1 for f in fields}
    rows = F.array(
        *[
            F.struct(
                F.lit(positions[f.name]).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return wide.select(F.inline(rows))
