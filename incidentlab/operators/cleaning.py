"""Type repair and missing-value handling.

The order of steps is part of the meaning: values are re-typed first, so text
that cannot be read becomes NULL and is then filled like any missing value.
Each step is one projection, so a chain of steps collapses into a single
code-generated stage and unused columns are pruned at the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentlab.functions.parsing import iso_date, parse_decimal, parse_int

# Types the profiling job gives its extract: the year and three counts.
EDA_TYPES = {"year": "int", "nkill": "double", "nwound": "double", "casualties": "double"}
EDA_MEASURES = ("casualties", "nkill", "nwound")
EDA_REQUIRED = ("country", "attacktype")

# Types and fill values the classification job gives its counts and flags.
ML_TYPES = {"nkill": "double", "nwound": "double", "property": "int", "suicide": "int", "success": "int"}
ML_FILL = {"nkill": 0.0, "nwound": 0.0, "property": 0, "suicide": 0, "success": 0}
ML_NUMERIC = ("iyear", "imonth", "iday", "nkill", "nwound", "property", "suicide", "success")

_FLOATING = (T.FloatType, T.DoubleType)


def _retype(df: DataFrame, name: str, target: str) -> Column:
    """Expression re-typing one column; text goes through the strict readers."""
    source = df.schema[name].dataType
    c = F.col(name)
    if isinstance(source, T.StringType):
        if target in ("int", "integer"):
            return parse_int(c)
        if target == "double":
            return parse_decimal(c)
        if target == "date":
            return iso_date(c)
    return c.try_cast(target)


def cast_columns(df: DataFrame, types: Mapping[str, str] = EDA_TYPES) -> DataFrame:
    """Re-type columns in place; unreadable values become NULL, never an error."""
    present = {k: v for k, v in types.items() if k in df.columns}
    return df.withColumns({k: _retype(df, k, v) for k, v in present.items()})


def null_to_zero(df: DataFrame, cols: Iterable[str] = EDA_MEASURES) -> DataFrame:
    """NULL becomes 0 in the given columns; NaN and negative values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in cols})


def fill_columns(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """NULL, and NaN in floating columns, become a per-column constant."""
    out = {}
    for name, value in values.items():
        dtype = df.schema[name].dataType
        c = F.coalesce(F.col(name), F.lit(value).cast(dtype))
        if isinstance(dtype, _FLOATING):
            c = F.nanvl(c, F.lit(value).cast(dtype))
        out[name] = c
    return df.withColumns(out)


def coerce_features(
    df: DataFrame, cols: Iterable[str] = ML_NUMERIC, types: Mapping[str, str] = ML_TYPES
) -> DataFrame:
    """Turn numeric model inputs into doubles, then NULL and NaN into 0.0.

    Text columns are read with the type given in ``types`` (counts as
    decimals, flags truncated to integers), everything else is cast.
    """
    cols = list(cols)
    df = cast_columns(df, {c: types.get(c, "double") for c in cols})
    zero = F.lit(0.0)
    return df.withColumns({c: F.nanvl(F.coalesce(F.col(c).cast("double"), zero), zero) for c in cols})


def drop_missing(df: DataFrame, cols: Iterable[str] = EDA_REQUIRED) -> DataFrame:
    """Drop rows where any listed column is NULL (or NaN for floating columns).

    Written as a plain conjunction of ``IS NOT NULL`` so the predicate reaches
    the Parquet scan.  Empty or blank strings count as present.
    """
    cond = F.lit(True)
    for name in cols:
        c = F.col(name)
        keep = c.isNotNull()
        if isinstance(df.schema[name].dataType, _FLOATING):
            keep = keep & ~F.isnan(c)
        cond = cond & keep
    return df.filter(cond)


def with_month(df: DataFrame, date_col: str = "date", out_col: str = "month") -> DataFrame:
    """Add the calendar month of ``date_col``; the input comes back as-is without it."""
    if date_col not in df.columns:
        return df
    dtype = df.schema[date_col].dataType
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        month = F.month(date_col)
    else:
        month = F.month(iso_date(F.col(date_col).cast("string")))
    return df.withColumn(out_col, month)


def with_label(df: DataFrame, source: str = "success", label: str = "label") -> DataFrame:
    """Copy the outcome flag to a double label column."""
    return df.withColumn(label, F.col(source).cast("double"))


def clean_incidents(df: DataFrame) -> DataFrame:
    """The cleaned extract every report and export uses: cast, fill, drop, month."""
    return (
        df.transform(cast_columns, EDA_TYPES)
        .transform(null_to_zero, [c for c in EDA_MEASURES if c in df.columns])
        .transform(drop_missing, EDA_REQUIRED)
        .transform(with_month)
    )


def clean_model_inputs(df: DataFrame) -> DataFrame:
    """Re-type and zero-fill the classification job's counts and flags."""
    return df.transform(cast_columns, ML_TYPES).transform(fill_columns, ML_FILL)
