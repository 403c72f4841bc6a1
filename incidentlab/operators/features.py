"""Feature encoding for the incident classification job.

Category dictionaries are distributed tables, counted for all six columns in a
single pass and joined back by value.  The model vector is built by
``VectorAssembler``; everything runs in the JVM without Python workers.
The train/test split and the cross-validation folds are hashes of the
incident id, so they do not depend on partitioning and copies of a record
always land on the same side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.operators.cleaning import ML_FILL, ML_NUMERIC, ML_TYPES, cast_columns, coerce_features, fill_columns
from incidentlab.operators.numbering import number_sorted

CATEGORY_COLUMNS = ("country_txt", "region_txt", "city", "attacktype1_txt", "targtype1_txt", "weaptype1_txt")
INDEXED_COLUMNS = tuple(f"{c}_indexed" for c in CATEGORY_COLUMNS)

# The full model input layout; the outcome flag comes last.
ALL_FEATURES = (
    "iyear", "imonth", "iday", *INDEXED_COLUMNS, "nkill", "nwound", "property", "suicide", "success",
)
# The same without the outcome, which is also the label and must not be an input.
FEATURES = ALL_FEATURES[:-1]

LABEL_SOURCE = "success"
SPLIT_SALT = "42:"
FOLD_SALT = "fold42:"
TRAIN_FRACTION = 0.7
NUM_FOLDS = 5


@dataclass(frozen=True)
class CategoryIndex:
    """Learnt dictionaries: a table ``(column_name, value, category_index)`` and the size of each."""

    columns: tuple[str, ...]
    table: DataFrame
    sizes: dict[str, int]


def fit_category_index(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> CategoryIndex:
    """Number the values of every column by frequency, most frequent 0, ties by value.

    One pass counts all columns.  The dictionaries stay distributed tables, because
    spellings of places grow with the data; only their sizes reach the driver.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    counts = df.select(F.inline(cells)).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    numbered = number_sorted(counts, "column_name", [F.desc("n"), F.asc("value")], "category_index")
    table = numbered.select("column_name", "value", F.col("category_index").cast("int"))
    return CategoryIndex(tuple(cols), table, {r[0]: r[1] for r in table.groupBy("column_name").count().collect()})


def dictionary_table(spark: SparkSession, model: CategoryIndex) -> DataFrame:
    """The learnt dictionaries as rows ``(column_name, value, category_index)``."""
    return model.table


def index_categories(df: DataFrame, model: CategoryIndex) -> DataFrame:
    """Append ``<col>_indexed`` doubles, keeping the source columns.

    A NULL or unseen value gets the dictionary size.  Small dictionaries are broadcast
    by Spark once it knows their size, large ones joined by value.
    """
    for c in model.columns:
        entries = model.table.where(F.col("column_name") == c).select(
            F.col("value").alias("_value"), F.col("category_index").cast("double").alias("_index")
        )
        found = F.coalesce("_index", F.lit(float(model.sizes.get(c, 0))))
        df = df.join(entries, F.col(c) == F.col("_value"), "left").withColumn(f"{c}_indexed", found).drop("_value", "_index")
    return df


def assemble_features(df: DataFrame, cols: Sequence[str] = FEATURES, out: str = "features") -> DataFrame:
    """Pack ``cols``, in order, into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def features_as_array(c: str | Column = "features") -> Column:
    """Vector column as ``array<double>`` for plain tabular output."""
    return vector_to_array(F.col(c) if isinstance(c, str) else c, "float64")


def clean_for_model(df: DataFrame) -> DataFrame:
    """Re-type and zero-fill counts and flags, then make every numeric input a double."""
    return (
        df.transform(cast_columns, ML_TYPES)
        .transform(fill_columns, ML_FILL)
        .transform(coerce_features, ML_NUMERIC)
    )


def with_label(df: DataFrame, source: str = LABEL_SOURCE) -> DataFrame:
    return df.withColumn("label", F.col(source).cast("double"))


def prepare_features(
    df: DataFrame,
    model: CategoryIndex | None = None,
    feature_cols: Sequence[str] = FEATURES,
    allow_label_feature: bool = False,
) -> DataFrame:
    """Model-ready table: cleaned, indexed, assembled ``features`` and ``label``.

    No row is dropped.  The outcome flag is the label; passing it as a
    feature leaks the answer into the model and is refused unless asked for.
    """
    if LABEL_SOURCE in feature_cols and not allow_label_feature:
        raise ValueError(f"{LABEL_SOURCE!r} is the label; pass allow_label_feature=True to use it as a feature")
    cleaned = clean_for_model(df)
    if model is None:
        model = fit_category_index(cleaned)
    return (
        index_categories(cleaned, model)
        .transform(assemble_features, feature_cols)
        .transform(with_label)
    )


def split_hash(key: Column, salt: str) -> Column:
    """First 8 hex digits of MD5(salt || key) as an unsigned 32-bit number."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(salt), key.cast("string"))), 1, 8), 16, 10).cast("long")


def with_split(
    df: DataFrame, key: str = "eventid", train_fraction: float = TRAIN_FRACTION, folds: int = NUM_FOLDS
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``fold`` (0..folds-1) from hashes of the key.

    Pure per-row expressions: no shuffle, the same answer for any
    partitioning, and copies of a record share their side.
    """
    k = F.col(key)
    return df.withColumn(
        "split",
        F.when(split_hash(k, SPLIT_SALT) / F.lit(2.0**32) < F.lit(train_fraction), F.lit("train")).otherwise(
            F.lit("test")
        ),
    ).withColumn("fold", (split_hash(k, FOLD_SALT) % F.lit(folds)).cast("int"))


def train_test_split(df: DataFrame, key: str = "eventid") -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test parts by hash of ``key``."""
    s = with_split(df, key)
    return s.filter(F.col("split") == "train"), s.filter(F.col("split") == "test")
