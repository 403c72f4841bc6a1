"""Classification jobs over the incident records: encode, split, train, tune, score.

The label is the outcome flag ``success``; features are the 13 other model
inputs.  The full 14-input layout also carries the outcome itself, which
leaks the answer, so only ``assemble_features`` still packs all 14.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlab.operators import cleaning, features, models, quality, yearly
from incidentlab.operators.evaluation import accuracy, auc_value
from incidentlab.operators.features import ALL_FEATURES, CATEGORY_COLUMNS, FEATURES, INDEXED_COLUMNS
from incidentlab.plans.sql_text import decimal_sql, int_sql
from incidentlab.sources import csv as csv_io
from incidentlab.sources.tables import incident_records
from incidentlab.sources.workspace import fresh_dir

# --------------------------------------------------------------------------- cleaning steps


def fill_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and flags re-typed, NULL and NaN replaced by zero."""
    df = cleaning.clean_model_inputs(incident_records(spark, data_dir))
    return df.select("eventid", "nkill", "nwound", "property", "suicide", "success")


FILL_COLUMNS_SQL = f"""
SELECT eventid, coalesce({decimal_sql('nkill')}, 0.0) AS nkill, coalesce({decimal_sql('nwound')}, 0.0) AS nwound,
       coalesce({int_sql('property')}, 0) AS property, coalesce({int_sql('suicide')}, 0) AS suicide,
       coalesce({int_sql('success')}, 0) AS success
FROM incident_records"""


def coerce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight numeric model inputs as zero-filled doubles."""
    df = cleaning.coerce_features(incident_records(spark, data_dir), cleaning.ML_NUMERIC)
    return df.select("eventid", *cleaning.ML_NUMERIC)


_NUMERIC_SQL = f"""
  coalesce(CAST(iyear AS DOUBLE), 0.0) AS iyear, coalesce(CAST(imonth AS DOUBLE), 0.0) AS imonth,
  coalesce(CAST(iday AS DOUBLE), 0.0) AS iday,
  coalesce({decimal_sql('nkill')}, 0.0) AS nkill, coalesce({decimal_sql('nwound')}, 0.0) AS nwound,
  coalesce(CAST({int_sql('property')} AS DOUBLE), 0.0) AS property,
  coalesce(CAST({int_sql('suicide')} AS DOUBLE), 0.0) AS suicide,
  coalesce(CAST({int_sql('success')} AS DOUBLE), 0.0) AS success"""

COERCE_FEATURES_SQL = f"SELECT eventid, {_NUMERIC_SQL} FROM incident_records"


def with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome flag as an integer and as the double training label."""
    df = cleaning.clean_model_inputs(incident_records(spark, data_dir)).transform(cleaning.with_label)
    return df.select("eventid", "success", "label")


WITH_LABEL_SQL = f"""
SELECT eventid, coalesce({int_sql('success')}, 0) AS success,
       CAST(coalesce({int_sql('success')}, 0) AS DOUBLE) AS label
FROM incident_records"""


# --------------------------------------------------------------------------- encoding


def fit_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-to-index dictionaries of the six text categories, most frequent first."""
    model = features.fit_category_index(incident_records(spark, data_dir), CATEGORY_COLUMNS)
    return features.dictionary_table(spark, model)


_DICTIONARY_CTE = """
WITH cats AS (
  SELECT 'country_txt' AS column_name, country_txt AS value FROM incident_records
  UNION ALL SELECT 'region_txt', region_txt FROM incident_records
  UNION ALL SELECT 'city', city FROM incident_records
  UNION ALL SELECT 'attacktype1_txt', attacktype1_txt FROM incident_records
  UNION ALL SELECT 'targtype1_txt', targtype1_txt FROM incident_records
  UNION ALL SELECT 'weaptype1_txt', weaptype1_txt FROM incident_records
),
dict AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER)
           AS category_index
  FROM cats WHERE value IS NOT NULL GROUP BY column_name, value
),
sizes AS (SELECT column_name, count(*) AS size FROM dict GROUP BY column_name)"""

FIT_CATEGORY_INDEX_SQL = _DICTIONARY_CTE + "\nSELECT column_name, value, category_index FROM dict"


def _index_sql(col: str) -> str:
    return (
        f"coalesce((SELECT CAST(category_index AS DOUBLE) FROM dict d WHERE d.column_name = '{col}' "
        f"AND d.value = r.{col}), (SELECT CAST(size AS DOUBLE) FROM sizes s WHERE s.column_name = '{col}'))"
    )


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text category replaced by its dictionary index (NULL gets the dictionary size)."""
    records = incident_records(spark, data_dir)
    model = features.fit_category_index(records, CATEGORY_COLUMNS)
    return features.index_categories(records, model).select("eventid", *INDEXED_COLUMNS)


INDEX_CATEGORIES_SQL = _DICTIONARY_CTE + f"""
SELECT eventid, {', '.join(f'{_index_sql(c)} AS {c}_indexed' for c in CATEGORY_COLUMNS)}
FROM incident_records r"""


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, indexed records (dictionaries fit on all rows) with split and fold."""
    records = incident_records(spark, data_dir)
    cleaned = features.clean_for_model(records)
    model = features.fit_category_index(records, CATEGORY_COLUMNS)
    return features.index_categories(cleaned, model).transform(features.with_split)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full 14-input layout (outcome last) as one array per incident."""
    df = model_inputs(spark, data_dir).transform(features.assemble_features, ALL_FEATURES)
    return df.select("eventid", features.features_as_array("features").alias("features"))


_FEATURE_VALUES_CTE = _DICTIONARY_CTE + f""",
num AS (
  SELECT r.eventid, {_NUMERIC_SQL.replace('(iyear', '(r.iyear').replace('(imonth', '(r.imonth').replace('(iday', '(r.iday')},
         {', '.join(f'{_index_sql(c)} AS {c}_indexed' for c in CATEGORY_COLUMNS)}
  FROM incident_records r
)"""

ASSEMBLE_FEATURES_SQL = _FEATURE_VALUES_CTE + f"""
SELECT eventid, [{', '.join(ALL_FEATURES)}] AS features FROM num"""


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready rows: the 13 features as an array and the double label."""
    df = model_inputs(spark, data_dir).transform(features.assemble_features, FEATURES).transform(features.with_label)
    return df.select("eventid", features.features_as_array("features").alias("features"), "label")


PREPARE_FEATURES_SQL = _FEATURE_VALUES_CTE + f"""
SELECT eventid, [{', '.join(FEATURES)}] AS features, success AS label FROM num"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 split and five folds from hashes of the incident id."""
    return features.with_split(incident_records(spark, data_dir).select("eventid")).select("eventid", "split", "fold")


def _hash_sql(salt: str) -> str:
    return f"CAST(concat('0x', substr(md5(concat('{salt}', CAST(eventid AS VARCHAR))), 1, 8)) AS BIGINT)"


TRAIN_TEST_SPLIT_SQL = f"""
SELECT eventid, CASE WHEN {_hash_sql('42:')} / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split,
       CAST({_hash_sql('fold42:')} % 5 AS INTEGER) AS fold
FROM incident_records"""


def feature_table_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Model-ready features as named doubles with the split, written partitioned by split.

    The category dictionaries are saved beside the table, both below ``target`` (a fresh
    folder if none is named), replacing those of an earlier run.  Returns the table read back.
    """
    records = incident_records(spark, data_dir)
    cleaned = features.clean_for_model(records)
    model = features.fit_category_index(records, CATEGORY_COLUMNS)
    table = (
        features.index_categories(cleaned, model)
        .transform(features.with_split)
        .transform(features.with_label)
        .select("eventid", *FEATURES, "label", "split")
    )
    out = target or fresh_dir(spark, "feature_table_export")
    table.write.mode("overwrite").partitionBy("split").parquet(f"{out}/features")
    features.dictionary_table(spark, model).write.mode("overwrite").parquet(f"{out}/dictionaries")
    return spark.read.parquet(f"{out}/features").select("eventid", *FEATURES, "label", "split")


FEATURE_TABLE_EXPORT_SQL = _FEATURE_VALUES_CTE + f"""
SELECT eventid, {', '.join(FEATURES)}, success AS label,
       CASE WHEN {_hash_sql('42:')} / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split
FROM num"""


# --------------------------------------------------------------------------- models


def model_table(spark: SparkSession, data_dir: str, feature_cols=FEATURES) -> DataFrame:
    """Features vector, label, split and fold for every record."""
    return (
        model_inputs(spark, data_dir)
        .transform(features.assemble_features, feature_cols)
        .transform(features.with_label)
        .select("eventid", "features", "label", "split", "fold")
    )


def _parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    table = model_table(spark, data_dir)
    return table.filter(F.col("split") == "train"), table.filter(F.col("split") == "test")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """One logistic regression (regularisation 0.01, pure L2) as ``(term, coefficient)`` rows."""
    train, _ = _parts(spark, data_dir)
    model = models.fit_logistic(train, 0.01, 0.0)
    return models.coefficient_table(spark, model, FEATURES)


def fit_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """A (10, 5) network fit on training rows; class-1 probability of every test row."""
    train, test = _parts(spark, data_dir)
    model = models.fit_mlp(train, (10, 5))
    return models.predict(model, test).select("eventid", "probability", "prediction")


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 5-fold area under ROC of every point of the logistic regression grid."""
    train, _ = _parts(spark, data_dir)
    _, table = models.tune_logistic(train)
    return table


def tune_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 5-fold area under ROC of the two network layouts."""
    train, _ = _parts(spark, data_dir)
    _, table = models.tune_mlp(train)
    return table


def tuned_logistic_model(spark: SparkSession, data_dir: str):
    """Best grid point of the logistic regression search, refit on all training rows."""
    train, _ = _parts(spark, data_dir)
    model, _ = models.tune_logistic(train)
    return model.best_model


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the tuned logistic regression."""
    train, test = _parts(spark, data_dir)
    model, _ = models.tune_logistic(train)
    return models.predict(model.best_model, test).select("eventid", "probability", "prediction")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (0.01, L2) against a (10, 5) network on the same test rows."""
    train, test = _parts(spark, data_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=2) as pool:
            lr = pool.submit(models.fit_logistic, train, 0.01, 0.0)
            mlp = pool.submit(models.fit_mlp, train, (10, 5))
            fitted = {models.LOGISTIC_NAME: lr.result(), models.MLP_NAME: mlp.result()}
    finally:
        train.unpersist()
    return models.compare_models(fitted, test)


def train_models(records: DataFrame, target: str) -> DataFrame:
    """Tune, compare and save both classifiers.

    Category dictionaries are learnt on training rows only (unseen values
    get one extra index), both models are tuned by 5-fold cross-validation on
    training rows and the refit best models are compared on the test rows.
    ``target`` gets the dictionaries, the grid scores, both models, the test predictions
    and the comparison, which is returned; the job fails if it holds earlier ones.  Scores of
    single fits are kept there too, so a job that was stopped during the search can be
    started again and goes on.
    """
    spark = records.sparkSession
    rows = (
        features.clean_for_model(records.select("eventid", *CATEGORY_COLUMNS, *cleaning.ML_NUMERIC))
        .transform(features.with_split)
        .transform(features.with_label)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        train_rows = rows.filter(F.col("split") == "train")
        test_rows = rows.filter(F.col("split") == "test")
        index = features.fit_category_index(train_rows)
        encode = lambda part: features.index_categories(part, index).transform(features.assemble_features)
        train = encode(train_rows).select("eventid", "features", "label", "fold")
        test = encode(test_rows).select("eventid", "features", "label")
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
        with ThreadPoolExecutor(max_workers=2) as pool:
            lr_search = pool.submit(models.tune_logistic, train, store=f"{target}/search")
            mlp_search = pool.submit(models.tune_mlp, train, store=f"{target}/search")
            lr, lr_grid = lr_search.result()
            mlp, mlp_grid = mlp_search.result()
        index.table.write.parquet(f"{target}/dictionaries")
        lr_grid.write.parquet(f"{target}/logistic_grid")
        mlp_grid.write.parquet(f"{target}/mlp_grid")
        best = {models.LOGISTIC_NAME: lr.best_model, models.MLP_NAME: mlp.best_model}
        for name, model in best.items():
            model.save(f"{target}/{_SAVED_MODELS[name][0]}")
            models.predict(model, test).withColumn("model", F.lit(name)).write.mode("append").parquet(
                f"{target}/test_predictions"
            )
        models.compare_models(best, test).write.parquet(f"{target}/comparison")
        train.unpersist()
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{target}/comparison")


# Folder and class of each saved model.
_SAVED_MODELS = {
    models.LOGISTIC_NAME: ("logistic_model", LogisticRegressionModel),
    models.MLP_NAME: ("mlp_model", PipelineModel),
}


def score_with_saved_models(records: DataFrame, target: str) -> DataFrame:
    """Score every distinct incident with the models that :func:`train_models` saved in ``target``.

    Returns ``model, eventid, split, probability, prediction``; nothing is trained.
    """
    table = records.sparkSession.read.parquet(f"{target}/dictionaries")
    sizes = {r[0]: r[1] for r in table.groupBy("column_name").count().collect()}
    index = features.CategoryIndex(CATEGORY_COLUMNS, table, sizes)
    incidents = quality.one_per_key(records, "eventid", [*CATEGORY_COLUMNS, *cleaning.ML_NUMERIC])
    rows = features.index_categories(features.clean_for_model(incidents), index).transform(features.assemble_features)
    ready = rows.transform(features.with_split).select("eventid", "split", "features")
    scored = [
        models.predict(kind.load(f"{target}/{folder}"), ready, keep=("eventid", "split")).select(F.lit(name).alias("model"), "*")
        for name, (folder, kind) in _SAVED_MODELS.items()
    ]
    return reduce(DataFrame.unionByName, scored)


def train_and_save_models(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Train on records delivered as CSV, save everything to ``target`` and score from there."""
    records = csv_io.read_csv(spark, path, csv_io.RECORDS_SCHEMA)
    train_models(records, target)
    return score_with_saved_models(records, target)


def backtest_by_year(records: DataFrame, parallelism: int = 8) -> DataFrame:
    """How well outcomes could have been predicted ahead of time.

    For every year but the first a logistic regression is fit on all earlier years, with
    category dictionaries learnt from them alone, and tested on that year.  Returns one row
    per year: ``iyear, train_rows, test_rows, accuracy, auc``; ``auc`` is NULL if the year
    has one outcome only.  All years are fit in common passes over the rows, see
    :mod:`incidentlab.operators.yearly`; ``parallelism`` years are measured at a time.
    """
    spark = records.sparkSession
    path = fresh_dir(spark, "backtest")
    cleaned = features.clean_for_model(records.select("eventid", *CATEGORY_COLUMNS, *cleaning.ML_NUMERIC))
    features.with_label(cleaned).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    sizes = {int(r["iyear"]): r["count"] for r in rows.groupBy("iyear").count().collect()}
    years = sorted(sizes)
    schema = "iyear int, train_rows long, test_rows long, accuracy double, auc double"
    if len(years) < 2:
        return spark.createDataFrame([], schema)
    yearly.score_each_year(rows, years, 0.01).write.partitionBy("iyear").parquet(f"{path}/scored")
    scored = spark.read.schema("label double, probability double, prediction double, iyear int").parquet(f"{path}/scored")

    def test_year(year: int) -> tuple[int, int, int, float, float | None]:
        own = scored.where(F.col("iyear") == year)
        earlier = sum(n for y, n in sizes.items() if y < year)
        return year, earlier, sizes[year], accuracy(own).first()["accuracy"], auc_value(own, score_col="probability")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        found = list(pool.map(test_year, years[1:]))
    return spark.createDataFrame(found, schema)


def backtest_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly backtest over the standard records."""
    return backtest_by_year(incident_records(spark, data_dir))


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classification job end to end over the standard records; returns the comparison."""
    return train_models(incident_records(spark, data_dir), fresh_dir(spark, "training_job"))
