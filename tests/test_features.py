"""Category dictionaries, feature vectors and the hash split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incidentlab.operators import features


def test_dictionary_is_frequency_then_value_and_null_gets_size(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "city string")
    model = features.fit_category_index(df, ["city"])
    table = [tuple(r) for r in features.dictionary_table(spark, model).orderBy("category_index").collect()]
    assert table == [("city", "c", 0), ("city", "a", 1), ("city", "b", 2)]
    indexed = [r.city_indexed for r in features.index_categories(df, model).collect()]
    assert indexed == [2.0, 1.0, 0.0, 0.0, 3.0]


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "eventid")
    a = {tuple(r) for r in features.with_split(df).collect()}
    b = {tuple(r) for r in features.with_split(df.repartition(7)).collect()}
    assert a == b
    train = sum(1 for r in a if r[1] == "train")
    assert 0.65 < train / len(a) < 0.75
    assert {r[2] for r in a} == {0, 1, 2, 3, 4}


def test_split_hash_known_value(spark):
    df = spark.createDataFrame([(1,)], "eventid long")
    import hashlib

    h = int(hashlib.md5(b"42:1").hexdigest()[:8], 16)
    got = df.select(features.split_hash(F.col("eventid"), "42:")).collect()[0][0]
    assert got == h


def test_label_is_refused_as_feature(spark):
    df = spark.createDataFrame([(1,)], "eventid long")
    with pytest.raises(ValueError):
        features.prepare_features(df, feature_cols=features.ALL_FEATURES)
