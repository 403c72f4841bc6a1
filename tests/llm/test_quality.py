"""The quality score on held-out texts, its densities and odd rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from incidentlab.llm import quality
from tests.llm.corpus import odd_rows, sentence, table


def poor(seed: int) -> str:
    """A deliberately spoiled text, made up for the test: repeated words, shouting or strewn signs."""
    words = sentence(seed, 60).split()
    return [" ".join(w for w in words for _ in range(4)), " ".join(w.upper() + "!!" for w in words), " ".join(w + "$$#" for w in words)][seed % 3]


def measured(spark, rows: list[tuple]):
    return quality.measure(table(spark, rows))


def test_held_out_texts(spark):
    rows = [(i, sentence(i, 20 + i % 90).capitalize() + ".") for i in range(300)] + [(1_000 + i, poor(i)) for i in range(90)]
    random.Random(1).shuffle(rows)
    table_ = measured(spark, rows)
    model = quality.fit(table_.where("doc_id % 3 > 0").withColumn("good", F.col("doc_id") < 1_000))
    found = quality.score(table_.where("doc_id % 3 = 0"), model).collect()
    assert len(found) == 130 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert np.mean([r.predicted == (r.doc_id < 1_000) for r in found]) >= 0.97


def test_odds_are_those_of_two_normal_distributions(spark):
    rows = [(i, sentence(i, 15 + i % 40) + "." * (i % 7) + "\nX" * (i % 5)) for i in range(80)]
    table_ = measured(spark, rows)
    values = {r.doc_id: np.array(r.statistics) for r in table_.collect()}
    good = {i: i % 4 > 0 for i in values}
    model = quality.fit(table_.withColumn("good", F.col("doc_id") % 4 > 0), shrinkage=0.3, ridge=0.1)
    every = np.array([values[i] for i in sorted(values)])
    labels = np.array([good[i] for i in sorted(values)])
    every = (every - every.mean(0)) / np.maximum(every.std(0), 1e-6)
    own = [np.cov(every[labels == label].T, bias=True) for label in (False, True)]
    within = own[0] * (~labels).mean() + own[1] * labels.mean()
    density = []
    for label, cov in zip((False, True), own, strict=True):
        cov = 0.7 * cov + 0.3 * within
        cov = 0.9 * cov + 0.1 * np.eye(len(cov)) * np.trace(cov) / len(cov)
        away = every - every[labels == label].mean(0)
        distance = np.einsum("ij,ij->i", away @ np.linalg.inv(cov), away)
        density.append(np.log((labels == label).mean()) - np.linalg.slogdet(cov)[1] / 2 - distance / 2)
    found = sorted(quality.score(table_, model).collect())
    assert np.allclose([r.log_odds for r in found], density[1] - density[0], rtol=1e-4, atol=1e-4)


def test_odd_rows_and_missing_classes(spark):
    table_ = measured(spark, [*odd_rows(), (None, "x")])
    assert table_.count() == 10
    both = table_.withColumn("good", F.when(F.col("doc_id") != 3, F.col("doc_id") > 4))
    assert all(0 <= r.score <= 1 for r in quality.score(table_, quality.fit(both)).collect())
    for label, expected in ((True, 1.0), (False, 0.0), (None, 0.5)):
        model = quality.fit(table_.withColumn("good", F.lit(label).cast("boolean")))
        assert {r.score for r in quality.score(table_, model).collect()} == {expected}
    assert quality.score(table_.where("doc_id > 99"), model).count() == 0
