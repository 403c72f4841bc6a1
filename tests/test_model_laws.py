"""Laws the classifiers must satisfy on held-out incidents (sf0.01)."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from incidentlab.functions.parsing import parse_int
from incidentlab.operators import features
from incidentlab.plans import feed, training
from incidentlab.sources.tables import incident_records


def _majority_share(spark, data_dir):
    test = features.with_split(incident_records(spark, data_dir)).filter(F.col("split") == "test")
    share = test.select(F.avg((F.coalesce(parse_int("success"), F.lit(0)) == 1).cast("double"))).first()[0]
    return max(share, 1 - share)


def test_compare_models_beats_majority_and_chance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    majority = _majority_share(spark, data_dir)
    rows = {r.model: r for r in training.compare_models(spark, data_dir).collect()}
    assert set(rows) == {"Logistic Regression", "Neural Network (MLP)"}
    for r in rows.values():
        assert 0.6 <= r.auc <= 0.97
        assert r.accuracy >= majority - 0.01


def test_logistic_grid_scores(spark, data_root):
    rows = training.tune_logistic(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(rows) == 9 and sum(r.is_best for r in rows) == 1
    best = max(rows, key=lambda r: r.mean_auc)
    assert best.is_best and all(0.5 - 1e-9 <= r.mean_auc <= 1 for r in rows)
    full_l1 = next(r for r in rows if r.reg_param == 1.0 and r.elastic_net == 1.0)
    assert abs(full_l1.mean_auc - 0.5) < 0.01


def test_training_job_beats_majority_and_chance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = {r.model: r for r in training.training_job(spark, data_dir).collect()}
    majority = _majority_share(spark, data_dir)
    assert len(rows) == 2 and all(0.6 <= r.auc <= 0.97 and r.accuracy >= majority - 0.01 for r in rows.values())


def test_only_new_feed_incidents_are_scored_once(spark, small_dir):
    rows = feed.score_feed_incidents(spark, small_dir).collect()
    known = {r.eventid for r in incident_records(spark, small_dir).select("eventid").collect()}
    assert rows and len({r.eventid for r in rows}) == len(rows) and not known & {r.eventid for r in rows}
    assert all(0 <= r.probability <= 1 and r.prediction == float(r.probability > 0.5) for r in rows)
