"""Approximate jobs stay within their stated error of the exact answer (sf0.01)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from incidentlab.plans import eda, records
from incidentlab.sources.tables import incident_records


def test_distinct_cities_within_error(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = {r.country: r.approx_cities for r in records.approx_distinct_cities_by_country(spark, data_dir).collect()}
    exact = {
        r.country: r.n
        for r in incident_records(spark, data_dir).groupBy("country").agg(F.count_distinct("city").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= max(2, 0.15 * n), (country, approx[country], n)


def test_sketch_quartiles_are_values_near_their_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    clean = eda.clean_digest(spark, data_dir)
    rows = {r.column_name: r for r in eda.approx_box_stats(spark, data_dir).collect()}
    for name, row in rows.items():
        values = sorted(v[0] for v in clean.select(name).collect())
        n = len(values)
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert q in set(values)
            below = sum(v < q for v in values)
            at_or_below = sum(v <= q for v in values)
            assert below <= p * n + 0.001 * n and at_or_below >= p * n - 0.001 * n, (name, p)
        outliers = sum(v < row.q1 - 1.5 * row.iqr or v > row.q3 + 1.5 * row.iqr for v in values)
        assert outliers == row.outlier_count
