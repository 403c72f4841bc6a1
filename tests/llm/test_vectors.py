"""Vector search against brute force."""

from __future__ import annotations

import numpy as np

from incidentlab.llm.vector_search import nearest_vectors


def exact(vectors: dict[int, list[float]], query: int, k: int) -> list[tuple[float, int]]:
    q = np.array(vectors[query])
    return sorted((-(np.array(v) * q).sum(), i) for i, v in vectors.items() if i != query)[:k]


def test_recall_and_scores(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = {i: (centres[i % 30] + rng.normal(size=16) * (0.2 + i % 3)).tolist() for i in range(3_000)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id % 20 = 0"), k=10, list_size=60).collect()
    assert len(got) == 150 * 10
    hits = 0
    for query in range(0, 3_000, 20):
        expected = exact(vectors, query, 10)
        own = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(abs(s - np.dot(vectors[query], vectors[v])) < 1e-9 for _, v, s in own)
        hits += len({v for _, v, _ in own} & {i for _, i in expected})
    assert hits / 1_500 >= 0.9


def test_odd_vectors_and_ties(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(50, [0.5, 0.5]), (60, None), (61, [0.0, 0.0]), (62, [float("nan"), 1.0]), (63, [None, 1.0]), (64, [1.0]), (65, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    got = nearest_vectors(table, table, k=5).collect()
    by_query = {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in (0, 3, 39, 50)}
    assert by_query == {0: [1, 2, 3, 4, 5], 3: [0, 1, 2, 4, 5], 39: [0, 1, 2, 3, 4], 50: [0, 1, 2, 3, 4]}
    assert {r.query_id for r in got} == {*range(40), 50}
    assert nearest_vectors(table.where("vec_id > 59"), table).count() == 0


def test_repeated_queries_get_the_same_hits(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(600)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = table.where("vec_id < 10")
    once = nearest_vectors(table, asked, k=6, list_size=50).collect()
    assert len(once) == 60
    assert sorted(nearest_vectors(table, asked.unionAll(asked), k=6, list_size=50).collect()) == sorted(once)
