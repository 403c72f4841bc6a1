"""Approximate search for the largest inner products, over balanced posting lists.

Vectors are assigned to the posting lists of their nearest centroids.  A vector near a
boundary is stored in several lists, so that a query needs few of them; lists are
chosen by how their centroid's distance compares with the nearest one.  Centroids are
found through a neighbour graph that every task holds in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from incidentlab.llm.tables import saved, whole_groups

# Vectors and queries of one list that meet in a task; longer lists are cut into tiles.
TILE = 2_000


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, the nearest neighbours of each, and the places where a search begins."""

    centroids: np.ndarray
    neighbours: np.ndarray
    entries: np.ndarray

    def nearest(self, vectors: np.ndarray, count: int, beam: int = 48) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest centroids of each vector and their squared distances.

        Best-first search: open the nearest centroid not yet opened, look at its
        neighbours, and stop when a whole beam of nearest ones has been opened.
        """
        n, total = len(vectors), len(self.centroids)
        beam, count = min(max(beam, count), total), min(count, total)
        distance = np.full((n, total), np.inf, np.float32)
        opened = np.zeros((n, total), bool)
        rows = np.arange(n)[:, None]
        norms = (self.centroids**2).sum(1)
        own = (vectors**2).sum(1)
        distance[:, self.entries] = own[:, None] - 2 * vectors @ self.centroids[self.entries].T + norms[self.entries]
        active = np.arange(n)
        while len(active):
            best = np.argpartition(distance[active], beam - 1, axis=1)[:, :beam] if beam < total else np.tile(np.arange(total), (len(active), 1))
            waiting = np.where(opened[active[:, None], best] | np.isinf(distance[active[:, None], best]), np.inf, distance[active[:, None], best])
            pick = waiting.argmin(1)
            going = np.isfinite(waiting[np.arange(len(active)), pick])
            active, node = active[going], best[np.arange(len(going)), pick][going]
            opened[active, node] = True
            near = self.neighbours[node]
            products = np.einsum("ij,ikj->ik", vectors[active], self.centroids[near])
            distance[active[:, None], near] = own[active, None] - 2 * products + norms[near]
        found = np.argpartition(distance, count - 1, axis=1)[:, :count]
        found = np.take_along_axis(found, np.argsort(distance[rows, found], axis=1), 1)
        return found, np.maximum(distance[rows, found], 0)


def train_centroids(sample: np.ndarray, count: int, rounds: int = 8, degree: int = 16, seed: int = 5) -> CentroidGraph:
    """Balanced k-means: a centroid that attracts too many vectors is pushed away from them."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), count, replace=False)].copy()
    penalty = np.zeros(count, np.float32)
    for _ in range(rounds):
        distance = (centroids**2).sum(1) - 2 * sample @ centroids.T
        owner = (distance + penalty).argmin(1)
        sizes = np.bincount(owner, minlength=count)
        spread = float(distance.std()) / 4
        penalty += spread * (sizes / max(1.0, len(sample) / count) - 1).clip(-1, 1).astype(np.float32) / 2
        sums = np.zeros_like(centroids)
        np.add.at(sums, owner, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids).astype(np.float32)
    between = (centroids**2).sum(1) - 2 * centroids @ centroids.T
    neighbours = np.argsort(between, axis=1)[:, : min(degree, count)]
    entries = rng.choice(count, min(count, max(8, count // 32)), replace=False)
    return CentroidGraph(centroids, neighbours, entries)


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    max_sample: int = 20_000,
    list_size: int = 1_000,
    max_lists: int = 2_048,
    copies: int = 3,
    copy_ratio: float = 1.1,
    probes: int = 32,
    probe_ratio: float = 1.6,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself excluded.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id, rank`` (from 1),
    ``vec_id, score``; ties go to the smaller ``vec_id``, scores are double-precision
    products of the original vectors.  Vectors that are null, zero, of another length
    than most, or hold null or non-finite values take no part.  Centroids are trained on
    about ``max_sample`` vectors; every vector is indexed.  A vector is copied to up to
    ``copies`` lists whose distance is within ``copy_ratio`` of the nearest; a query reads
    up to ``probes`` lists within ``probe_ratio``.  Centroids, at most ``max_lists``, are
    sent to every executor.
    """
    usable = F.exists("embedding", lambda x: x != 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    narrow = all(t.schema["embedding"].dataType.simpleString() == "array<float>" for t in (vectors, queries))
    kind = "array<float>" if narrow else "array<double>"
    columns = [F.col("vec_id").cast("long"), F.col("embedding").cast(kind)]
    clean = vectors.where(usable).select(*columns)
    lengths = clean.groupBy(F.size("embedding").alias("dim")).agg(F.count("*").alias("n"), F.max(_squared_norm()).alias("norm"))
    first = lengths.orderBy(F.desc("n"), "dim").first()
    spark = vectors.sparkSession
    empty = "query_id long, rank int, vec_id long, score double"
    if first is None:
        return spark.createDataFrame([], empty)
    dim, total, longest = first
    clean = clean.where(F.size("embedding") == dim)
    # Of equal vectors no query can need more than the first k + 1.
    copy = Window.partitionBy("embedding").orderBy("vec_id")
    posted = saved(clean.withColumn("copy", F.row_number().over(copy)).where(F.col("copy") <= k + 1).drop("copy"), "search-vectors")
    asked = queries.where(usable & (F.size("embedding") == dim)).select(*columns)

    share = min(1.0, max_sample / total)
    picked = posted.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < max(1, int(share * 1_000_000))).select("embedding").toPandas()
    if not len(picked):
        picked = posted.limit(1).select("embedding").toPandas()
    sample = _extended(np.stack(picked["embedding"].to_numpy()).astype(np.float64), longest)
    graph = train_centroids(sample, max(1, min(max_lists, total // list_size, len(sample))))
    shared = spark.sparkContext.broadcast(graph)

    def assign(side: int, count: int, ratio: float):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(i, 1_024) for i in range(0, batch.num_rows, 1_024)):
                    raw = _matrix(part.column(1), dim)
                    points = _extended(raw, longest) if side == 0 else _directions(raw, longest)
                    lists, distance = shared.value.nearest(points, count)
                    keep = distance <= ratio**2 * distance[:, :1] + 1e-6
                    row, place = np.nonzero(keep)
                    at = pa.array(row)
                    columns = [pa.array(lists[row, place].astype(np.int32)), pa.array(place == 0), part.column(0).take(at), part.column(1).take(at)]
                    yield pa.RecordBatch.from_arrays(columns, ["list", "is_nearest", "vec_id", "embedding"])

        return run

    listed = f"list int, is_nearest boolean, vec_id long, embedding {kind}"
    sides = saved(
        posted.mapInArrow(assign(0, copies, copy_ratio), listed).withColumn("side", F.lit(0)).unionByName(
            asked.mapInArrow(assign(1, probes, probe_ratio), listed).withColumn("side", F.lit(1))
        ),
        "posting-lists",
    )
    # The nearest list alone tells how good a hit must be; the other lists return only such hits.
    nearest = _ranked(_hits(sides.where("is_nearest").withColumn("least", F.lit(float("-inf"))), dim, k), k)
    least = nearest.where(F.col("rank") == k).select(F.lit(1).alias("side"), F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    bounded = sides.where("side = 1").join(least, ["side", "vec_id"], "left").unionByName(sides.where("side = 0"), allowMissingColumns=True)
    return _ranked(_hits(bounded.fillna(float("-inf"), ["least"]), dim, k), k)


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query's hits; a vector found in several lists counts once."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    best = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def _hits(sides: DataFrame, dim: int, k: int) -> DataFrame:
    """Up to ``k`` hits for each query in every tile of each list it reads, none below the query's ``least`` score."""
    size = [F.greatest(F.lit(1), F.ceil(F.count(F.when(F.col("side") == i, 1)) / TILE)).cast("int").alias(f"tiles_{i}") for i in (0, 1)]
    tile = [F.pmod(F.xxhash64("vec_id"), F.col(f"tiles_{i}")).cast("int") for i in (0, 1)]
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("side") == 0, F.col("tiles_1")).otherwise(F.col("tiles_0")) - 1))
    keys = ["list", "tile_0", "tile_1"]
    tiled = (
        sides.join(sides.groupBy("list").agg(*size), "list")
        .withColumn("other", other)
        .withColumn("tile_0", F.when(F.col("side") == 0, tile[0]).otherwise(F.col("other")))
        .withColumn("tile_1", F.when(F.col("side") == 1, tile[1]).otherwise(F.col("other")))
        .select(*keys, "side", "vec_id", "embedding", "least")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, keys):
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                part = table.slice(int(a), int(b - a)).combine_chunks()
                asks, ids, least = part.column("side").to_numpy() == 1, part.column("vec_id").to_numpy(), part.column("least").to_numpy()
                points = _matrix(part.column("embedding").chunk(0), dim)
                found = _best(points[asks], ids[asks], least[asks], points[~asks], ids[~asks], k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    return tiled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "query_id long, vec_id long, score double")


def _matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, dim).astype(np.float64)


def _squared_norm():
    return F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))


def _extended(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add a dimension that gives all vectors one length, so that near means a large inner product."""
    rest = np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def _directions(queries: np.ndarray, longest: float) -> np.ndarray:
    scaled = queries * np.sqrt(longest / (queries**2).sum(1))[:, None]
    return np.column_stack([scaled, np.zeros(len(queries))]).astype(np.float32)


def _best(
    queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best points of one tile, by score and then id, without those that score below ``least``."""
    out: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
    scores = queries @ points.T
    for query, query_id, bound, row in zip(queries, query_ids, least, scores, strict=True):
        row[ids == query_id] = -np.inf
        if len(row) > k:
            bound = max(bound, np.partition(row, -k)[-k])
        # Rounding differs between a product of matrices and one of rows, so look a little below the bound.
        slack = 1e-9 * (1 + abs(bound)) if np.isfinite(bound) else 0.0
        at = np.flatnonzero((row >= bound - slack) & (row > -np.inf))
        # Row by row, so that equal vectors get exactly equal scores.
        exact = (points[at] * query).sum(1)
        order = np.lexsort((ids[at], -exact))[:k]
        for column, values in zip(out, (np.full(len(order), query_id), ids[at][order], exact[order]), strict=True):
            column.append(values)
    return tuple(np.concatenate(x) for x in out)
