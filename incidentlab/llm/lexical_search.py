"""Rank the documents of a corpus for a set of short texts by the terms they share.

A term counts for more the fewer documents hold it, and each further occurrence in a
document adds less; long documents need more occurrences.  Weights and impacts are whole
numbers, so scores do not depend on the order of summation and ties are real ties.

The short texts are few enough to visit every document: their weights form a dense
matrix over their own vocabulary, the documents' impacts another, and one matrix product
scores a whole tile.  Products run in double precision, which adds whole numbers exactly
below 2**53; wider vocabularies are cut into tiles that stay below.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from incidentlab.llm.tables import saved, text_bytes

# Impacts are in millionths, weights in thousandths.
IMPACT = 1_000_000
WEIGHT = 1_000
# Length normalisation in percent: how much of a document's length counts.
LENGTH_SHARE = 90
# Occurrences at which a document of average length reaches half the highest impact, times ten.
SATURATION = 8

EXACT = 1 << 53
TILE_ITEMS, TILE_TERMS, TILE_DOCS = 512, 4_096, 1_024
# Distinct terms of items that one pass over the documents looks for, about.
PASS_TERMS = 2_000_000

_SPACE = ord(" ")
# A-Z becomes a-z; other ASCII characters that are no letter or digit separate terms.
_FOLD = bytes(b + 32 if chr(b).isupper() and b < 128 else b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_FOLD).split()


def _item_terms(items: DataFrame, item_id: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [list(set(terms(text))) for text in batch.column(1).to_pylist()]
            own = np.repeat(np.arange(len(held)), [len(x) for x in held])
            flat = pa.array([t for x in held for t in x], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own)), flat], ["item_id", "term"])

    return items.select(F.col(item_id).cast("long"), text_bytes()).mapInArrow(run, "item_id long, term binary").distinct()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document the number of all its terms, ``n``, and how often it holds those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, held, ids, times = [], [0], [], []
            for text in batch.column(1).to_pylist():
                found = terms(text)
                counts = Counter(found)
                own = [t for t in counts if t in known]
                sizes.append(len(found))
                ids += [known[t] for t in own]
                times += [counts[t] for t in own]
                held.append(len(ids))
            lists = [pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(x, pa.int32())) for x in (ids, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes()).mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


@dataclass(frozen=True)
class Tile:
    """Weights of neighbouring items over some terms: ``weight`` stands at ``row, column``."""

    first: int
    items: int
    terms: np.ndarray
    row: np.ndarray
    column: np.ndarray
    weight: np.ndarray

    def matrix(self) -> np.ndarray:
        dense = np.zeros((self.items, len(self.terms)))
        dense[self.row, self.column] = self.weight
        return dense


def cut_tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray, n_items: int) -> list[Tile]:
    """Cut the items' weights into tiles, each with only the terms that its items use."""
    width = max(1, min(TILE_TERMS, (EXACT - 1) // (IMPACT * max(1, int(weight.max(initial=1))))))
    tiles = []
    for first in range(0, n_items, TILE_ITEMS):
        own = np.flatnonzero((item >= first) & (item < first + TILE_ITEMS))
        used, column = np.unique(term[own], return_inverse=True)
        for low in range(0, len(used), width):
            part = own[(column >= low) & (column < low + width)]
            at = column[(column >= low) & (column < low + width)] - low
            tiles.append(Tile(first, min(TILE_ITEMS, n_items - first), used[low : low + width], item[part] - first, at, weight[part]))
    return tiles


@dataclass
class Best:
    """The best hits of each item so far, ordered by item, falling score and rising document."""

    k: int
    item: np.ndarray
    score: np.ndarray
    missing: np.ndarray
    doc: np.ndarray

    def add(self, first: int, scores: np.ndarray, missing: np.ndarray, doc: np.ndarray) -> None:
        """Take in the scores of a tile, one row per item from ``first``, one column per document."""
        if scores.shape[1] > self.k:
            # Everything that ties with the k-th score stays until documents are compared.
            least = np.partition(scores, -self.k, axis=1)[:, -self.k]
        else:
            least = np.zeros(len(scores), np.int64)
        row, column = np.nonzero((scores >= least[:, None]) & (scores > 0))
        item = np.append(self.item, row + first)
        score = np.append(self.score, scores[row, column])
        missing, doc = np.append(self.missing, missing[column]), np.append(self.doc, doc[column])
        order = np.lexsort((doc, missing, -score, item))
        item = item[order]
        begin = np.flatnonzero(np.append(True, item[1:] != item[:-1])) if len(item) else np.empty(0, np.int64)
        place = np.arange(len(item)) - np.repeat(begin, np.diff(np.append(begin, len(item))))
        kept = order[place < self.k]
        self.item, self.score, self.missing, self.doc = item[place < self.k], score[kept], missing[kept], doc[kept]


def tile_scores(tiles: list[Tile], row: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of ``n_docs`` documents for the items of every row of tiles, with its first item."""
    total: np.ndarray | None = None
    for i, tile in enumerate(tiles):
        column = np.minimum(np.searchsorted(tile.terms, term), len(tile.terms) - 1)
        own = tile.terms[column] == term
        dense = np.zeros((len(tile.terms), n_docs))
        dense[column[own], row[own]] = impact[own]
        part = (tile.matrix() @ dense).astype(np.int64)
        total = part if total is None else total + part
        if i + 1 == len(tiles) or tiles[i + 1].first != tile.first:
            yield tile.first, total
            total = None


def _best_of_task(counted: DataFrame, tiles: list[Tile], item_ids: list[int | None], k: int) -> DataFrame:
    """The ``k`` best documents of each item in every task."""
    shared = counted.sparkSession.sparkContext.broadcast((tiles, item_ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, item_ids = shared.value
        best = Best(k, *(np.empty(0, t) for t in (np.int64, np.int64, bool, np.int64)))
        for whole in batches:
            for start in range(0, whole.num_rows, TILE_DOCS):
                batch = whole.slice(start, TILE_DOCS)
                doc, burden, held, times = batch.columns
                row = np.repeat(np.arange(batch.num_rows), np.diff(held.offsets.to_numpy()))
                tf = times.flatten().to_numpy().astype(np.int64)
                impact = WEIGHT * IMPACT * tf // (1_000 * tf + SATURATION * burden.to_numpy()[row])
                missing = doc.is_null().to_numpy(zero_copy_only=False)
                ids = doc.fill_null(0).to_numpy()
                for first, scores in tile_scores(tiles, row, held.flatten().to_numpy(), impact, batch.num_rows):
                    best.add(first, scores, missing, ids)
        columns = [
            pa.array(item_ids, pa.int64()).take(pa.array(best.item)),
            pa.array(best.doc, pa.int64(), mask=best.missing),
            pa.array(best.score),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, "item_id long, doc_id long, score long")


def _pass(docs: DataFrame, wanted: list[tuple], k: int) -> DataFrame:
    """The best documents of the items whose ``(item_id, term)`` are given."""
    item_ids = sorted({i for i, _ in wanted}, key=lambda i: (i is None, i or 0))
    numbers = {item: n for n, item in enumerate(item_ids)}
    vocabulary = {term: n for n, term in enumerate(sorted({t for _, t in wanted}))}
    counted = saved(count_terms(docs, vocabulary).where("n > 0"), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.floor(WEIGHT * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    item, term = (np.array(x, np.int64) for x in zip(*((numbers[i], vocabulary[t]) for i, t in wanted), strict=True))
    tiles = cut_tiles(item, term, weights[term], len(item_ids))
    length = F.expr(f"CAST({100 - LENGTH_SHARE} + ({LENGTH_SHARE} * CAST(n AS DECIMAL(19)) * {n_docs}) DIV {max(n_terms, 1)} AS LONG)")
    return _best_of_task(counted.select("doc_id", length.alias("burden"), "terms", "times"), tiles, item_ids, k)


def search(docs: DataFrame, items: DataFrame, k: int = 10, item_id: str = "item_id") -> DataFrame:
    """The ``k`` documents that suit each item best, by the terms they share.

    Returns ``item_id, rank`` (from 1), ``doc_id`` and ``score``, for scores above 0; equal
    scores are ordered by ``doc_id``, missing ones last.  Documents and items have a ``text``;
    null texts hold no terms.  Rows that repeat an ``item_id`` are one item with the terms of
    all; rows that repeat a ``doc_id`` are documents of their own.

    The items' terms are sent to every task, in as many passes over the documents as keep
    them small; one item's terms have to fit a task.
    """
    wanted = saved(_item_terms(items, item_id), "item-terms")
    passes = -(-wanted.count() // PASS_TERMS)
    number = F.pmod(F.xxhash64("item_id"), F.lit(max(passes, 1)))
    of_pass = ([tuple(r) for r in wanted.where(number == i).collect()] for i in range(passes))
    found = [_pass(docs, own, k) for own in of_pass if own]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
