"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are cut into blocks.  Two fingerprints that differ in at
most ``max_distance`` bits leave enough blocks untouched to agree on all bits of
at least ``blocks - max_distance`` of them, so joining on every such choice of
blocks finds each close pair; the Hamming distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.llm.graph import connected_components
from incidentlab.llm.tables import saved, text_bytes, whole_groups

BITS = 64
HASH_SEED = 42
# Fingerprints of one bucket that a task compares at once; larger buckets are cut into tiles.
TILE = 4_096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one text: each bit is the majority vote of the word shingles' hashes.

    A-Z is lower-cased, words are runs without ASCII white space, repeated shingles
    vote again, fewer words than a shingle make one shingle, no words give zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 65_536):
        votes += np.unpackbits(hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit fingerprint of each whole text, as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        scan, "doc_id long, fingerprint long"
    )


def close_links(distinct: DataFrame, max_distance: int = 4, blocks: int = 6) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has one column, ``fingerprint``, without repeats.  More ``blocks``
    make longer join keys and so smaller buckets, at the price of more keys per
    fingerprint; the result stays the same.  Within a bucket a spanning forest is
    returned, not every pair.
    """
    edges = np.linspace(0, BITS, blocks + 1).astype(int)
    masks = [sum(((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges[:-1], edges[1:], strict=True) if a in chosen)
             for chosen in combinations(edges[:-1], blocks - max_distance)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keyed = distinct.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "shared")
    )
    crowded = keyed.groupBy("choice", "shared").agg(F.count("*").alias("n")).where("n > 1")
    # A bucket of one tile is compared as it is; of more, every pair of tiles is.
    tiles = F.ceil(F.col("n") / F.lit(TILE)).cast("int")
    tiled = (
        keyed.join(crowded, ["choice", "shared"])
        .withColumn("tiles", tiles)
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("choice", "shared", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"), "fingerprint")
    )
    keys = ["choice", "shared", "a", "b"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, keys):
            prints = table.column("fingerprint").to_numpy()
            pairs = starts[:-1][np.diff(starts) == 2]
            close = pairs[np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= max_distance]
            found = [np.stack([prints[close], prints[close + 1]])]
            found += [_forest(prints[a:b], max_distance) for a, b in zip(starts[:-1], starts[1:], strict=True) if b - a > 2]
            left, right = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["left", "right"])

    return tiled.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "left long, right long").distinct()


def _forest(prints: np.ndarray, max_distance: int) -> np.ndarray:
    """Links of a spanning forest over the close fingerprints of one bucket."""
    left, right, unseen, todo = [], [], np.arange(len(prints)), []
    while len(unseen):
        if not todo:
            todo, unseen = [unseen[0]], unseen[1:]
        at = todo.pop()
        near = np.bitwise_count((prints[unseen] ^ prints[at]).view(np.uint64)) <= max_distance
        hit, unseen = unseen[near], unseen[~near]
        left.append(np.full(len(hit), prints[at]))
        right.append(prints[hit])
        todo.extend(hit)
    return np.stack([np.concatenate(left), np.concatenate(right)]) if left else np.empty((2, 0), np.int64)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, blocks: int = 6) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest ``doc_id`` that can be reached.  Null and empty
    texts have fingerprint zero and are linked like any other; a null ``doc_id`` names
    a component only if it has no other.  Other columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(distinct.select("fingerprint"), max_distance, blocks))
    rooted = saved(
        distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
        ),
        "rooted-fingerprints",
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
