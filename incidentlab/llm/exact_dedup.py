"""Exact de-duplication against an index of earlier texts.

The index is a minimal perfect hash over the distinct digests of earlier
documents, kept in small independent buckets.  Every slot holds the full digest
and the document that represents it, so a lookup is confirmed byte by byte and a
text that was never seen cannot be taken for a repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.llm.tables import saved, text_bytes

DIGEST_BYTES = 32
# Distinct digests per bucket of the index, on average.
BUCKET_DIGESTS = 2_000
_INDEX_SCHEMA = "bucket long, sizes array<int>, placed binary, digests binary, keep_ids array<long>, counts array<long>"
_GROUP_SCHEMA = "digest binary, keep_id long, group_size long"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 digest of the text with A-Z in lower case."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # bytes.lower() changes the ASCII letters alone.
            found = [hashlib.sha256(text.lower()).digest() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "digest"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(
        digest, "doc_id long, digest binary"
    )


def digest_groups(digests: DataFrame, buckets: int) -> DataFrame:
    """One row per distinct digest: its bucket, largest ``doc_id`` and number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")).withColumn(
        "bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets))
    )


def build_index(groups: DataFrame) -> DataFrame:
    """The perfect-hash index, one row per bucket of distinct digests."""

    def build(bucket: pd.DataFrame) -> pd.DataFrame:
        keys = _as_array(bucket["digest"])
        sizes, placed = _build_levels(keys)
        order = np.argsort(_slots(keys, sizes, placed))
        return pd.DataFrame(
            {
                "bucket": [bucket["bucket"].iloc[0]],
                "sizes": [np.array(sizes, dtype=np.int32)],
                "placed": [np.packbits(placed).tobytes()],
                "digests": [keys[order].tobytes()],
                "keep_ids": [_ids(bucket["keep_id"])[order]],
                "counts": [bucket["n"].to_numpy()[order]],
            }
        )

    return groups.groupBy("bucket").applyInPandas(build, _INDEX_SCHEMA)


def look_up(index: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge later digest groups into the indexed ones.

    Returns ``digest, keep_id, group_size`` for every distinct digest of either
    side.  A later group whose digest fills a slot joins that slot's group, and the
    larger ``doc_id`` wins; the others stay groups of their own.
    """

    def merge(stored: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
        keys, keep, size = np.empty((0, DIGEST_BYTES), np.uint8), np.empty(0, np.int64), np.empty(0, np.int64)
        if len(stored):
            row = stored.iloc[0]
            keys = np.frombuffer(row["digests"], np.uint8).reshape(-1, DIGEST_BYTES)
            keep, size = np.array(row["keep_ids"], np.int64), np.array(row["counts"], np.int64)
        if len(later):
            new_keys, new_keep, new_size = _as_array(later["digest"]), _ids(later["keep_id"]), later["n"].to_numpy()
            known = np.zeros(len(new_keys), dtype=bool)
            if len(keys):
                placed = np.unpackbits(np.frombuffer(row["placed"], np.uint8))[: sum(row["sizes"])].astype(bool)
                slots = _slots(new_keys, row["sizes"], placed)
                known = (slots >= 0) & (keys[slots] == new_keys).all(axis=1)
                keep[slots[known]] = np.maximum(keep[slots[known]], new_keep[known])
                size[slots[known]] += new_size[known]
            keys = np.concatenate([keys, new_keys[~known]])
            keep, size = np.append(keep, new_keep[~known]), np.append(size, new_size[~known])
        return pd.DataFrame({"digest": [k.tobytes() for k in keys], "keep_id": keep, "group_size": size})

    return index.groupBy("bucket").cogroup(groups.groupBy("bucket")).applyInPandas(merge, _GROUP_SCHEMA)


def dedupe_exact(docs: DataFrame) -> DataFrame:
    """Find the documents whose text repeats another one.

    Texts are equal when they are identical after lower-casing A-Z; null counts as
    empty, and empty texts equal each other.  Of equal texts the row with the
    largest ``doc_id`` stays; rows that repeat its ``doc_id`` stay with it.  The
    half of the id range delivered first is indexed, the rest is looked up in that
    index.  Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  An empty table gives an empty result; other columns are ignored.
    """
    digests = saved(text_digests(docs), "text-digests")
    n, low, high = digests.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    buckets = max(1, -(-n // BUCKET_DIGESTS))
    earlier = F.coalesce(F.col("doc_id") <= F.lit(((low or 0) + (high or 0)) // 2), F.lit(False))
    index = build_index(digest_groups(digests.where(earlier), buckets))
    groups = look_up(index, digest_groups(digests.where(~earlier), buckets))
    return digests.join(groups, "digest").select(
        "doc_id",
        F.when(F.col("keep_id") != _NO_ID, F.col("keep_id")).alias("keep_id"),
        "group_size",
        (F.coalesce("doc_id", F.lit(_NO_ID)) == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


# Stands for a missing id inside the index.
_NO_ID = -(2**63)


def _ids(column: pd.Series) -> np.ndarray:
    return np.array([_NO_ID if pd.isna(x) else int(x) for x in column], dtype=np.int64)


def _as_array(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint8).reshape(-1, DIGEST_BYTES)


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of the hash puts each digest; digests are uniform already."""
    words = np.ascontiguousarray(keys).view(np.uint64)
    mixed = (words[:, level % 4] ^ (words[:, (level + 1) % 4] >> np.uint64(7))) * np.uint64(2 * level + 0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


def _build_levels(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Levels of bits: a digest alone at its place keeps it, the others try the next level."""
    sizes, levels, left, level = [], [], keys, 0
    while len(left):
        size = len(left) + len(left) // 2 + 1
        at = _positions(left, level, size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left, level = left[~alone[at]], level + 1
    return sizes, np.concatenate(levels)


def _slots(keys: np.ndarray, sizes: list[int], placed: np.ndarray) -> np.ndarray:
    """Slot number of each digest, -1 where no level has a place for it."""
    rank = np.cumsum(placed) - 1
    slots, open_rows, start = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = start + _positions(keys[open_rows], level, int(size))
        hit = placed[at]
        slots[open_rows[hit]] = rank[at[hit]]
        open_rows, start = open_rows[~hit], start + int(size)
    return slots
