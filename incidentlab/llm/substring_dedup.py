"""Remove passages that occur more than once anywhere in a corpus.

A passage is repeated when all its ``LENGTH`` bytes also start somewhere else.  Sorting
every suffix of a corpus would move many times its size, so each window of that length
is filed under an anchor: the short string inside it with the smallest hash.  Equal
windows have equal anchors.  A segment holds all neighbouring windows of one anchor.
Segments that are equal as a whole are settled by counting them; only the distinct ones
that share an anchor are compared, by sorting the suffixes that start at the anchor, and
the bytes before it likewise.  Where a common passage
stands in very many surroundings, too many share one; they are cut into shorter parts, and
only parts that are neither equal as a whole nor alone are cut again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.llm.suffix_sort import HashedText, common_lengths, sort_suffixes
from incidentlab.llm.tables import saved, text_bytes, whole_groups

LENGTH = 400
ANCHOR = 32
# Distinct segments of one anchor that a task sorts; more are cut into parts first.
SORTED_SEGMENTS = 1_000
# Most windows in a part, for each time that segments are cut; single windows need no comparing.
PART_WIDTHS = (47, 6, 1)
# Rows that a task hands on at once, or somewhat more.
BATCH_ROWS = 10_000

_SEGMENT = "anchor long, digest binary, low int, starts int, offset int"


def find_segments(text: HashedText) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows: the anchor's hash and place, the first window and their number."""
    count = len(text.bytes) - LENGTH + 1
    if count < 1:
        return (np.empty(0, np.int64),) * 4
    width = LENGTH - ANCHOR + 1
    hashed = text.hashes(np.arange(len(text.bytes) - ANCHOR + 1), ANCHOR)
    mixed = (hashed ^ hashed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    # The hash above, the place below: the minimum also says where it is, leftmost first.
    ranked = mixed & np.uint64(0xFFFFFFFF00000000) | np.arange(len(mixed), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    place = (np.minimum(to_end[:count], from_start[width - 1 : width - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    low = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return hashed[place[low]].view(np.int64), place[low], low, np.diff(np.append(low, count))


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole texts as bytes under a key that tells rows with one ``doc_id`` but other texts apart."""
    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).withColumn(
        "key", F.struct(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64("text").alias("hash"))
    )


def _file_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "hash", "anchor", "digest", "low", "starts", "offset"]
    for batch in batches:
        held, rows = [], 0
        for doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            anchor, place, low, starts = find_segments(HashedText(text))
            offset = place - low
            digests = [
                hashlib.blake2b(text[a : a + n + LENGTH - 1], digest_size=16, salt=o.to_bytes(4, "big")).digest()
                for a, n, o in zip(low.tolist(), starts.tolist(), offset.tolist(), strict=True)
            ]
            held.append((np.full(len(low), doc_id), np.full(len(low), text_hash), anchor, digests, low, starts, offset))
            rows += len(low)
            if rows >= BATCH_ROWS:
                yield _joined(held, names)
                held, rows = [], 0
        if rows:
            yield _joined(held, names)


def _joined(held: list[tuple], names: list[str]) -> pa.RecordBatch:
    """One batch from the segments of several texts."""
    ids, hashes, anchors, digests, *places = zip(*held, strict=True)
    columns = [pa.array(np.concatenate(c)) for c in (ids, hashes, anchors)]
    columns += [pa.array(list(chain.from_iterable(digests)), pa.binary()), *(pa.array(np.concatenate(c).astype(np.int32)) for c in places)]
    return pa.RecordBatch.from_arrays(columns, names)


def shared_windows(segments: list[bytes], offset: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that segments of one group share: the segment, and the first and last such window.

    ``offset`` is the place of the anchor in each segment.  Equal windows have it at the same
    distance, so two segments share the windows that begin where the bytes before their
    anchors agree and end where those after them do.  Both sides are sorted as suffixes: the
    segments that agree furthest are neighbours, and only where these leave a distance open
    is the search carried on along the order.
    """
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    text = HashedText(b"".join(segments))
    anchor = np.cumsum(sizes) - sizes + offset
    sides = {"after": (text, anchor, sizes - offset), "before": (HashedText(text.bytes[::-1].copy()), len(text.bytes) - anchor, offset)}

    def agree(side: str, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        of, starts, limit = sides[side]
        return common_lengths(of, starts[a], starts[b], np.minimum(limit[a], limit[b]))

    order = {side: sort_suffixes(of, starts, group, limit) for side, (of, starts, limit) in sides.items()}
    left, right = order["before"][:-1], order["before"][1:]
    near = group[left] == group[right]
    left, right = left[near], right[near]
    furthest, nearest = agree("before", left, right), LENGTH - agree("after", left, right)
    found = [(own[nearest <= furthest], nearest[nearest <= furthest], furthest[nearest <= furthest]) for own in (left, right)]
    # Distances from here on are settled: by the neighbour, or as no other segment agrees so far.
    reach = np.full(len(segments), -1)
    for own in (left, right):
        np.maximum.at(reach, own, furthest)
    settled = reach + 1
    for own in (left, right):
        best = furthest == reach[own]
        np.minimum.at(settled, own[best], nearest[best])

    by_text = order["after"]
    same = group[by_text[:-1]] == group[by_text[1:]]
    steps = np.zeros(len(segments) + 1, np.int64)
    steps[1:-1][same] = agree("after", by_text[:-1][same], by_text[1:][same])
    for way in (1, -1):
        at, step = np.arange(len(segments)), 0
        agreed, covered = np.full(len(at), LENGTH), np.full(len(at), -1)
        while len(at):
            # The border between places i - 1 and i has number i.
            agreed = np.minimum(agreed, steps[at + (step + 1 if way > 0 else -step)])
            step += 1
            own = by_text[at]
            on = (LENGTH - agreed < settled[own]) & (covered < settled[own] - 1)
            at, agreed, covered, own = at[on], agreed[on], covered[on], own[on]
            last = agree("before", own, by_text[at + way * step])
            shared = last >= LENGTH - agreed
            found.append((own[shared], LENGTH - agreed[shared], last[shared]))
            covered = np.where(shared, np.maximum(covered, last), covered)
    row, nearest, furthest = (np.concatenate(x) for x in zip(*found, strict=True))
    return _merged(row, offset[row] - furthest, offset[row] - nearest)


def _merged(row: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the runs of each row that overlap or touch."""
    order = np.lexsort((first, row))
    row, first, last = row[order], first[order], last[order]
    width = int(last.max(initial=0)) + 2
    reached = np.maximum.accumulate(row * width + last)
    begins = np.flatnonzero(np.append(True, row[1:] * width + first[1:] > reached[:-1] + 1)[: len(row)])
    ends = np.append(begins[1:], len(row))[: len(begins)] - 1
    return row[begins], first[begins], reached[ends] - row[ends] * width


def _sort_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows in the segments, or parts of them, that share a core."""
    for table, group_starts in whole_groups(batches, ["core"]):
        group = np.repeat(np.arange(len(group_starts) - 1), np.diff(group_starts))
        row, first, last = shared_windows(table.column("segment").to_pylist(), table.column("offset").to_numpy().astype(np.int64), group)
        low, own = table.column("first").to_numpy()[row], pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [
                table.column("anchor").take(own).combine_chunks(),
                table.column("digest").take(own).combine_chunks(),
                pa.array((low + first).astype(np.int32)),
                pa.array((low + last).astype(np.int32)),
            ],
            ["anchor", "digest", "first", "last"],
        )


def _cut_parts(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut segments wherever the distance from a window to its anchor passes a multiple of ``width``.

    Equal windows have their anchor at the same distance, so they fall in parts of the same
    range.  All windows of a range, in whatever segment, hold the same bytes around the
    anchor: the core.  Only parts with equal cores can share a window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x in batch.to_pylist():
                text, offset, low = x["segment"], x["offset"], 0
                while low <= len(text) - LENGTH:
                    nearest = (offset - low) // width * width
                    at = offset - nearest
                    high = min(at, len(text) - LENGTH)
                    part, salt = text[low : high + LENGTH], nearest.to_bytes(4, "big")
                    core = hashlib.blake2b(text[at : at - width + 1 + LENGTH], digest_size=8, salt=salt).digest()
                    whole = hashlib.blake2b(part, digest_size=16, salt=(offset - low).to_bytes(4, "big")).digest()
                    place = {"first": x["first"] + low, "last": x["first"] + high, "offset": offset - low}
                    rows.append(
                        {"anchor": x["anchor"], "digest": x["digest"], **place, "core": int.from_bytes(core, "big", signed=True), "part": whole, "segment": part}
                    )
                    low = high + 1
            yield pa.RecordBatch.from_pylist(rows, _PART)

    return run


_PART = pa.schema(
    [("anchor", pa.int64()), ("digest", pa.binary()), ("first", pa.int32()), ("last", pa.int32()), ("offset", pa.int32())]
    + [("core", pa.int64()), ("part", pa.binary()), ("segment", pa.binary())]
)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the segments asked for in each text."""
    for batch in batches:
        rows = []
        for text, wanted in zip(*(batch.column(c).to_pylist() for c in ("text", "wanted")), strict=True):
            rows += [x | {"segment": text[x["low"] : x["low"] + x["starts"] + LENGTH - 1]} for x in wanted]
            if len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _CUT)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _CUT)


_CUT = pa.schema([("anchor", pa.int64()), ("digest", pa.binary()), ("starts", pa.int32()), ("offset", pa.int32()), ("kinds", pa.int64()), ("segment", pa.binary())])


def _repeated_runs(segments: DataFrame) -> DataFrame:
    """Runs of repeated windows in distinct segments: ``anchor, digest, first, last``."""
    columns = ["core", "anchor", "digest", "first", "offset", "segment"]
    shared = segments.withColumns({"core": F.col("anchor"), "first": F.lit(0)}).select(*columns, "kinds")
    few, equal = shared.where(F.col("kinds") <= SORTED_SEGMENTS), []
    for width in PART_WIDTHS:
        cut = shared.where(F.col("kinds") > SORTED_SEGMENTS).select("anchor", "digest", "first", "offset", "segment").mapInArrow(
            _cut_parts(width), "anchor long, digest binary, first int, last int, offset int, core long, part binary, segment binary"
        )
        parts = saved(cut, "segment-parts")
        if parts.isEmpty():
            break
        distinct = parts.groupBy("core", "part").agg(F.count("*").alias("n"), F.min(F.struct("anchor", "digest", "first")).alias("example"))
        equal.append(parts.join(distinct.where("n > 1"), ["core", "part"]).select("anchor", "digest", "first", "last"))
        crowded = distinct.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 AND least = 1")
        compared = distinct.join(crowded, "core").select("kinds", "example.*")
        shared = parts.join(compared, ["anchor", "digest", "first"]).select(*columns, "kinds")
        few = few.unionByName(shared.where(F.col("kinds") <= SORTED_SEGMENTS))
    runs = few.drop("kinds").repartition("core").sortWithinPartitions("core").mapInArrow(
        _sort_segments, "anchor long, digest binary, first int, last int"
    )
    for found in equal:
        runs = runs.unionByName(found)
    return runs


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Byte spans covered by repeated windows: ``key`` (id and text hash), ``first``, ``end``."""
    keyed = _keyed(docs)
    filed = saved(
        keyed.select("key.id", "key.hash", "text").mapInArrow(_file_segments, f"id long, hash long, {_SEGMENT}"), "text-segments"
    )
    distinct = filed.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "hash", "low", "starts", "offset")).alias("example")
    )
    # A segment needs comparing if it is the only one of its kind but shares its anchor.
    crowded = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 AND least = 1")
    compared = distinct.join(crowded, "anchor").select("anchor", "digest", "kinds", "example.*")
    wanted = compared.groupBy(F.struct("id", "hash").alias("key")).agg(
        F.collect_list(F.struct("anchor", "digest", "low", "starts", "offset", "kinds")).alias("wanted")
    )
    texts = keyed.select("key", "text").join(wanted, "key").select("text", "wanted").mapInArrow(
        _cut, "anchor long, digest binary, starts int, offset int, kinds long, segment binary"
    )
    segments = saved(texts.dropDuplicates(["anchor", "digest"]), "shared-segments")
    whole = distinct.where("n > 1").select("anchor", "digest", F.lit(0).alias("first"), (F.col("example.starts") - 1).alias("last"))
    repeated = _repeated_runs(segments).unionByName(whole)
    return filed.join(repeated, ["anchor", "digest"]).select(
        F.struct("id", "hash").alias("key"), (F.col("low") + F.col("first")).alias("first"), (F.col("low") + F.col("last") + LENGTH).alias("end")
    )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(*(batch.column(c).to_pylist() for c in ("text", "spans")), strict=True):
            parts, at, n_spans, gone = [], 0, 0, 0
            for first, end in sorted((s["first"], s["end"]) for s in found or ()):
                if first > at or not n_spans:
                    parts.append(text[at:first])
                    n_spans += 1
                    at = first
                gone += max(0, end - at)
                at = max(at, end)
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(gone)
            spans.append(n_spans)
        columns = [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each text without the bytes that repeated passages cover.

    Texts are judged as they come in, so every copy of a passage goes, the first one
    too; passages never cross documents, overlapping copies in one document count.
    Returns one row per input row: ``doc_id, kept`` (the remaining bytes), ``n_removed``
    and ``n_spans``, the number of separate stretches removed.  A null text is empty;
    texts of under ``LENGTH`` bytes stay whole; other columns are ignored.
    """
    spans = repeated_passages(docs).groupBy("key").agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    return _keyed(docs).join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, kept binary, n_removed long, n_spans long"
    )
