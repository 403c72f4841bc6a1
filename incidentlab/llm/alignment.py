"""Line up the tokens that two tokenizers cut the same texts into.

Both token sequences cover the same bytes, so every token is an interval.  Intervals that
overlap, directly or through others, form a group: the smallest stretch of text that both
tokenizers cut out as a whole.  Tokens of one group are linked.  How many documents hold a
link shows which token of one vocabulary usually stands for which token of the other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from incidentlab.llm.tables import saved

# How byte-level vocabularies cut a text before they merge: contractions, words, numbers, other signs, white space.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern runs out of stack on about a million spaces in a row.  From this length on, texts
# are encoded by a slower call that reports it, and those affected by a library without the limit.
LONG = 100_000
# Characters aligned at once, and characters of the documents that share one table of link counts.
CHUNK, BLOCK = 1_500_000, 12_000_000
# Links of one group that are listed one by one; in larger groups equal tokens are counted first.
LISTED = 10_000

Encoder = tuple[Callable[[list[str]], list], list[bytes]]


@lru_cache(maxsize=4)
def byte_level_encoder(file: str) -> Encoder:
    """Encode texts by a byte-level vocabulary in JSON form; also the bytes of every token.

    Special tokens are not recognised: their strings are ordinary text.
    """
    import tiktoken

    with open(file, encoding="utf-8") as lines:
        spec = json.load(lines)
    special = {t["content"] for t in spec["added_tokens"]}
    # Printable Latin-1 characters stand for their own byte, the next ones for all other bytes in turn.
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    stands_for = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    ranks = {bytes(stands_for[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    output = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        output[i] = token
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if len(text) < LONG:
            return encoding.encode_ordinary(text)
        try:
            return encoding.encode(text, disallowed_special=())
        except ValueError:
            return _patient_encoder(file).encode(text, add_special_tokens=False).ids

    return lambda texts: [encode(text) for text in texts], output


@lru_cache(maxsize=4)
def _patient_encoder(file: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=4)
def piece_encoder(file: str) -> Encoder:
    """Encode texts by a SentencePiece model, which adds a space in front; also the bytes of every piece."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=file)
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    output = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
    return lambda texts: model.encode(texts, num_threads=1), output


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number the groups of overlapping intervals from left to right; one number per interval."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.append(False, starts[order[1:]] >= reach[:-1])[: len(order)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens)
    return group


def _links(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All links as ``owner of the group, a, b`` in one sorted number each, with how often they occur.

    ``group_a`` and ``group_b`` are ascending; ``width`` is the size of the second vocabulary.
    """
    n = len(owner)
    size_a, size_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
    first_a, first_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
    crowded = size_a * size_b > LISTED
    times = np.where(crowded[group_a], 0, size_b[group_a])
    left = np.repeat(np.arange(len(a)), times)
    place = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times)
    key = owner[group_a[left]] + a[left] * width + b[first_b[group_a[left]] + place]
    links, counts = np.unique(key, return_counts=True)
    if not crowded.any():
        return links, counts
    keys, weights = [links], [counts]
    for g in np.flatnonzero(crowded).tolist():
        in_a, n_a = np.unique(a[first_a[g] : first_a[g] + size_a[g]], return_counts=True)
        in_b, n_b = np.unique(b[first_b[g] : first_b[g] + size_b[g]], return_counts=True)
        keys.append((owner[g] + in_a[:, None] * width + in_b).ravel())
        weights.append(np.outer(n_a, n_b).ravel())
    links, at = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.zeros(len(links), np.int64)
    np.add.at(counts, at, np.concatenate(weights))
    return links, counts


class Aligner:
    """Two vocabularies, ready to align texts."""

    def __init__(self, first: Encoder, second: Encoder):
        self.encode, self.output = zip(first, second, strict=True)
        self.lengths = [np.array([len(x) for x in output]) for output in self.output]
        self.width = len(self.output[1])
        # Token numbers with what may follow them: a token of the same side, of the other side, or the next group.
        self.written = [[f"{i}{mark}" for i in range(len(output)) for mark in ",|;"] for output in self.output]

    def _tokens(self, texts: list[str | None]) -> list[tuple[list, list]]:
        """Both token lists of every text; none where either does not spell the text."""
        full = [f" {text}" if text else "" for text in texts]
        encoded = [self.encode[0](full), self.encode[1]([text or "" for text in texts])]
        spelled = [[b"".join(map(out.__getitem__, ids)) for ids in side] for out, side in zip(self.output, encoded, strict=True)]
        return [
            (a, b) if text and x == y == text.encode() else ([], [])
            for text, a, b, x, y in zip(full, *encoded, *spelled, strict=True)
        ]

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """One entry per text: token and group counts, the groups as text, and its links with their number."""
        tokens = self._tokens(texts)
        n_texts = len(texts)
        ids, group, last = [], [], []
        spans = []
        for side in (0, 1):
            sizes = np.array([len(t[side]) for t in tokens])
            own = np.fromiter(chain.from_iterable(t[side] for t in tokens), np.int64, sizes.sum())
            ends = np.cumsum(self.lengths[side][own])
            ids.append(own)
            last.append(np.append(0, np.cumsum(sizes)))
            spans.append((ends - self.lengths[side][own], ends))
        both = coalesce(*(np.concatenate(x) for x in zip(*spans, strict=True)))
        group = both[: len(ids[0])], both[len(ids[0]) :]
        n_groups = int(both.max(initial=-1)) + 1
        # Both sides end together at the end of a text, so no group crosses it.
        of_group = np.zeros(n_groups, np.int64)
        of_group[group[0]] = np.repeat(np.arange(n_texts), np.diff(last[0]))
        per_text = np.bincount(of_group, minlength=n_texts)

        span = len(self.output[0]) * self.width
        links, times = _links(*ids, *group, of_group * span, self.width)
        link_ends = np.searchsorted(links, np.arange(n_texts + 1) * span).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(link_ends), pa.array(x)) for x in (links % span, times.astype(np.int64))]
        return {
            "n_a": pa.array(np.diff(last[0])),
            "n_b": pa.array(np.diff(last[1])),
            "n_groups": pa.array(per_text),
            "groups": pa.array(self._listed(ids, group, last[0] + last[1]), pa.string()),
            "links": lists[0],
            "times": lists[1],
        }

    def _listed(self, ids: list[np.ndarray], group: tuple[np.ndarray, np.ndarray], ends: np.ndarray) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        side = np.repeat([0, 1], [len(x) for x in ids])
        both = np.concatenate(group)
        order = np.argsort(both, kind="stable")
        side, both = side[order], both[order]
        mark = np.full(len(order), 2)
        mark[:-1] = np.where(both[1:] != both[:-1], 2, side[1:] != side[:-1])
        code = np.concatenate(ids)[order] * 3 + mark + side * len(self.written[0])
        words = list(map((self.written[0] + self.written[1]).__getitem__, code.tolist()))
        return ["".join(words[a:b])[:-1] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


_ALIGNED = "doc_id long, block long, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>"


def align(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of each whole text in two vocabularies, without special tokens.

    Returns one row per input row: ``doc_id``; the numbers of tokens and groups, ``n_a``, ``n_b``
    and ``n_groups``; ``groups``, the token ids of both sides group by group, written
    ``a1,a2|b1;a3|b2,b3``; and each distinct link, as ``a * size of the second vocabulary + b``,
    with how many ``times`` the text holds it.  ``block`` numbers neighbouring rows for
    :func:`rate_links`.  Texts that are null or empty, or that the tokens of either side do
    not spell exactly, have no tokens.  Both files must exist on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_encoder(byte_level_file), piece_encoder(piece_file))
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            start, size = 0, 0
            for end, text in enumerate(texts, 1):
                size += len(text or "")
                if size < CHUNK and end < len(texts):
                    continue
                found = aligner.align(texts[start:end])
                columns = {"doc_id": batch.column(0)[start:end], "block": pa.array(np.full(end - start, block)), **found}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
                held += size
                if held >= BLOCK:
                    block, held = block + 1, 0
                start, size = end, 0

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _ALIGNED)


def rate_links(aligned: DataFrame, second_size: int) -> DataFrame:
    """Say how usual each document's links are in the whole corpus.

    Takes rows of :func:`align` and replaces ``block``, ``links`` and ``times`` by ``n_links``,
    ``n_best`` (links held by as many documents as any link of the same first token) and
    ``count_sum`` (the number of documents that hold the link, over all links).  A repeated row
    counts again.  ``second_size`` is the size of the second vocabulary.

    Links are counted per block of documents first, and each block gets back only the counts
    of its own links, so neither the most frequent link nor all links ever meet in one task.
    """
    table = saved(aligned, "aligned-tokens")
    of_block = saved(table.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count("*").alias("n")), "block-links")
    totals = of_block.groupBy("link").agg(F.sum("n").alias("n")).withColumn("a", F.floor(F.col("link") / second_size))
    highest = totals.groupBy("a").agg(F.max("n").alias("highest"))
    rated = totals.join(highest, "a").select("link", "n", (F.col("n") == F.col("highest")).alias("best"))
    wanted = of_block.select("block", "link").join(rated, "link").select("block", "link", "n", "best")

    kept = [f for f in table.schema.fields if f.name not in {"block", "links", "times"}]
    schema = StructType([*kept, *[StructField(n, LongType()) for n in ("n_links", "n_best", "count_sum")]])

    def rate(documents: pa.Table, counts: pa.Table) -> pa.Table:
        links, times = (documents.column(c).combine_chunks() for c in ("links", "times"))
        known = counts.column("link").to_numpy()
        order = np.argsort(known)
        at = order[np.searchsorted(known[order], links.flatten().to_numpy())] if len(known) else np.empty(0, np.int64)
        weight = times.flatten().to_numpy()
        ends = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
        sums = [
            np.diff(np.append(0, np.cumsum(x))[ends])
            for x in (weight, weight * counts.column("best").to_numpy()[at], weight * counts.column("n").to_numpy()[at])
        ]
        columns = [*(documents.column(f.name) for f in kept), *(pa.array(x, pa.int64()) for x in sums)]
        return pa.table(columns, names=schema.names)

    return table.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(rate, schema)


def vocabulary_size(piece_file: str) -> int:
    """The number of pieces in a SentencePiece model."""
    return len(piece_encoder(piece_file)[1])


def default_files() -> tuple[str, str]:
    """A byte-level vocabulary and a SentencePiece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
