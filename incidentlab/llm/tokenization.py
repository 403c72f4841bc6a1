"""Sample distinct SentencePiece segmentations of a text, and decode them.

All ways to cut a text into vocabulary pieces form a lattice.  Adding Gumbel noise to
their log-probabilities and taking the ``k`` largest draws ``k`` distinct ones without
replacement.  The noise is never spread over the whole lattice: the search keeps a
queue of regions (a prefix and the pieces excluded after it) by the largest perturbed
score inside, and opens the best region until ``k`` segmentations are found.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SPACE = "▁"
# Letters and other characters apart, each with the spaces before it; usual vocabularies
# have no piece across these borders.  Otherwise only words and lines are cut apart.
_FINE_PARTS = re.compile(r"\n| *[^\W\d_¹²³]+| *(?:[\W\d_¹²³](?<![ \n]))+| +")
_LETTERS = re.compile(r"[^\W\d_¹²³]+")
# Characters whose lattice is built at once.
_CHUNK = 1_500_000
_LEAST_LOG_MASS = -60.0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_END = -1
_BLANK, _LINE_END = 2, 3
_FILTER_BITS = 20


def _piece_key(text: str) -> int:
    key = 0
    for c in text:
        key = (key * int(_BASE) + ord(c)) % (1 << 64)
    return key


def _filter_place(keys: np.ndarray) -> np.ndarray:
    return keys * _BASE >> np.uint64(64 - _FILTER_BITS)


class Vocabulary:
    """Pieces of a SentencePiece model, with weights by rank.

    Byte-pair models store the rank of a merge as its score, not a probability.  Piece
    frequencies fall roughly with the inverse of their rank, so that is the weight used.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.output, weights = [b""] * size, np.zeros(size)
        self.byte_ids = np.zeros(256, np.int32)
        by_length: dict[int, dict[int, int]] = {}
        texts = []
        for i in range(size):
            if model.is_control(i) or model.is_unknown(i):
                continue
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.output[i] = bytes([int(piece[3:-1], 16)])
                continue
            texts.append(text := piece.replace(SPACE, " "))
            self.output[i] = text.encode()
            weights[i] = 1.0 / (1.0 + max(0.0, -model.get_score(i)))
            by_length.setdefault(len(text), {})[_piece_key(text)] = i
        self.log_weights = np.log(np.maximum(weights, weights[weights > 0].min() / 2) / weights.sum())
        self.tables = {
            n: (np.array(sorted(keys), np.uint64), np.array([keys[x] for x in sorted(keys)], np.int32))
            for n, keys in sorted(by_length.items())
        }
        fine = all(_FINE_PARTS.fullmatch(t) for t in texts)
        self.kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        if fine:
            for found in _LETTERS.finditer("".join(map(chr, range(sys.maxunicode + 1)))):
                self.kinds[found.start() : found.end()] = 1
        self.kinds[ord(" ")], self.kinds[ord("\n")] = _BLANK, _LINE_END
        # By a few bits of a hash: whether it may be that of a piece, and of how a longer piece begins.
        self.maybe_piece, self.maybe_longer = np.zeros(1 << _FILTER_BITS, bool), np.zeros(1 << _FILTER_BITS, bool)
        for keys, _ in self.tables.values():
            self.maybe_piece[_filter_place(keys)] = True
        begins = {t[:n] for t in texts for n in range(1, len(t))}
        self.maybe_longer[_filter_place(np.array([_piece_key(t) for t in begins], np.uint64))] = True

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Characters of all texts, where parts begin in them, and the number of parts of each text."""
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        kind = self.kinds[points]
        border = np.ones(len(points) + 1, bool)
        border[1:-1] = (kind[1:] != kind[:-1]) & (kind[:-1] != _BLANK) | (kind[1:] == _LINE_END) | (kind[:-1] == _LINE_END)
        border[ends] = True
        begins = np.flatnonzero(border[:-1])
        return points, begins, np.diff(np.searchsorted(begins, ends), prepend=0)

    def spell(self, pieces: np.ndarray) -> np.ndarray:
        """Replace each stand-in for a character without a piece by the pieces of its bytes."""
        odd = np.flatnonzero(pieces < 0)
        if not len(odd):
            return pieces
        spelled = [self.byte_ids[list(chr(-1 - int(pieces[i])).encode())] for i in odd]
        at = np.repeat(odd, [len(x) for x in spelled])
        return np.insert(np.delete(pieces, odd), at - np.searchsorted(odd, at), np.concatenate(spelled))


class Lattice:
    """The pieces that fit at every character of some distinct parts of text.

    A node is a character, numbered by its distance to the end of its part; an edge is a
    piece that starts there.  Every edge knows its share of all ways to go on, and
    the share of those before it.
    """

    def __init__(self, points: np.ndarray, ends: np.ndarray, vocab: Vocabulary):
        points, lengths = points.astype(np.uint64), np.diff(ends, prepend=0)
        left = np.repeat(ends, lengths) - np.arange(len(points))
        # Small numbers are sorted faster.
        by_left = np.argsort(left.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable")
        node = np.empty(len(points) + 1, np.int64)
        node[by_left], node[-1] = np.arange(len(points)), _END
        self.first = node[ends - lengths]

        found_by_length = []
        counts = np.zeros(len(points), np.int64)
        at, hashed = np.arange(len(points)), np.zeros(len(points), np.uint64)
        for n in range(1, max(vocab.tables) + 1):
            hashed = hashed * _BASE + points[at + (n - 1)]
            filtered = _filter_place(hashed)
            keys, ids = vocab.tables.get(n, (np.zeros(1, np.uint64), np.full(1, -1, np.int32)))
            maybe = np.flatnonzero(vocab.maybe_piece[filtered])
            place = np.minimum(np.searchsorted(keys, hashed[maybe]), len(keys) - 1)
            is_piece = (keys[place] == hashed[maybe]) & (ids[place] >= 0)
            found, piece = at[maybe[is_piece]], ids[place[is_piece]]
            score = vocab.log_weights[piece]
            if n == 1:
                others = np.delete(at, maybe[is_piece])
                found, odd = np.append(found, others), points[others].astype(np.int64)
                spelled = np.where(odd < 0x80, vocab.byte_ids[odd & 0x7F], -1 - odd)
                piece = np.append(piece, spelled.astype(np.int32))
                score = np.append(score, vocab.log_weights.min() * (1 + (odd > 0x7F) + (odd > 0x7FF) + (odd > 0xFFFF)))
            source = node[found]
            counts[source] += 1
            found_by_length.append((source, piece, np.where(left[found] == n, _END, node[found + n]), score))
            longer = np.flatnonzero(vocab.maybe_longer[filtered] & (left[at] > n))
            at, hashed = at[longer], hashed[longer]
        self.edge_start = np.append(0, np.cumsum(counts))
        self.source = np.repeat(np.arange(len(points)), counts)
        self.piece, self.next, score = (np.empty(self.edge_start[-1], kind) for kind in (np.int32, np.int64, np.float64))
        # Long pieces first: they are the likeliest, so that sampling seldom looks further.
        free = self.edge_start[:-1].copy()
        while found_by_length:
            source, *values = found_by_length.pop()
            place = free[source]
            free[source] += 1
            self.piece[place], self.next[place], score[place] = values

        # Total weight of all ways from a node to its part's end, from the end backwards.
        after = np.zeros(len(points) + 1)
        levels = np.searchsorted(left[by_left], np.arange(1, (left.max() if len(left) else 0) + 2))
        for a, b in zip(levels[:-1], levels[1:], strict=True):
            low, high = self.edge_start[a], self.edge_start[b]
            onward = score[low:high] + after[self.next[low:high]]
            starts = self.edge_start[a:b] - low
            top = np.maximum.reduceat(onward, starts)
            after[a:b] = top + np.log(np.add.reduceat(np.exp(onward - np.repeat(top, counts[a:b])), starts))
        self.log_share = score + after[self.next] - after[self.source]
        share = np.exp(self.log_share)
        running = np.cumsum(share)
        within = running - np.repeat((running - share)[self.edge_start[:-1]], counts)
        within[self.edge_start[1:] - 1] = 1.0
        self.within = within

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a way from every node to the end of its part: edges, and the index of their node."""
        edges, owners, owner, step = [], [], np.arange(len(nodes)), 0
        while True:
            on = nodes != _END
            nodes, owner = nodes[on], owner[on]
            if not len(nodes):
                break
            step += 1
            edge, noise = self.edge_start[nodes], _uniform(keys[owner], step)
            further = np.flatnonzero(noise > self.within[edge])
            while len(further):
                edge[further] += 1
                further = further[noise[further] > self.within[edge[further]]]
            edges.append(edge)
            owners.append(owner)
            nodes = self.next[edge]
        if not edges:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(edges)[order], owner[order]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a model file, loaded once per process."""
    return Vocabulary(model_file)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _uniform(keys: np.ndarray, turn: int) -> np.ndarray:
    """Repeatable noise, above 0 and below 1, for each key and turn."""
    return ((_mix(keys + np.uint64(turn * int(_BASE) % (1 << 64))) >> np.uint64(12)) + 0.5) * 2.0**-52


def _below(log_mass: np.ndarray, bound: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """The largest Gumbel-perturbed score in regions of this mass, given that it is below ``bound``."""
    return log_mass - np.log(np.exp(log_mass - bound) - np.log(noise))


def sample_segmentations(texts: list[str], row_keys: np.ndarray, k: int, vocab: Vocabulary) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``k`` distinct segmentations of each text: ``(piece ids, log probability, log inclusion)``.

    The inclusion score is the chance that a segmentation of this probability is among
    the ``k`` drawn, given the best perturbed score that was left out.  A text gets
    fewer only if it has fewer; an empty text has one, of no pieces.
    """
    points, begins, n_parts = vocab.split([" " + t if t else "" for t in texts])
    part_end = np.cumsum(n_parts)
    found: list[list] = [[] if n else [(np.empty(0, np.int32), 0.0)] for n in n_parts]
    queues: list[list] = [[] for _ in texts]
    if len(begins):
        number, points, ends = _distinct(points, begins)
        lattice = Lattice(points, ends, vocab)
        starts = lattice.first[number]
        seeds = _mix(row_keys.astype(np.uint64))
        rounds: list[tuple] = []
        rows = np.flatnonzero(n_parts)
        # Of each row: pieces kept from an earlier segmentation, the part they reach, the
        # next piece, its upper bound, and the pieces excluded at that step.
        nothing = np.empty(0, np.int64)
        opened = [(nothing, nothing, -1, None, float(b), ()) for b in -np.log(-np.log(_uniform(seeds[rows], 0)))]
        while len(rows):
            turn = len(rounds) + 1
            edges, owner, row_start = _complete(lattice, starts, part_end, n_parts, rows, opened, _mix(seeds[rows] + np.uint64(turn)))
            rounds.append((edges, owner, dict(zip(rows.tolist(), row_start.tolist(), strict=True))))
            _queue_regions(lattice, edges, row_start, rows, opened, _mix(seeds[rows] ^ np.uint64(turn)), k, turn - 1, found, queues)
            rows = np.array([r for r in rows.tolist() if turn < k and queues[r]], np.int64)
            opened = [_open(lattice, rounds, r, heapq.heappop(queues[r]), float(u)) for r, u in zip(rows.tolist(), _uniform(seeds[rows], -turn % 997), strict=True)]
    left_out = [-q[0][0] if q else -np.inf for q in queues]
    return [[(vocab.spell(p), log_p, _log_inclusion(log_p - out)) for p, log_p in rows] for rows, out in zip(found, left_out, strict=True)]


def _distinct(points: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each part among the distinct ones, their characters and where they end."""
    borders = np.append(begins, len(points)) * points.itemsize
    parts = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(borders), pa.py_buffer(points)]).dictionary_encode()
    _, borders, characters = parts.dictionary.buffers()
    ends = np.frombuffer(borders, np.int64, len(parts.dictionary) + 1)[1:] // points.itemsize
    return parts.indices.to_numpy(), np.frombuffer(characters, points.dtype, ends[-1]), ends


def _open(lattice: Lattice, rounds: list[tuple], row: int, region: tuple, noise: float) -> tuple:
    """Choose the piece with which a region's best segmentation leaves the one it branches from."""
    bound, turn, step, gone = region
    edges, owner, row_start = rounds[turn]
    begin = row_start[row]
    node = lattice.source[edges[begin + step]]
    options = [e for e in range(lattice.edge_start[node], lattice.edge_start[node + 1]) if e not in gone]
    running = np.cumsum(np.exp(lattice.log_share[options]))
    edge = options[min(int(np.searchsorted(running, noise * running[-1], side="right")), len(options) - 1)]
    return edges[begin : begin + step], owner[begin : begin + step], int(owner[begin + step]), edge, -bound, gone


def _complete(lattice, starts, part_end, n_parts, rows, opened, keys) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample the rest of every opened segmentation; edges and part numbers, row after row."""
    nodes, sizes = [], []
    for row, (_, _, part, edge, _, _) in zip(rows, opened, strict=True):
        rest = starts[part_end[row] - n_parts[row] + part + 1 : part_end[row]]
        nodes.append(rest if edge is None else np.append(lattice.next[edge], rest))
        sizes.append(len(nodes[-1]))
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)
    walked, owner = lattice.walk(np.concatenate(nodes), _mix(np.repeat(keys, sizes) + place.astype(np.uint64)))
    cuts = np.searchsorted(owner, np.append(0, ends))
    all_edges, all_owners = [], []
    for i, (edges, owners, part, edge, _, _) in enumerate(opened):
        a, b = cuts[i], cuts[i + 1]
        shift = part + (edge is None) - (ends[i] - sizes[i])
        all_edges += [edges, [] if edge is None else [edge], walked[a:b]]
        all_owners += [owners, [] if edge is None else [part], owner[a:b] + shift]
    lengths = [sum(map(len, all_edges[i : i + 3])) for i in range(0, len(all_edges), 3)]
    row_start = np.cumsum([0, *lengths[:-1]])
    return np.concatenate(all_edges).astype(np.int64), np.concatenate(all_owners).astype(np.int64), row_start


def _queue_regions(lattice, edges, row_start, rows, opened, keys, k, turn, found, queues) -> None:
    """Record each row's new segmentation and queue its ``k`` best regions.

    At every step the segmentations that go another way from there form one region.
    """
    lengths = np.diff(np.append(row_start, len(edges)))
    log_share = lattice.log_share[edges]
    total = np.cumsum(log_share)
    base = (total - log_share)[row_start]
    before = total - log_share - np.repeat(base, lengths)
    for row, a, n, log_p in zip(rows.tolist(), row_start, lengths, np.add.reduceat(log_share, row_start), strict=True):
        found[row].append((lattice.piece[edges[a : a + n]], float(log_p)))
    first = np.array([len(x[0]) for x in opened])
    # Regions this much smaller than the whole never win at the resolution of the noise.
    at = np.flatnonzero(before > _LEAST_LOG_MASS)
    owner = np.searchsorted(row_start, at, side="right") - 1
    late = at >= (row_start + first)[owner]
    at, owner = at[late], owner[late]
    step = at - row_start[owner]
    excluded = np.array([np.exp(lattice.log_share[list(x[5])]).sum() if x[5] else 0.0 for x in opened])
    share = np.exp(log_share[at]) + np.where(step == first[owner], excluded[owner], 0.0)
    several = share < 1 - 1e-9
    at, owner, step, share = at[several], owner[several], step[several], share[several]
    bounds = np.array([x[4] for x in opened])
    noise = _uniform(keys[owner] + step.astype(np.uint64), 1)
    best = _below(before[at] + np.log1p(-share), bounds[owner], noise)
    for _ in range(k):
        if not len(at):
            break
        begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        top = np.maximum.reduceat(best, begins)
        is_top = best == np.repeat(top, np.diff(np.append(begins, len(best))))
        for i in np.flatnonzero(is_top).tolist():
            own, s = int(owner[i]), int(step[i])
            gone = (int(edges[at[i]]), *(opened[own][5] if s == first[own] else ()))
            heapq.heappush(queues[rows[own]], (-float(best[i]), turn, s, gone))
        at, owner, step, best = at[~is_top], owner[~is_top], step[~is_top], best[~is_top]


def _log_inclusion(margin: float) -> float:
    """log(1 - exp(-exp(margin))) without losing small values."""
    return 0.0 if margin > 4 else float(margin if margin < -30 else np.log(-np.expm1(-np.exp(margin))))


_ENCODED = pa.schema([("doc_id", pa.int64()), ("sample", pa.int32()), ("pieces", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("log_inclusion", pa.float64())])


def encode(docs: DataFrame, model_file: str, k: int = 2, seed: int = 11, noise: Column | None = None) -> DataFrame:
    """Draw ``k`` distinct segmentations of each whole text, the same ones on every run.

    Returns ``doc_id, sample`` (from 1, best perturbed score first), ``pieces`` (vocabulary
    ids), ``log_prob`` and ``log_inclusion``.  The noise is seeded by ``doc_id``, or by a
    column of whole numbers given as ``noise``, so rows that repeat a ``doc_id`` can get
    segmentations of their own.  A null text is encoded as an empty one.
    ``model_file`` must exist on every executor under this path.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model_file)
        for batch in batches:
            ids, texts, rows = (c.to_pylist() for c in batch.columns)
            sizes = np.cumsum([len(t) for t in texts]) // _CHUNK
            for a, b in _runs(sizes):
                keys = np.array([((x or 0) + (seed << 40)) % (1 << 64) for x in rows[a:b]], np.uint64)
                yield _encoded(ids[a:b], sample_segmentations(texts[a:b], keys, k, vocab))

    row = (F.col("doc_id") if noise is None else noise).cast("long")
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), row.alias("noise")).mapInArrow(
        run, "doc_id long, sample int, pieces array<int>, log_prob double, log_inclusion double"
    )


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = [0, *(np.flatnonzero(np.diff(values)) + 1).tolist(), len(values)]
    return (c for c in zip(cuts[:-1], cuts[1:], strict=True) if c[0] < c[1])


def _encoded(ids: list, samples: list[list[tuple]]) -> pa.RecordBatch:
    rows = [(doc_id, i, *x) for doc_id, found in zip(ids, samples, strict=True) for i, x in enumerate(found, 1)]
    doc_ids, numbers, pieces, log_p, inclusion = zip(*rows, strict=True)
    ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
    flat = pa.array(np.concatenate(pieces).astype(np.int32))
    columns = [pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()), pa.ListArray.from_arrays(pa.array(ends), flat), pa.array(log_p), pa.array(inclusion)]
    return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, _ENCODED, strict=True)], schema=_ENCODED)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, the text that the ``pieces`` of each row spell; null pieces give null.

    Undoes :func:`encode` exactly, whatever characters the text holds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = pa.array(vocabulary(model_file).output, pa.binary())
        for batch in batches:
            pieces = batch.column(batch.schema.get_field_index("pieces"))
            spelled = pa.ListArray.from_arrays(pieces.offsets, output.take(pieces.values), mask=pieces.is_null())
            # The first character is the space that opens every text.
            texts = pc.utf8_slice_codeunits(pc.binary_join(spelled, b"").cast(pa.string()), 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    rest = encoded.drop("text")
    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField("text", StringType())]))


def default_model_file(name: str = "piece_bpe_32k.model") -> str:
    """A model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
