"""Language identification with bit-sliced Bloom filters of character n-grams.

One filter serves all languages: every position holds a bit mask of languages.
Intersecting the masks at an n-gram's positions returns all languages that contain
it.  Counting each language's bit over a text, less the false positives expected
from how full its slice is, decides the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
GRAM = 4
HASHES = 2
FILTER_BITS = 20
MASK_BITS = 64
_LETTER = regex.compile(r"\p{L}")
_NOT_LETTERS = regex.compile(r"\P{L}+")


@dataclass(frozen=True)
class LanguageFilter:
    """Languages by bit number, most frequent first, and each position's masks of 64 languages."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        bit = lambda i: self.masks[:, i // MASK_BITS] >> np.uint64(i % MASK_BITS) & np.uint64(1)
        return np.array([np.mean(bit(i)) for i in range(len(self.languages))]) ** HASHES


def grams(text: str) -> np.ndarray:
    """Hash of every run of ``GRAM`` characters; letters in lower case, all else a space."""
    points = np.frombuffer(f" {_NOT_LETTERS.sub(' ', text.lower())} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    if len(points) < GRAM:
        points = np.append(points, np.full(GRAM - len(points), 32, np.uint64))
    hashed = np.zeros(len(points) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + points[i : i + len(hashed)]
    return hashed ^ hashed >> np.uint64(29)


def positions(hashed: np.ndarray, turn: int) -> np.ndarray:
    """Filter position of each n-gram for one of the hash functions."""
    return hashed * np.uint64(0xBF58476D1CE4E5B9 + 2 * turn) >> np.uint64(64 - FILTER_BITS)


def fit_filter(labelled: DataFrame, max_documents: int = 20_000, min_share: float = 0.01) -> LanguageFilter:
    """Learn the filter from ``text`` and ``lang``.

    Of each language about ``max_documents`` documents are used at most, chosen by a hash
    of their text, and never none; that is enough for n-gram statistics.  An n-gram
    belongs to a language if at least ``min_share`` of its documents hold it.  Only the
    filter, whose size depends on the number of languages alone, and a few numbers per
    language reach the driver.  Rows without text or label are left out.
    """
    usable = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL").withColumn("place", F.xxhash64("text"))
    found = sorted(usable.groupBy("lang").agg(F.count("*"), F.min("place")).collect(), key=lambda r: (-r[1], r[0]))
    languages = tuple(r[0] for r in found)
    masks = np.zeros((1 << FILTER_BITS, max(1, -(-len(languages) // MASK_BITS))), np.uint64)
    if not languages:
        return LanguageFilter(languages, masks)
    last = [max(first, min(2**63 - 1, int(max_documents / n * 2**64) - 2**63)) for _, n, first in found]
    numbers = labelled.sparkSession.createDataFrame(
        [(lang, i, last[i]) for i, lang in enumerate(languages)], "lang string, language int, last long"
    )
    chosen = usable.join(F.broadcast(numbers), "lang").where("place <= last").select("language", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[int, list[np.ndarray]] = {}
            for language, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_language.setdefault(language, []).append(np.unique(grams(text)))
            for language, held in by_language.items():
                gram, n = np.unique(np.concatenate(held), return_counts=True)
                columns = [pa.array(np.full(len(gram), language, np.int32)), pa.array(gram.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["language", "gram", "n"])

    sizes = {r[0]: r[1] for r in chosen.groupBy("language").count().collect()}
    least = F.array(*[F.lit(max(1.0, min_share * sizes[i])) for i in range(len(languages))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gram = batch.column(0).to_numpy().view(np.uint64)
            at = np.concatenate([positions(gram, i) for i in range(HASHES)]).astype(np.int64)
            part, mask = (pa.array(np.tile(batch.column(i).to_numpy(), HASHES)) for i in (1, 2))
            yield pa.RecordBatch.from_arrays([pa.array(at), part, mask], ["at", "part", "mask"])

    typical = (
        chosen.mapInArrow(count, "language int, gram long, n long")
        .groupBy("language", "gram")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= F.get(least, F.col("language")))
        .groupBy("gram", F.floor(F.col("language") / MASK_BITS).cast("long").alias("part"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, language % {MASK_BITS})")).alias("mask"))
    )
    filled = typical.mapInArrow(place, "at long, part long, mask long").groupBy("at", "part").agg(F.bit_or("mask").alias("mask")).toPandas()
    masks[filled["at"].to_numpy(np.int64), filled["part"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilter(languages, masks)


def predict_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Predict the language of each whole text.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score``, the share of
    the text's n-grams that the language contains.  A text that is null or has no
    letter is ``und`` with score 0.  Of equal counts the language with more training
    documents wins.  Other columns are ignored.
    """
    languages = model.languages
    # Bytes in which no language has a bit are not sent.
    in_bytes = model.masks.astype("<u8").view(np.uint8)[:, : max(1, -(-len(languages) // 8))]
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(in_bytes))
    wrong = model.false_positive_rates()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = shared.value
        for batch in batches:
            best, scores = [], []
            for text in batch.column(1).to_pylist():
                if not languages or text is None or not _LETTER.search(text):
                    best.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                hashed = grams(text)
                found = masks[positions(hashed, 0)]
                for turn in range(1, HASHES):
                    found = found & masks[positions(hashed, turn)]
                counts = np.array([np.count_nonzero(found[:, i // 8] & np.uint8(1 << i % 8)) for i in range(len(languages))])
                share = (counts / len(found) - wrong) / np.maximum(1 - wrong, 1e-9)
                best.append(languages[int(np.argmax(share))])
                scores.append(float(np.clip(share.max(), 0, 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept back from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageFilter:
    """The filter learned from the labelled documents that are not held out."""
    return fit_filter(docs.where(~held_out()))
