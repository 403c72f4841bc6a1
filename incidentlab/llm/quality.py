"""Tell good documents from poor ones by the statistics of their texts.

Each class of labelled documents is described by the mean and covariance of a few
text statistics.  A document's score compares how well the two normal distributions
fit it: the difference of their log densities, with a covariance of its own for each
class.  Covariances are shrunk, since some statistics hardly vary within a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlab.llm.tables import text_bytes

# Characters whose share of a text is a statistic; what is left of ASCII are letters in lower case.
CHARACTERS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t\r\v\f",
    "line_ends": b"\n",
    "stops": b".,;:'\"-()",
    "calls": b"!?",
    "bars": b"|<>[]{}\\/=_~^`",
    "symbols": b"#$%&*+@",
    "beyond_ascii": bytes(range(128, 256)),
}
STATISTICS = (*CHARACTERS, "words", "word_length", "distinct_words", "repeated_words", "commonest_line")

_BELONGS = np.array([[byte in members for members in CHARACTERS.values()] for byte in range(256)], dtype=float)
# Shares are compared by their logarithms, above this floor.
_FLOOR = 1e-3


def statistics(text: bytes) -> np.ndarray:
    """The ``STATISTICS`` of one whole text, transformed to be closer to a normal distribution."""
    length = max(len(text), 1)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BELONGS / length
    words = text.split()
    count = max(len(words), 1)
    repeated = sum(map(eq, words, words[1:])) / count
    lines = text.split(b"\n")
    return np.concatenate(
        [
            np.log(shares + _FLOOR),
            [
                np.log1p(len(words)),
                np.log1p(sum(map(len, words)) / count),
                # The number of distinct words grows more slowly than the text.
                np.log1p(len(set(words))) - 0.8 * np.log1p(len(words)),
                np.log(repeated + _FLOOR),
                np.log1p(len(lines) - len(set(lines))),
            ],
        ]
    )


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of each whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.concatenate([statistics(text) for text in batch.column(1).to_pylist()])
                values = pa.FixedSizeListArray.from_arrays(pa.array(values), len(STATISTICS)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(run, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Two normal distributions over rescaled statistics, poor documents first.

    ``whitening`` holds the inverse Cholesky factor of each class's covariance, and
    ``constant`` the part of each log density that does not depend on the document.
    """

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    whitening: np.ndarray
    constant: np.ndarray

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """How much likelier each row of statistics is under the good class, as a logarithm."""
        if not len(self.means):
            return np.full(len(values), self.constant[1] - self.constant[0])
        away = ((values - self.centre) / self.scale)[None] - self.means[:, None]
        distance = np.square(away @ self.whitening.transpose(0, 2, 1)).sum(axis=2)
        poor, good = self.constant[:, None] - distance / 2
        return good - poor


def _moments(labelled: DataFrame, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Per class the number of rows and the sums and products of their rescaled statistics, as one matrix."""
    size = len(STATISTICS) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            values = (batch.column(1).flatten().to_numpy().reshape(-1, size - 1) - centre) / scale
            rows = np.column_stack([np.ones(batch.num_rows), values])
            for label in (False, True):
                own = rows[good == label]
                columns = [np.full(size * size, label), np.arange(size * size, dtype=np.int32), (own.T @ own).ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["good", "place", "value"])

    totals = labelled.mapInArrow(run, "good boolean, place int, value double").groupBy("good", "place").agg(F.sum("value"))
    moments = np.zeros((2, size * size))
    for good, place, value in totals.collect():
        moments[int(good), place] = value
    return moments.reshape(2, size, size)


def fit(labelled: DataFrame, shrinkage: float = 0.5, ridge: float = 0.01) -> Discriminant:
    """Learn both classes from all rows with ``statistics`` and a true or false ``good``.

    Every class covariance is moved by ``shrinkage`` towards the covariance within both
    classes, then by ``ridge`` towards one without correlations.  Only sums over the rows
    reach the driver.  Rows with a null are left out.  With no more than one class to learn
    from, every document gets the same odds: even ones without any labels.
    """
    usable = labelled.select(F.col("good").cast("boolean"), "statistics").dropna()
    first = _moments(usable, np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    count = first[:, 0, 0]
    if not count.all():
        return Discriminant(*[np.empty(0)] * 4, constant=np.where(count > 0, 0.0, -np.inf) if count.any() else np.zeros(2))
    together = first.sum(axis=0) / count.sum()
    centre = together[0, 1:]
    variance = np.diag(together)[1:] - centre**2
    scale = np.where(variance > 1e-9, np.sqrt(np.maximum(variance, 1e-9)), 1.0)

    moments = _moments(usable, centre, scale) / count[:, None, None]
    means = moments[:, 0, 1:]
    spread = moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    within = np.average(spread, axis=0, weights=count)
    spread = (1 - shrinkage) * spread + shrinkage * within
    level = np.trace(spread, axis1=1, axis2=2) / len(centre) + 1e-9
    factors = np.linalg.cholesky((1 - ridge) * spread + ridge * level[:, None, None] * np.eye(len(centre)))
    log_volume = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(centre, scale, means, np.linalg.inv(factors), np.log(count / count.sum()) - log_volume)


def score(measured: DataFrame, model: Discriminant) -> DataFrame:
    """The probability that each document is good.

    Returns one row per row of :func:`measure`: ``doc_id``, ``score``, ``predicted`` (1 from
    a score of one half) and ``log_odds``, which still tells documents apart whose scores
    round to 0 or 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = model.log_odds(batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS)))
            with np.errstate(over="ignore"):
                probability = 1 / (1 + np.exp(-odds))
            columns = [batch.column(0), pa.array(probability), pa.array((probability >= 0.5).astype(np.int32)), pa.array(odds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted", "log_odds"])

    return measured.select("doc_id", "statistics").mapInArrow(run, "doc_id long, score double, predicted int, log_odds double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept back from training, by a checksum of its id; without an id it is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
