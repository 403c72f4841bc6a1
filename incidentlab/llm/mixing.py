"""Mix sources to target weights by choosing whole documents.

The documents of a source are counted by exact length.  A bounded knapsack over
those counts decides how many documents of each length to take, so that the words
taken meet the source's target; a seeded order decides which ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from incidentlab.llm.tables import saved, text_bytes

# Words that the knapsack fits exactly; what lies above is filled proportionally first.
KNAPSACK_WORDS = 65_536
# Coarse steps of the seeded order, so that no window has to sort a whole length class.
_STEPS_BITS = 12


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of each whole text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(text.split()) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.int64())], ["doc_id", "source", "size"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), text_bytes().alias("text")).mapInArrow(
        count, "doc_id long, source string, size long"
    )


def source_targets(
    totals: dict[str | None, int], weights: Sequence[float], budget_share: float, max_repeat: float
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``budget_share`` times all words.  No target exceeds ``max_repeat`` times its
    source; what lies above is shared again by weight among the others.
    """
    names = sorted((x for x in totals if x is not None)) + [None] * (None in totals)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_names, targets = budget_share * sum(totals.values()), list(names), {}
    while open_names:
        share = left / sum(weight[x] for x in open_names)
        full = [x for x in open_names if share * weight[x] > max_repeat * totals[x]]
        for x in full or open_names:
            targets[x] = float(max_repeat * totals[x]) if full else share * weight[x]
        if not full:
            break
        left -= sum(targets[x] for x in full)
        open_names = [x for x in open_names if x not in targets]
    return targets


def fit_lengths(lengths: list[int], counts: list[int], budget: float) -> list[int]:
    """How many documents of each length to take so that their words come nearest to ``budget``."""
    total = sum(n * c for n, c in zip(lengths, counts, strict=True))
    if budget <= 0 or not total:
        return [0] * len(lengths)
    share = min(1.0, max(0.0, budget - KNAPSACK_WORDS / 2) / total)
    taken = [int(share * c) for c in counts]
    left = round(budget) - sum(n * t for n, t in zip(lengths, taken, strict=True))
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in order:
        if left > KNAPSACK_WORDS and lengths[i]:
            more = min(counts[i] - taken[i], -(-(left - KNAPSACK_WORDS) // lengths[i]), left // lengths[i])
            taken[i] += more
            left -= more * lengths[i]
    # The smallest document left may also overshoot, if that comes nearer.
    free = [i for i in order if counts[i] > taken[i] and 0 < lengths[i]]
    if not free or left <= 0:
        return taken
    size = left + min(lengths[i] for i in free)
    window, sums, steps = (1 << (size + 1)) - 1, 1, []
    for i in free:
        if sums >> left & 1:
            break
        rest, part = min(counts[i] - taken[i], size // lengths[i]), 1
        while rest > 0:
            part = min(part, rest)
            steps.append((i, part, sums))
            sums |= sums << part * lengths[i] & window
            rest, part = rest - part, part * 2
    below = (sums & ((1 << (left + 1)) - 1)).bit_length() - 1
    above = sums >> (left + 1)
    at = below
    if above and (nearest := left + (above & -above).bit_length()) - left < left - below:
        at = nearest
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * lengths[i]
    return taken


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget_share: float = 1.5,
    max_repeat: int = 2,
    seed: int = 17,
) -> DataFrame:
    """Choose documents, some more than once, so that every source meets its target.

    Returns one row per input row: ``doc_id, size, source_size, target, taken``, where
    ``taken`` counts the words the mix takes of that document: a multiple of ``size``,
    at most ``max_repeat`` times.  A null text has no words, a null source is a source
    of its own; the same input and ``seed`` give the same choice.  The number of
    sources is small: one total per source reaches the driver.  The length table of
    a source is planned in one task; it has fewer rows than the square root of twice
    the source's words.
    """
    sized = saved(word_counts(docs), "word-counts")
    by_length = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = {r[0]: r[1] for r in by_length.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect()}
    targets = source_targets(totals, weights, budget_share, max_repeat)

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        source = rows["source"].iloc[0]
        source = None if pd.isna(source) else source
        rows = rows.sort_values("size", ignore_index=True)
        whole = min(max_repeat, int(targets[source] // totals[source])) if totals[source] else 0
        extra = fit_lengths(rows["size"].tolist(), rows["n"].tolist(), targets[source] - whole * totals[source])
        if whole == max_repeat:
            extra = [0] * len(rows)
        return rows.assign(whole=whole, extra=extra, source_size=totals[source], target=targets[source])

    planned = saved(
        by_length.groupBy("source").applyInPandas(
            plan, "source string, size long, n long, whole int, extra long, source_size long, target double"
        ),
        "mixing-plan",
    )
    rows = (
        sized.alias("d")
        .join(planned.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.size") == F.col("p.size")))
        .select("d.*", "n", "whole", "extra", "source_size", "target", F.xxhash64("doc_id", F.lit(seed)).alias("order"))
        .withColumn("step", F.shiftrightunsigned("order", 64 - _STEPS_BITS))
    )
    # Only classes that are taken in part need an order: count the coarse steps, then
    # number the rows of the one step in which the quota ends.
    partly = rows.where("extra > 0 AND extra < n")
    before = Window.partitionBy("source", "size").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    quota = (
        partly.groupBy("source", "size", "step")
        .agg(F.count("*").alias("in_step"), F.first("extra").alias("extra"))
        .withColumn("quota", F.col("extra") - F.coalesce(F.sum("in_step").over(before), F.lit(0)))
        .select("source", "size", "step", "in_step", "quota")
    )
    split = partly.alias("d").join(
        quota.alias("q"),
        F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.size") == F.col("q.size")) & (F.col("d.step") == F.col("q.step")),
    ).select("d.*", "in_step", "quota")
    edge = F.col("quota").between(1, F.col("in_step") - 1)
    numbered = split.where(edge).withColumn(
        "number", F.row_number().over(Window.partitionBy("source", "size", "step").orderBy("order", "doc_id"))
    )
    return (
        _taken(rows.where("NOT (extra > 0 AND extra < n)"), F.col("extra") > 0)
        .unionByName(_taken(split.where(~edge), F.col("quota") > 0))
        .unionByName(_taken(numbered, F.col("number") <= F.col("quota")))
    )


def _taken(rows: DataFrame, once_more: Column) -> DataFrame:
    """The words taken of each document: its whole rounds, and one more where chosen."""
    taken = F.col("size") * (F.col("whole") + once_more.cast("int"))
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
