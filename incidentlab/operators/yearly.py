"""Predict the outcomes of each year from a model of all earlier years.

The dictionaries of a year's model number the categories by their frequency in the earlier
years, so one row has other features in every model.  Rows are read and joined once: each
category brings its numbers in all dictionaries, and packed blocks keep them once per
category.  All models are then fit in common passes over the blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.operators import newton
from incidentlab.operators.features import CATEGORY_COLUMNS, FEATURES, INDEXED_COLUMNS
from incidentlab.operators.numbering import number_sorted
from incidentlab.sources.workspace import fresh_dir

_NUMBERS = [i for i, c in enumerate(FEATURES) if c not in INDEXED_COLUMNS]
_INDEXED = [FEATURES.index(c) for c in INDEXED_COLUMNS]


def _dictionaries(rows: DataFrame, years: Sequence[int]) -> tuple[DataFrame, dict[str, list[int]]]:
    """The numbers of every category in the dictionaries of all years, and the sizes of these.

    Dictionary ``i`` covers ``years[0]`` to ``years[i]``.  A category that it lacks gets its size.
    """
    spark, path = rows.sparkSession, fresh_dir(rows.sparkSession, "yearly-dictionaries")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CATEGORY_COLUMNS])
    place = F.array_position(F.array(*map(F.lit, years)), F.col("iyear").cast("int")) - 1
    counts = rows.select(place.alias("first"), F.inline(cells)).where("value IS NOT NULL").groupBy("column_name", "value", "first").count()
    # What a year adds to a category counts in its dictionary and all later ones.
    later = counts.withColumn("i", F.explode(F.sequence("first", F.lit(len(years) - 1)))).groupBy("column_name", "value", "i").agg(F.sum("count").alias("n"))
    one = later.select(F.struct("column_name", "i").alias("dictionary"), "value", "n")
    numbered = number_sorted(one, "dictionary", [F.desc("n"), F.asc("value")], "number").select("dictionary.*", "value", F.col("number").cast("int"))
    sizes = {c: [0] * len(years) for c in CATEGORY_COLUMNS}
    for r in numbered.groupBy("column_name", "i").count().collect():
        sizes[r["column_name"]][r["i"]] = r["count"]
    # Categories stay in the dictionaries once they are in one, so their numbers are the last ones of the list.
    found = numbered.groupBy("column_name", "value").agg(F.array_sort(F.collect_list(F.struct("i", "number")))["number"].alias("numbers"))
    found.write.parquet(path)
    return spark.read.parquet(path), sizes


def _with_numbers(rows: DataFrame, years: Sequence[int]) -> DataFrame:
    """``iyear, label, x`` (the plain numbers) and for each category column its numbers in all dictionaries."""
    table, sizes = _dictionaries(rows, years)
    for c in CATEGORY_COLUMNS:
        entries = table.where(F.col("column_name") == c).select(F.col("value").alias("_value"), F.col("numbers").alias("_numbers"))
        size = F.array(*map(F.lit, sizes[c]))
        missing = F.lit(len(years)) - F.coalesce(F.size("_numbers"), F.lit(0))
        numbers = F.when(F.col("_numbers").isNull(), size).otherwise(F.concat(F.slice(size, F.lit(1), missing), "_numbers"))
        rows = rows.join(entries, F.col(c) == F.col("_value"), "left").withColumn(c, numbers).drop("_value", "_numbers")
    return rows.select(F.col("iyear").cast("int"), "label", F.array(*[FEATURES[i] for i in _NUMBERS]).alias("x"), *CATEGORY_COLUMNS)


@dataclass
class YearBlock:
    """Rows in order of their year: ``place`` is its position among all years.

    ``codes`` says for each category column which row of its ``tables`` entry holds the numbers.
    """

    place: np.ndarray
    label: np.ndarray
    numbers: np.ndarray
    codes: list[np.ndarray]
    tables: list[np.ndarray]

    def features(self, dictionary: int, rows: slice) -> np.ndarray:
        """Features, one column per row, with the categories numbered by this dictionary."""
        x = np.empty((len(FEATURES), len(self.label[rows])))
        x[_NUMBERS] = self.numbers[:, rows]
        for i, codes, table in zip(_INDEXED, self.codes, self.tables, strict=True):
            x[i] = table[dictionary][codes[rows]]
        return x

    def before(self, place: int) -> slice:
        return slice(0, int(np.searchsorted(self.place, place)))


def _block(batch: pa.RecordBatch, years: Sequence[int]) -> YearBlock:
    n = batch.num_rows
    place = np.searchsorted(years, batch.column(0).to_numpy())
    order = np.argsort(place, kind="stable")
    codes, tables = [], []
    for i in range(3, batch.num_columns):
        numbers = batch.column(i).flatten().to_numpy().reshape(n, -1)
        # The last dictionary covers all years, so its numbers tell the categories apart.
        _, example, code = np.unique(numbers[:, -1], return_index=True, return_inverse=True)
        codes.append(code[order].astype(np.int32))
        tables.append(np.ascontiguousarray(numbers[example].T))
    x = batch.column(2).flatten().to_numpy().reshape(n, -1)[order].T
    return YearBlock(place[order], batch.column(1).to_numpy()[order], np.ascontiguousarray(x), codes, tables)


def _packed(years: Sequence[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                b = _block(batch, years)
                parts = [b.place.astype(np.int32), b.label, b.numbers.ravel(), *b.codes, *[t.ravel() for t in b.tables]]
                yield pa.RecordBatch.from_pydict({"parts": pa.array([[p.tobytes() for p in parts]], pa.list_(pa.binary()))})

    return run


def _unpacked(parts: Sequence[bytes], dictionaries: int) -> YearBlock:
    place, label = np.frombuffer(parts[0], np.int32), np.frombuffer(parts[1])
    codes = [np.frombuffer(p, np.int32) for p in parts[3 : 3 + len(_INDEXED)]]
    tables = [np.frombuffer(p, np.int32).reshape(dictionaries, -1) for p in parts[3 + len(_INDEXED) :]]
    return YearBlock(place, label, np.frombuffer(parts[2]).reshape(len(_NUMBERS), -1), codes, tables)


def score_each_year(rows: DataFrame, years: Sequence[int], reg_param: float) -> DataFrame:
    """``iyear, label, probability, prediction`` of all rows but those of the first of ``years``.

    ``rows`` are cleaned records with their label; ``years`` holds all their years, ascending.
    """
    joined, years = _with_numbers(rows, years), list(years)
    fits = len(years) - 1
    blocks = joined.mapInArrow(_packed(years), "parts array<binary>").rdd.map(lambda r: _unpacked(r.parts, len(years)))
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)

    def parts(block: YearBlock, wanted: Sequence[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for i in wanted:
            earlier = block.before(i + 1)
            if earlier.stop:
                yield i, block.features(i, earlier), block.label[earlier]

    try:
        coefficients, intercepts = newton.fit_all(blocks, parts, len(FEATURES), [reg_param] * fits, [0.0] * fits)
    finally:
        blocks.unpersist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            block = _block(batch, years)
            for place in np.unique(block.place[block.place > 0]).tolist():
                own = slice(block.before(place).stop, block.before(place + 1).stop)
                x, margin = block.features(place - 1, own), np.full(own.stop - own.start, intercepts[place - 1])
                # Feature by feature, so that equal rows get equal scores.
                for weight, values in zip(coefficients[place - 1], x, strict=True):
                    margin += weight * values
                with np.errstate(over="ignore"):
                    chance = 1 / (1 + np.exp(-margin))
                columns = [np.full(len(chance), years[place], np.int32), block.label[own], chance, (chance > 0.5).astype(float)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["iyear", "label", "probability", "prediction"])

    return joined.mapInArrow(score, "iyear int, label double, probability double, prediction double")
