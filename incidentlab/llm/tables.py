"""Intermediate tables and small Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlab.sources.workspace import fresh_dir


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage in a way that survives lost executors, and lets several
    later steps read one result without computing it again.  ``options`` are those
    of Spark's Parquet writer.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """The whole text in UTF-8; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no group is cut.

    ``batches`` are sorted by ``keys``.  Yields tables of whole groups, each with
    the row offsets at which its groups start, plus the row count at the end.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        table = pa.concat_tables(held).combine_chunks()
        starts = _group_starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, int(starts[-1])).combine_chunks(), starts
            table = table.slice(int(starts[-1]))
        held = [table]
    if held:
        table = pa.concat_tables(held).combine_chunks()
        yield table, np.append(_group_starts(table, keys), table.num_rows)


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(table.num_rows, dtype=bool)
    changed[0] = True
    for key in keys:
        values = table.column(key).to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)
