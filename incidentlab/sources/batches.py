"""Lasting tables that grow by whole batches.

A store is a folder with one or more tables.  Every batch writes new files for each of
them and then, as its last step, its entry in the log.  Readers take only what the log
names, so a batch that was stopped half way leaves files that nobody reads, and nothing
written before is ever changed.  One batch may be appended at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchStore:
    """Tables below ``folder``; ``schemas`` gives the columns of each as a DDL string."""

    def __init__(self, spark: SparkSession, folder: str, schemas: Mapping[str, str]):
        self._spark, self._folder, self._schemas = spark, folder, schemas

    def log(self) -> DataFrame:
        """``batch`` and ``entry``: what every complete batch held, one row per entry."""
        schema = "batch string, entry string"
        try:
            return self._spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{self._folder}/log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self._spark.createDataFrame([], schema)

    def read(self, table: str) -> DataFrame:
        """The rows of all complete batches."""
        batches = sorted(r.batch for r in self.log().select("batch").distinct().collect())
        if not batches:
            return self._spark.createDataFrame([], self._schemas[table])
        return self._spark.read.schema(self._schemas[table]).parquet(*[f"{self._folder}/{table}/{b}" for b in batches])

    def append(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]], entries: DataFrame) -> None:
        """Add rows to every table; ``entries`` has one text column, what the log shall say of them.

        Tables are written in the order of ``schemas``.  Rows that depend on how an earlier one was
        written can be given as a function, called when their turn comes.
        """
        batch = uuid.uuid4().hex
        for name in self._schemas:
            rows = tables[name]
            (rows() if callable(rows) else rows).write.parquet(f"{self._folder}/{name}/{batch}")
        # A single file appears whole or not at all.
        log = entries.toDF("entry").select(F.lit(batch).alias("batch"), "entry").coalesce(1)
        log.write.parquet(f"{self._folder}/log/{batch}")
