"""Number the rows of a sorted table without bringing them to one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from incidentlab.sources.workspace import fresh_dir


def number_sorted(df: DataFrame, group: str, order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``, the position from 0 of every row within its ``group`` in the given order.

    The rows are sorted by range and written once; each part then needs only the number
    of rows before it.  ``order`` must leave no ties.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "numbered")
    placed = df.orderBy(group, *order).withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    placed.write.parquet(f"{path}/sorted")
    rows = spark.read.parquet(f"{path}/sorted")
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy(group, "_part")
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    )
    numbered = rows.join(parts, [group, "_part"]).withColumn(out, F.col("_row") - F.col("_first") + F.col("_before"))
    numbered.select(*df.columns, out).write.parquet(f"{path}/numbered")
    return spark.read.parquet(f"{path}/numbered")
