"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlab.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Name every linked node's component by its smallest node.

    ``links`` has two columns of one orderable type; direction does not matter,
    self-links and rows with a null are ignored.  Returns ``node, component`` for
    every node that has a link.  Each pass hangs the larger neighbours of a node on
    the smallest one, then the smaller ones, until every component is a star; the
    passes needed grow with the logarithm of the longest path.  All passes are
    aggregates and joins over written tables, so no component has to fit one task.
    """
    left, right = links.columns
    pairs = links.select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    ).where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    current = saved(pairs.distinct(), "components")
    before = None
    while (now := _summary(current)) != before:
        before = now
        current = saved(_hang_smaller(_hang_larger(current)), "components")
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _summary(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _hang_larger(pairs: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around that node."""
    both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest"))
    return (
        pairs.join(smallest, pairs["low"] == smallest["node"])
        .select("high", F.col("smallest").alias("low"))
        .distinct()
    )


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    """Link every neighbour below a node, and the node itself, to the smallest of them."""
    smallest = pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))
    moved = pairs.join(smallest, pairs["high"] == smallest["node"]).where(F.col("low") != F.col("smallest"))
    return (
        moved.select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        .unionByName(smallest.select(F.col("node").alias("high"), F.col("smallest").alias("low")))
        .distinct()
    )
