"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import write_and_reread


def connected_components(edges: DataFrame, write: Callable[[DataFrame, str], DataFrame] = write_and_reread) -> DataFrame:
    """Map every node of ``edges`` (a long, b long) to the smallest node it reaches.

    Returns (node, root) for nodes with at least one edge to another node.
    Nodes are re-linked to ever smaller neighbours (alternating large-star and
    small-star steps) until the edge table no longer changes; it never grows,
    and each step is written, so a lost executor costs one step at most. Hubs
    are safe: minima are combined before the shuffle, and the joins can split.
    ``write`` writes a table under a name and returns it as read again.
    """
    a, b = F.col("a"), F.col("b")
    table = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    table = write(table, "components")
    seen = _digest(table)
    while seen[0]:
        table = write(_small_star(_large_star(table)), "components")
        now = _digest(table)
        if now == seen:
            break
        seen = now
    return table.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _digest(table: DataFrame) -> tuple:
    return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(table: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around it."""
    both = table.union(table.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(table: DataFrame) -> DataFrame:
    """Link a node and its neighbours below to the smallest of them."""
    lowest = table.groupBy("u").agg(F.min("v").alias("low"))
    moved = table.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest.select("u", F.col("low").alias("v"))).distinct()
