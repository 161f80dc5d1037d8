"""Exact order statistics of groups of any size.

A group's median, quartiles or ranks need its values in order, but a group may
hold a large share of all rows, too many to sort in one task. Here equal values
are first counted together; approximate quantiles then cut each group's different
values into ``BUCKETS`` ranges, and only values of one range are ever sorted
together. Where the ranges begin comes from exact counts, so the approximation
decides how work is shared out and never what the result is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.joins import join_per_group

# Ranges into which the different values of a group are cut.
BUCKETS = 64


def ordered_counts(df: DataFrame, keys: Sequence[str], value: str, max_groups: int) -> DataFrame:
    """Per group and different value: how often it occurs, and how many smaller ones there are.

    Returns ``keys``, ``value``, ``n``, ``below`` (rows of the group with a smaller
    value) and ``total`` (its rows). NULL values are left out; keys are never NULL.
    ``max_groups`` is an upper bound of the number of groups.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    cuts = [i / BUCKETS for i in range(1, BUCKETS)]
    splits = counts.groupBy(*keys).agg(F.percentile_approx(value, cuts, 10_000).alias("_splits"))
    # Each group's splits weigh as much as some dozens of rows of a codebook.
    placed = join_per_group(counts, splits, keys, value, max_groups * BUCKETS).select(
        *keys, value, "n", F.size(F.filter("_splits", lambda split: split < F.col(value))).alias("_bucket")
    )
    group = Window.partitionBy(*keys)
    starts = placed.groupBy(*keys, "_bucket").agg(F.sum("n").alias("_size")).select(
        *keys,
        "_bucket",
        (F.sum("_size").over(group.orderBy("_bucket")) - F.col("_size")).alias("_start"),
        F.sum("_size").over(group).alias("total"),
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(value)
    return placed.join(starts, [*keys, "_bucket"]).select(
        *keys, value, "n", (F.col("_start") + F.sum("n").over(within) - F.col("n")).alias("below"), "total"
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float], max_groups: int
) -> DataFrame:
    """One row per group with exact, linearly interpolated quantiles.

    With n values in ascending order numbered from 0, the quantile of share p lies
    at position p * (n - 1). ``quantiles`` maps output columns to shares.
    """
    counted = ordered_counts(df, keys, value, max_groups)

    def at(position):
        holds = (F.col("below") <= position) & (position < F.col("below") + F.col("n"))
        return F.max(F.when(holds, F.col(value)))

    columns = []
    for name, share in quantiles.items():
        position = F.lit(float(share)) * (F.col("total") - 1)
        columns += [
            at(F.floor(position)).alias(f"_low_{name}"),
            at(F.ceil(position)).alias(f"_high_{name}"),
            F.max(position - F.floor(position)).alias(f"_part_{name}"),
        ]
    between = [
        (F.col(f"_low_{q}") + (F.col(f"_high_{q}") - F.col(f"_low_{q}")) * F.col(f"_part_{q}")).alias(q) for q in quantiles
    ]
    return counted.groupBy(*keys).agg(*columns).select(*keys, *between)


def shared_ranks(df: DataFrame, keys: Sequence[str], value: str, max_groups: int) -> DataFrame:
    """Per group and different value: its ``rank``, 1 for the largest, and the group's ``total``.

    Equal values share a rank and the next rank is skipped accordingly.
    """
    counted = ordered_counts(df, keys, value, max_groups)
    larger = F.col("total") - F.col("below") - F.col("n")
    return counted.select(*keys, value, (larger + 1).cast("int").alias("rank"), "total")
