"""Supported group means and first-versus-last pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numeric import exact_mean, round_half_up


def supported_means(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: str,
    min_rows: int,
    places: int = 2,
) -> DataFrame:
    """Per group: ``n_rows``, exact ``mean`` and its rounded form ``mean_rounded``.

    Groups with fewer than ``min_rows`` rows are dropped. Spark aggregates
    partially on the map side, so a hot key (one food holding a large share
    of all rows) costs one partial row per task, not a skewed shuffle.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_mean(value).alias("mean"),
    )
    return agg.where(F.col("n_rows") >= min_rows).withColumn(
        "mean_rounded", round_half_up(F.col("mean"), places)
    )


def period_pivot(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    first,
    last,
    value: str,
    agg=F.max,
    first_name: str = "first_value",
    last_name: str = "last_value",
) -> DataFrame:
    """Per key, ``value`` in the ``first`` and the ``last`` period.

    Only keys present in both periods are kept. The input holds at most one
    value per (key, period), so ``agg`` only picks it.
    """
    out = df.where(F.col(period).isin(first, last)).groupBy(*keys).agg(
        agg(F.when(F.col(period) == first, F.col(value))).alias(first_name),
        agg(F.when(F.col(period) == last, F.col(value))).alias(last_name),
    )
    return out.where(F.col(first_name).isNotNull() & F.col(last_name).isNotNull())
