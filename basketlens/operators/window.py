"""Previous-available-row comparisons (year-on-year changes)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` = value of ``c`` on the previous row of the partition.

    "Previous" is the previous available row in ``order_by`` order; a skipped
    period is not filled. Without partition columns the window is global and
    must only run on already-aggregated rows (one per period).
    """
    w = Window.partitionBy(*partition_by).orderBy(order_by) if partition_by else Window.orderBy(order_by)
    out = df
    for c in columns:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    return out
