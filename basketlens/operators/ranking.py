"""Top-k rankings with deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    partition_by: Sequence[str] = (),
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows per partition in ``order`` and number them 1..k.

    The input should already be aggregated to one row per ranked item; a
    global ranking then plans as a single small sort, a per-partition one as
    a window over the partition's items.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order) if partition_by else Window.orderBy(*order)
    if not partition_by:
        df = df.orderBy(*order).limit(k)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
