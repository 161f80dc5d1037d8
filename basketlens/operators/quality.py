"""Raw-data quality operators: duplicate keys, rejects, unknown codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Keys that occur in more than one row, with ``n_rows`` and extra aggregates.

    NULL keys group together (NULL equals NULL), as in a GROUP BY.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"), *extra)
        .where(F.col("n_rows") > 1)
    )


def first_failing_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure predicate holds, else NULL.

    Each rule is ``(reason, failed)``; a NULL predicate counts as not failed,
    so rules must be written NULL-safe (``isNull`` checks come first).
    """
    expr = None
    for reason, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr
