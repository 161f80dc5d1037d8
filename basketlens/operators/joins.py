"""Joins against dimension tables whose size is checked, not assumed.

A dimension is broadcast only after counting its rows against a bound; a
larger one is joined by a regular shuffle join (AQE may still split skewed
partitions). Counting a dimension is cheap: it is read once, column-pruned.
Counts are remembered per session for the same plan over the same files:
the decision to broadcast only affects memory use, never results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows below which broadcasting is safe for every executor.
BROADCAST_ROW_LIMIT = 2_000_000


_COUNTS: dict[tuple, int] = {}


def bounded_count(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> int:
    """Row count of ``df``, or ``limit + 1`` when it holds more (reads at most that many)."""
    key = (id(df.sparkSession), df.semanticHash(), tuple(sorted(df.inputFiles())), limit)
    if key not in _COUNTS:
        _COUNTS[key] = df.limit(limit + 1).count()
    return _COUNTS[key]


def small_enough(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows."""
    return bounded_count(df, max_rows) <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its row count is within the bound, else ``df``."""
    return F.broadcast(df) if small_enough(df, max_rows) else df


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a (possibly large) fact table to a dimension with a checked broadcast."""
    return fact.join(maybe_broadcast(dim, max_rows), on=on, how=how)


def salted_join(big: DataFrame, small: DataFrame, keys: str | Sequence[str], spread_by: str, salts: int) -> DataFrame:
    """Equi-join on keys with few distinct values, spread over ``salts`` tasks.

    Rows of ``big`` get a salt from a hash of ``spread_by``; every row of
    ``small`` is repeated once per salt. The join on (keys, salt) then spreads
    each key's pairs over ``salts`` tasks instead of one, and each pair is
    produced exactly once.
    """
    salt = "_salt"
    b = big.withColumn(salt, F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts)))
    s = small.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return b.join(s, [*([keys] if isinstance(keys, str) else keys), salt]).drop(salt)


def join_per_group(big: DataFrame, groups: DataFrame, keys: Sequence[str], spread_by: str, max_rows: int) -> DataFrame:
    """Join each row with the one row of its group, whatever share of all rows the group holds.

    ``max_rows`` is an upper bound of the rows of ``groups``. Within the limit they
    are broadcast, beyond it the join is salted.
    """
    if max_rows <= BROADCAST_ROW_LIMIT:
        return big.join(F.broadcast(groups), list(keys))
    return salted_join(big, groups, keys, spread_by, salts=64)
