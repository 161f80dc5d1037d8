"""Exact decimal arithmetic for means, rounding and percent changes.

Money is averaged in decimal arithmetic, never in floating point: the mean
of two-decimal prices is often an exact ``.xx5`` tie, and a floating-point
sum may land a hair below it. Inputs are cast to ``decimal(22,12)``
(twelve places keep every stored digit of the data and drop floating-point
noise such as ``16.627838479999998``), summed exactly, divided once, and
rounded half away from zero with ``round`` on the decimal value.

Range: single values below 1e10 and group sums below 1e20; an overflow
raises an error under ANSI mode instead of producing a wrong number.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT_INPUT = T.DecimalType(22, 12)
# Type of unrounded means and changes fed into further arithmetic.
EXACT = T.DecimalType(30, 14)
COUNT_DEC = T.DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_exact(c: Column | str) -> Column:
    """Cast a numeric column to the exact input decimal type."""
    return _col(c).cast(EXACT_INPUT)


def exact_mean(c: Column | str) -> Column:
    """Aggregate: exact mean of the non-null values (decimal), NULL if none."""
    value = _col(c)
    n = F.count(value)
    quotient = F.sum(value.cast(EXACT_INPUT)) / n.cast(COUNT_DEC)
    return F.when(n > 0, quotient)


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a decimal half away from zero and fix the result type.

    Doubles are first cast to the exact input type so that the rounding
    happens in decimal arithmetic.
    """
    value = _col(c)
    return F.round(value.cast(EXACT) if places >= 0 else value, places).cast(T.DecimalType(18, places))


def mean_rounded(c: Column | str, places: int = 2) -> Column:
    """Aggregate: exact mean rounded half away from zero to ``places``."""
    return round_half_up(exact_mean(c), places)


def pct_change(new: Column | str, old: Column | str) -> Column:
    """``(new - old) * 100 / old`` of two stored figures in decimal arithmetic; NULL unless old > 0."""
    n = _col(new).cast(T.DecimalType(24, 12))
    o = _col(old).cast(T.DecimalType(24, 12))
    return F.when(o > 0, ((n - o) * F.lit(100)).cast(T.DecimalType(24, 12)) / o)


def mean_parts(c: Column | str) -> Column:
    """Aggregate: a mean as struct(hundredths, n), not yet divided; values have two decimals."""
    value = _col(c)
    total = F.sum((value * 100).cast(T.DecimalType(18, 0))).cast(T.DecimalType(20, 0))
    return F.when(F.count(value) > 0, F.struct(total.alias("hundredths"), F.count(value).cast(T.DecimalType(10, 0)).alias("n")))


def mean_of(parts: Column | str) -> Column:
    """The mean that ``mean_parts`` stand for."""
    p = _col(parts)
    return p["hundredths"] * F.lit(Decimal("0.01")) / p["n"]


def growth_of_means(new: Column | str, old: Column | str) -> Column:
    """Percent change between two means given as parts; NULL unless the old one is positive.

    Means such as 20/3 have no end in decimals. Their growth is therefore one
    fraction of whole numbers and divided once, so that a growth of exactly
    30 % is 30 and no hair less. It has 14 places.
    """
    n, o = _col(new), _col(old)
    before = o["hundredths"] * n["n"]
    change = (n["hundredths"] * o["n"] - before) * 100
    return F.when(before > 0, change.cast(T.DecimalType(24, 0)) / before.cast(T.DecimalType(22, 0)))


def pct_change_double(new: Column | str, old: Column | str) -> Column:
    """Percent change on floating-point figures (GDP); NULL unless old > 0."""
    n = _col(new).cast(T.DoubleType())
    o = _col(old).cast(T.DoubleType())
    return F.when(o > 0, (n - o) * F.lit(100.0) / o)


def mean_from_parts(total: Column | str, n: Column | str) -> Column:
    """Exact mean from a stored exact sum and count (same value as ``exact_mean``)."""
    s = _col(total).cast(T.DecimalType(32, 12))
    count = _col(n)
    return F.when(count > 0, s / count.cast(COUNT_DEC))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of the values, mergeable across batches."""
    return F.sum(_col(c).cast(EXACT_INPUT)).cast(T.DecimalType(32, 12))
