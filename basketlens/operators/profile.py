"""Quality profiles and NULL-coverage reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.numeric import round_half_up
from basketlens.sources.rows import rows_frame

# Relative standard deviation asked of approximate distinct counts: 5 % is then five deviations away.
APPROX_RSD = 0.01
# Counts below this value are reported exactly even in approximate profiles.
EXACT_BELOW = 100


def pct_of(part: Column, whole: Column, places: int = 1) -> Column:
    """``part * 100 / whole`` rounded half away from zero; NULL when whole is 0."""
    ratio = part.cast(T.DecimalType(20, 0)) * F.lit(100) / whole.cast(T.DecimalType(20, 0))
    return F.when(whole > 0, round_half_up(ratio, places))


def table_profile(
    df: DataFrame,
    label: str,
    distinct: Mapping[str, str],
    defects: Mapping[str, Column],
    order: Sequence[str],
) -> DataFrame:
    """One-row profile: label, row count, exact distinct counts, defect counts.

    ``distinct`` maps output names to columns (NULLs not counted),
    ``defects`` maps output names to predicates counted with ``count_if``.
    A global aggregate always yields one row, also on empty input.
    """
    exprs = {"label": F.lit(label), "n_rows": F.count(F.lit(1))}
    exprs.update({name: F.count_distinct(F.col(c)) for name, c in distinct.items()})
    exprs.update({name: F.count_if(pred) for name, pred in defects.items()})
    return df.agg(*[exprs[name].alias(name) for name in order])


def approx_table_profile(
    df: DataFrame,
    label: str,
    distinct: Mapping[str, str],
    defects: Mapping[str, Column],
    order: Sequence[str],
    rsd: float = APPROX_RSD,
) -> DataFrame:
    """As ``table_profile`` with HyperLogLog distinct counts for large tables.

    Row and defect counts stay exact. A distinct count whose estimate is
    small enough to be possibly below ``EXACT_BELOW`` is recounted exactly;
    that recount is cheap because the column has few distinct values.
    """
    first = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.approx_count_distinct(F.col(c), rsd).alias(name) for name, c in distinct.items()],
        *[F.count_if(pred).alias(name) for name, pred in defects.items()],
    ).first()
    values = first.asDict()
    recount = [name for name in distinct if values[name] < 2 * EXACT_BELOW]
    if recount:
        exact = df.agg(*[F.count_distinct(F.col(distinct[name])).alias(name) for name in recount]).first()
        values.update(exact.asDict())
    fields = [T.StructField("label", T.StringType(), False)] + [
        T.StructField(name, T.LongType(), False) for name in order if name != "label"
    ]
    row = [label] + [int(values[name]) for name in order if name != "label"]
    return rows_frame(df.sparkSession, [row], T.StructType(fields))


def null_coverage(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Rows and non-null counts of ``columns`` (globally or per key) with percents.

    Output: keys, ``n_rows``, then ``n_<c>`` and ``pct_<c>`` per column,
    percent rounded to 1 place half away from zero.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count(F.col(c)).alias(f"n_{c}") for c in columns]
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    out = grouped
    for c in columns:
        out = out.withColumn(f"pct_{c}", pct_of(F.col(f"n_{c}"), F.col("n_rows")))
    return out


def key_coverage(left: DataFrame, right: DataFrame, keys: Sequence[str], left_count: str, right_count: str) -> DataFrame:
    """Rows per key in two tables, keys that only one of them has included.

    A key missing on one side has a count of 0 there. NULL is a key like any
    other. Both sides are aggregated before they meet, so a key that holds many
    rows costs no more than others.
    """
    counts = [df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)) for df, name in ((left, left_count), (right, right_count))]
    first, second = (
        counted.withColumn(other, F.lit(0).cast("long")) for counted, other in zip(counts, (right_count, left_count))
    )
    both = first.unionByName(second).groupBy(*keys)
    return both.agg(F.sum(left_count).alias(left_count), F.sum(right_count).alias(right_count))
