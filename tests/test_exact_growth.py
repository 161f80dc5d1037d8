"""Growth of means without an end in decimals, at and just beside thresholds."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlens.functions.numeric import growth_of_means, mean_parts, round_half_up
from basketlens.plans import results
from basketlens.plans.incremental import _fingerprint
from basketlens.sources.store import TableStore


@pytest.mark.parametrize(
    "old, new, growth",
    [
        (["6.66", "6.67", "6.67"], ["8.66", "8.67", "8.67"], "30.00000000000000"),
        (["33.33", "33.33", "33.34"], ["35.00"], "5.00000000000000"),
        (["66.66", "66.67", "66.67"], ["66.67", "66.67", "66.67"], "0.00500000000000"),
        (["-1.00"], ["1.00"], None),
        ([], ["1.00"], None),
    ],
)
def test_growth_is_one_division(spark, old, new, growth):
    rows = [(0, Decimal(v)) for v in old] + [(1, Decimal(v)) for v in new]
    table = spark.createDataFrame(rows, "year int, v decimal(18,2)")
    parts = table.agg(mean_parts(F.when(F.col("year") == 0, F.col("v"))).alias("o"), mean_parts(F.when(F.col("year") == 1, F.col("v"))).alias("n"))
    found = parts.select(growth_of_means("n", "o").alias("g"), round_half_up(growth_of_means("n", "o"), 2).alias("r")).first()
    assert found.g == (None if growth is None else Decimal(growth))
    if growth == "0.00500000000000":
        assert found.r == Decimal("0.01")


@pytest.mark.parametrize("last, trend", [("8.67", "výrazné zlepšení"), ("8.66", "zlepšení")])
def test_a_rise_of_exactly_thirty_percent_is_in_the_upper_band(spark, last, trend):
    powers = [(2006, "6.66"), (2006, "6.67"), (2006, "6.67"), (2018, "8.66"), (2018, "8.67"), (2018, last)]
    rows = [(y, 1, "food", Decimal("2.00"), Decimal(p)) for y, p in powers]
    primary = spark.createDataFrame(rows, "year int, food_code long, food_name string, price decimal(18,2), purchasing_power decimal(18,2)")
    assert results.power_change(primary, [1]).first().trend == trend


def test_batches_that_differ_in_the_place_of_a_null_are_told_apart(spark):
    schema = "country string, gini double, taxes double"
    one, other = (spark.createDataFrame([row], schema) for row in (("A", 1.5, None), ("A", None, 1.5)))
    assert _fingerprint(one, one.columns) != _fingerprint(other, other.columns)


def test_a_whole_write_forgets_earlier_batches(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = spark.createDataFrame([(2010, 1), (2011, 2)], "year int, v int")
    store.write("t", rows, partition_by="year", batch="first")
    store.replace_parts("t", rows.where("year = 2010"), "year", [2010], batch="second")
    assert store.batches("t") == {"first", "second"}
    store.write("t", rows, partition_by="year", batch="third")
    for reader in (store, TableStore(spark, scratch_dir)):
        assert reader.batches("t") == {"third"}


def test_wage_change_of_known_rows(spark):
    wages = [("A", 2006, "20000.00"), ("A", 2018, "30000.00"), ("B", 2006, "30000.00"), ("B", 2018, "30000.00"), ("C", 2006, "1.00")]
    rows = [(y, i, Decimal(w)) for i, y, w in wages]
    primary = spark.createDataFrame(rows, "year int, industry_name string, avg_wage decimal(18,2)")
    found = {r.industry_name: (r.wage_first, r.wage_last, r.change_abs, r.change_pct) for r in results.wage_change(primary).collect()}
    assert found == {"A": (20000, 30000, 10000, 50), "B": (30000, 30000, 0, 0)}
