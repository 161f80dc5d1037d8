"""Rounding, means, percent changes, bands and calendar years on hand-made values."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.bands import (
    INFLATION_BAND,
    INFLATION_BAND_DEFAULT,
    LIVING_STANDARD_BAND,
    LIVING_STANDARD_DEFAULT,
    POWER_TREND,
    POWER_TREND_DEFAULT,
    SIZE_CLASS,
    SIZE_CLASS_DEFAULT,
    WAGE_TREND,
    WAGE_TREND_DEFAULT,
    band,
)
from basketlens.functions.numeric import exact_mean, mean_rounded, pct_change, round_half_up
from basketlens.functions.time import central_european_year, utc_year, utc_year_between


def _means(spark, groups):
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v double")
    return {r.g: r.m for r in df.groupBy("g").agg(mean_rounded("v").alias("m")).collect()}


def test_mean_rounds_half_away_from_zero(spark):
    got = _means(spark, {"pos": [1.00, 1.01], "neg": [-1.00, -1.01], "tie": [12.34, 12.35]})
    assert got == {"pos": Decimal("1.01"), "neg": Decimal("-1.01"), "tie": Decimal("12.35")}


def test_mean_is_taken_before_rounding(spark):
    # True mean 0.005: rounding the inputs first would give 0.00.
    assert _means(spark, {"a": [0.004, 0.004, 0.007]}) == {"a": Decimal("0.01")}
    # A mean below half a hundredth shows 0.00.
    assert _means(spark, {"a": [0.004, 0.004, 0.004]}) == {"a": Decimal("0.00")}


def test_mean_ignores_float_noise(spark):
    # 16.627838479999998 is the floating-point form of 16.62783848.
    assert _means(spark, {"a": [16.627838479999998, 16.62783848]}) == {"a": Decimal("16.63")}


def test_exact_mean_of_no_values_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert df.agg(exact_mean("v").alias("m")).first().m is None


def test_round_half_up_on_decimals_and_doubles(spark):
    df = spark.createDataFrame([(Decimal("2.5"), 2.675, -2.5)], "d decimal(10,2), x double, n double")
    r = df.select(
        round_half_up("d", 0).alias("d0"), round_half_up("x", 2).alias("x2"), round_half_up("n", 0).alias("n0")
    ).first()
    assert (r.d0, r.x2, r.n0) == (Decimal("3"), Decimal("2.68"), Decimal("-3"))


def test_pct_change_exact_tie_and_guard(spark):
    df = spark.createDataFrame(
        [(Decimal("224.69"), Decimal("200.00")), (Decimal("5"), Decimal("0")), (Decimal("5"), None)],
        "n decimal(18,2), o decimal(18,2)",
    )
    got = [r.p for r in df.select(round_half_up(pct_change("n", "o"), 2).alias("p")).collect()]
    assert got == [Decimal("12.35"), None, None]


@pytest.mark.parametrize(
    "rules, default, cases",
    [
        (WAGE_TREND, WAGE_TREND_DEFAULT,
         [(80, "výrazný růst"), (79.999, "silný růst"), (50, "silný růst"), (20, "mírný růst"),
          (0, "stagnace"), (-0.001, "pokles"), (None, "pokles")]),
        (POWER_TREND, POWER_TREND_DEFAULT,
         [(30, "výrazné zlepšení"), (10, "zlepšení"), (-5, "stabilní"), (-15, "mírné zhoršení"),
          (-15.001, "výrazné zhoršení")]),
        (INFLATION_BAND, INFLATION_BAND_DEFAULT,
         [(0, "zlevňování"), (2, "velmi pomalé zdražování"), (5, "pomalé zdražování"),
          (8, "střední zdražování"), (12, "rychlé zdražování"), (12.01, "velmi rychlé zdražování")]),
        (LIVING_STANDARD_BAND, LIVING_STANDARD_DEFAULT,
         [(10, "výrazné zhoršení životní úrovně"), (5, "zhoršení životní úrovně"),
          (-2, "stabilní životní úroveň"), (-8, "mírné zlepšení životní úrovně"),
          (-8.001, "výrazné zlepšení životní úrovně")]),
        (SIZE_CLASS, SIZE_CLASS_DEFAULT,
         [(50_000_001, "VELKÁ"), (50_000_000, "STŘEDNÍ"), (10_000_000, "MALÁ"), (1_000_000, "VELMI_MALÁ")]),
    ],
)
def test_band_boundaries(spark, rules, default, cases):
    df = spark.createDataFrame([(None if v is None else Decimal(str(v)),) for v, _ in cases], "v decimal(20,4)")
    got = [r.b for r in df.select(band(F.col("v"), rules, default).alias("b")).collect()]
    assert got == [label for _, label in cases]


def _ts(*args):
    return datetime(*args, tzinfo=timezone.utc)


def test_utc_and_local_years(spark):
    rows = [
        (_ts(2006, 12, 31, 23, 30),),  # 2007 in local winter time
        (_ts(2006, 12, 31, 22, 59),),  # still 2006 locally
        (_ts(2007, 1, 1, 0, 0),),
        (_ts(2010, 7, 1, 12, 0),),
    ]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("ts", T.TimestampType())]))
    got = [
        (r.u, r.l, r.in_range)
        for r in df.select(
            utc_year("ts").alias("u"),
            central_european_year("ts").alias("l"),
            utc_year_between("ts", 2006, 2006).alias("in_range"),
        ).collect()
    ]
    assert got == [(2006, 2007, True), (2006, 2006, True), (2007, 2007, False), (2010, 2010, False)]


def test_utc_year_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(_ts(2006, 12, 31, 23, 30),)], T.StructType([T.StructField("ts", T.TimestampType())]))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
        assert df.select(utc_year("ts").alias("y")).first().y == 2006
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_local_year_follows_summer_time_rules(spark):
    # 2019-10-27 01:00 UTC ends summer time; the year only changes at New Year.
    df = spark.createDataFrame(
        [(_ts(2019, 12, 31, 23, 0),), (_ts(2019, 12, 31, 22, 59, 59),)],
        T.StructType([T.StructField("ts", T.TimestampType())]),
    )
    assert [r.y for r in df.select(central_european_year("ts").alias("y")).collect()] == [2020, 2019]
