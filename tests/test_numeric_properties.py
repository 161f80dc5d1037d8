"""Exact means and percent changes against Python decimal arithmetic."""

from decimal import ROUND_HALF_UP, Decimal, getcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlens.functions.numeric import mean_rounded, pct_change, round_half_up

getcontext().prec = 60

# Prices with up to 4 decimals, including sub-cent values and exact ties.
prices = st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("999.9999"), places=4)
groups = st.dictionaries(st.integers(0, 5), st.lists(prices, min_size=1, max_size=12), min_size=1, max_size=4)


def _half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups)
def test_mean_rounded_equals_decimal_mean(spark, data):
    rows = [(g, float(v)) for g, values in data.items() for v in values]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.m for r in df.groupBy("g").agg(mean_rounded("v").alias("m")).collect()}
    expected = {g: _half_up(sum(values) / len(values), 2) for g, values in data.items()}
    assert got == expected


pairs = st.lists(
    st.tuples(
        st.decimals(min_value=Decimal("0.01"), max_value=Decimal("99999.99"), places=2),
        st.decimals(min_value=Decimal("0.01"), max_value=Decimal("99999.99"), places=2),
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs)
def test_pct_change_equals_decimal_arithmetic(spark, data):
    df = spark.createDataFrame(data, "n decimal(18,2), o decimal(18,2)")
    got = [r.p for r in df.select(round_half_up(pct_change("n", "o"), 2).alias("p")).collect()]
    expected = [_half_up((n - o) * 100 / o, 2) for n, o in data]
    assert got == expected
