"""Prices in detail, indexes, forecasts and comparisons on rows made up for the tests."""

import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens import jobs
from basketlens.operators.order import exact_quantiles, ordered_counts, shared_ranks
from basketlens.operators.profile import key_coverage
from basketlens.plans import affordability, comparisons, prices, results
from tests.fixtures import CATEGORIES, price, wage, week, write_raw
from tests.test_results import SECONDARY_SCHEMA, D, fact, macro


def test_ordered_counts_quantiles_and_ranks_equal_plain_ones(spark):
    rng = random.Random(1)
    groups = {1: [round(rng.gauss(20, 5), 2) for _ in range(20_000)], 2: [3.0] * 50, 3: [7.5], 4: [1.0, 2.0], 5: [-1.0, 0.0, 0.0, 5.0]}
    df = spark.createDataFrame([(k, v) for k, values in groups.items() for v in [*values, None]], "k int, v double")
    for max_groups in (5, 10**9):  # broadcast, and salted
        counted = ordered_counts(df, ["k"], "v", max_groups).collect()
        assert {(r.k, r.v): r.n for r in counted} == Counter((k, v) for k, values in groups.items() for v in values)
        smaller = {k: np.sort(values) for k, values in groups.items()}
        assert all(r.below == np.searchsorted(smaller[r.k], r.v) and r.total == len(groups[r.k]) for r in counted)
        for r in exact_quantiles(df, ["k"], "v", {"q1": 0.25, "top": 1.0}, max_groups).collect():
            assert (r.q1, r.top) == pytest.approx((np.quantile(groups[r.k], 0.25), max(groups[r.k])), rel=1e-12)
        ranks = {(r.k, r.v): r["rank"] for r in shared_ranks(df, ["k"], "v", max_groups).collect()}
        assert [ranks[5, v] for v in (5.0, 0.0, -1.0)] == [1, 2, 4]


def test_outliers_lie_beyond_the_limits_not_on_them(spark):
    # Quartiles of 10..14 are 11 and 13, so the limits are 8 and 16.
    values = [10, 11, 12, 13, 14]
    rows = [price(i, float(v), 111301, week(2010)) for i, v in enumerate(values)]
    few = [price(100, v, 114201, week(2010)) for v in (8.0, 12.0, 12.0, 12.0, 16.5, 16.5)]
    from basketlens.sources.schemas import RAW_SCHEMAS

    books = spark.createDataFrame(CATEGORIES, RAW_SCHEMAS["price_category"])
    df = spark.createDataFrame(rows + few + [price(9, 1e6, 1, week(2010)), price(8, None, 111301, week(2010))], RAW_SCHEMAS["price"])
    assert prices.price_outliers(df, books).where("food_code = 111301").count() == 0
    # Sorted: 8, 12, 12, 12, 16.5, 16.5; quartiles 12 and 15.375.
    at_zero = sorted((r.value, r.side, r.q1, r.q3) for r in prices.price_outliers(df, books, ranges=0).where("food_code = 114201").collect())
    assert at_zero == [(8.0, "LOW", 12.0, 15.375)] + [(16.5, "HIGH", 12.0, 15.375)] * 2


def test_units_are_read_in_any_spelling(spark):
    cases = {
        "150 g": ("kg", 100), "0.15 kg": ("kg", 100), "0,15KG": ("kg", 100), " 150\tG ": ("kg", 100), "kg": ("kg", 15),
        "g": ("kg", 15000), "500 ml": ("l", 30), "1 l": ("l", 15), "10 ks": ("ks", Decimal("1.5")),
        "0 g": (None, None), "ten g": (None, None), "": (None, None), "1 lb": (None, None), "-1 g": (None, None), "1. g": (None, None),
    }
    from basketlens.sources.schemas import RAW_SCHEMAS

    books = spark.createDataFrame([(i, f"food {i}", unit) for i, unit in enumerate(cases)], RAW_SCHEMAS["price_category"])
    rows = [price(3 * i + j, 15.0, i, week(2010)) for i in range(len(cases)) for j in range(3)]
    got = {r.food_code: r for r in prices.comparable_unit_prices(spark.createDataFrame(rows, RAW_SCHEMAS["price"]), books).collect()}
    assert [(got[i].measure, got[i].unit_price) for i in range(len(cases))] == list(cases.values())
    assert [got[i].price_rank for i in range(6)] == [2, 2, 2, 2, 6, 1] and got[9].price_rank is None


def test_chained_index_ignores_what_comes_and_goes(spark):
    rows = [(2006, "A", 1000, 1, 10), (2006, "A", 1000, 2, 40), (2008, "A", 1100, 1, 20), (2008, "A", 1100, 2, 20), (2009, "A", 1210, 1, 30)]
    extra = [(2008, "A", 1100, 3, 777), (2008, "B", 5, 1, 20), (2006, "C", 9000, 1, 10)]

    def index(rows):
        return [tuple(r)[3:] for r in affordability.affordability_index(fact(spark, rows)).orderBy("year").collect()]

    expected = [(100, 100, 100), (100, 110, 110), (150, 121, 121 / 1.5)]  # prices: twice and half, then 1.5 times
    assert np.allclose(index(rows), expected) and np.allclose(index(rows + extra), expected)
    ten_times = [(y, i, w, food, p * 10 if food == 2 else p) for y, i, w, food, p in rows]
    assert np.allclose(index(ten_times), expected)


def test_chained_index_breaks_where_years_share_nothing(spark):
    rows = [(2006, "A", 1000, 1, 10), (2007, "A", 1100, 2, 10), (2008, "A", 1100, 2, 11)]
    got = affordability.affordability_index(fact(spark, rows)).orderBy("year").collect()
    assert [(r.n_foods, r.price_index, r.affordability) for r in got] == [(0, 100.0, 100.0), (0, None, None), (1, None, None)]
    assert got[2].wage_index == pytest.approx(110)


def test_forecast_continues_a_steady_rate(spark):
    rows = [(y, "A", round(1000 * 1.05 ** (y - 2006), 2), 1, 10 * 2 ** (y - 2010)) for y in range(2010, 2020)]
    rows += [(y, "A", round(1000 * 1.05 ** (y - 2006), 2), 2, 10) for y in range(2014, 2019)]  # five years: left out
    got = affordability.affordability_forecast(fact(spark, rows)).orderBy("year").collect()
    assert [(r.food_code, r.year) for r in got] == [(1, 2019), (1, 2020)]
    assert [r.price_forecast for r in got] == pytest.approx([5120, 10240])
    assert [r.wage_forecast for r in got] == pytest.approx([1000 * 1.05**13, 1000 * 1.05**14], rel=1e-5)
    assert got[0].price_actual == 5120 and got[0].power_actual == pytest.approx(got[0].wage_actual / 5120)
    assert got[1].price_actual is None and got[1].power_actual is None


def test_pay_and_staff_effects_add_up(spark, sf001):
    for r in jobs.wage_growth_decomposition(spark, sf001).collect():
        assert r.pay_effect + r.staff_effect == pytest.approx(r.mean_wage - r.previous_wage, abs=1e-6)


def test_time_shift_needs_two_pairs_that_vary(spark):
    schema = "year int, gdp_growth decimal(18,2), wage_growth decimal(18,2), price_growth decimal(18,2)"
    rows = [(2006, D(1), None, D(5)), (2007, D(2), D(2), D(5)), (2008, D(3), D(4), D(5)), (2010, D(9), D(0), None)]
    got = {(r.indicator, r["shift"]): (r.n_years, r.correlation) for r in comparisons.gdp_time_shift(spark.createDataFrame(rows, schema)).collect()}
    assert got["WAGE", 1] == (2, pytest.approx(1.0)) and got["PRICE", 0] == (3, None) and got["PRICE", 1] == (2, None)
    assert got["WAGE", 0][0] == 3 and got["WAGE", 0][1] == pytest.approx(np.corrcoef([2, 3, 9], [2, 4, 0])[0, 1])
    empty = comparisons.gdp_time_shift(spark.createDataFrame([], schema)).collect()
    assert sorted((r.n_years, r.correlation) for r in empty) == [(0, None)] * 4


def test_countries_share_ranks_and_skip_missing_figures(spark):
    def row(country, year, per_capita, gini):
        return (country, None, "Western Europe", 2e6, year, 1.0, gini, None, D(per_capita), "MALÁ")

    rows = [row("A", 2010, 5, 30.0), row("B", 2010, 5, None), row("C", 2010, 4, 30.0), row("D", 2010, 9, 10.0), row("D", 2011, 9, None)]
    rows += [row("E", 2010, 99, 99.0), row("E", 2010, 98, 99.0)]  # conflicting figures: no part in any rank
    got = {(r.country, r.year): (r.n_countries, r.gdp_rank, r.gini_rank, r.taxes_rank)
           for r in comparisons.european_comparison(spark.createDataFrame(rows, SECONDARY_SCHEMA)).collect()}
    assert got == {("A", 2010): (4, 2, 1, None), ("B", 2010): (4, 2, None, None), ("C", 2010): (4, 4, 1, None),
                   ("D", 2010): (4, 1, 3, None), ("D", 2011): (1, 1, None, None)}


def test_revisions_between_deliveries(spark):
    schema = "series string, subject string, year int, name string, value decimal(18,2)"
    old = spark.createDataFrame([("WAGE", "A", 2010, "a", D(1)), ("WAGE", "A", 2011, "a", D(2)), ("PRICE", "1", 2010, "x", D(3))], schema)
    new = spark.createDataFrame([("WAGE", "A", 2010, "a", D(1)), ("WAGE", "A", 2011, "a", D(5)), ("PRICE", "1", 2012, "x", D(3))], schema)
    found = {(r.subject, r.year): (r.old_value, r.new_value, r.change) for r in comparisons.figure_revisions(old, new).collect()}
    assert found == {("A", 2011): (2, 5, "CHANGED"), ("1", 2010): (3, None, "REMOVED"), ("1", 2012): (None, 3, "ADDED")}
    assert comparisons.figure_revisions(old, old).count() == 0


def test_key_coverage_reports_keys_missing_on_either_side(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), (None, 1), ("b", 2)], "k string, y int")
    right = spark.createDataFrame([("a", 1), (None, 1), (None, 1), ("c", 2)], "k string, y int")
    got = {tuple(r) for r in key_coverage(left, right, ["k", "y"], "n_left", "n_right").collect()}
    assert got == {("a", 1, 2, 1), (None, 1, 1, 2), ("b", 2, 1, 0), ("c", 2, 0, 1)}


def test_power_change_and_inflation_of_known_rows(spark):
    rows = [(2006, "A", 1000, 114201, 10), (2018, "A", 1560, 114201, 12), (2006, "A", 1000, 1, 10), (2006, "B", 500, 1, 10), (2018, "A", 1560, 1, 20.8)]
    change = {r.food_code: tuple(r)[2:] for r in results.power_change(fact(spark, rows), foods=None).collect()}
    # Milk: 100 then 130 litres, exactly 30 %; food 1: mean of 100 and 50, then 75.
    assert change == {114201: (100, 130, 30, 30, "výrazné zlepšení"), 1: (75, 75, 0, 0, "stabilní")}
    assert [r.food_code for r in results.power_change(fact(spark, rows)).collect()] == [114201]
    steps = [100, 102, 104.04, 106.12, 108.24, 110.41]  # changes 2.00, 2.00, 2.00, 2.00, 2.00 as rounded
    ranked = results.food_inflation(fact(spark, [(2006 + i, "A", 1000, 1, p) for i, p in enumerate(steps)])).collect()
    assert [tuple(r)[2:] for r in ranked] == [(5, 2, 2, 2, 0, "velmi pomalé zdražování")]


def test_key_results_keep_ties_and_leave_out_questions_without_answer(spark):
    f = fact(spark, [(2006 + i, "A", 1000 + i, food, 10 * 1.5**i) for i in range(13) for food in (1, 2, 114201)])
    m = macro(spark, [("Czech Republic", 2006 + i, 100.0) for i in range(13)])
    tables = {
        "wage_change_by_industry": results.wage_change(f), "purchasing_power_change": results.power_change(f),
        "food_inflation_ranking": results.food_inflation(f), "price_wage_growth_gap": results.price_wage_growth_gap(f),
        "gdp_comovement_summary": results.gdp_comovement(f, m),
    }
    got = comparisons.key_results(tables).collect()
    by_question = Counter(r.question for r in got)
    assert by_question == {2: 2, 3: 3, 4: 12, 5: 2}  # no industry lost wages; three foods tie
    assert {(r.subject, r.value) for r in got if r.question == 5} == {("WAGE", None), ("PRICE", None)}


ODD_TEXTS = ['semi;colon, comma', 'say "hi"', "two\nlines", "cr\r\nlf", " blanks ", "", None, "Žluťoučký kůň", '"', '""', "\\", 'a\\"b', "null", "#x", "\t"]


def test_text_reports_read_back_unchanged_in_order(spark, scratch_dir):
    from basketlens.sources.store import TableStore

    store = TableStore(spark, scratch_dir)
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(ODD_TEXTS)], "i int, t string, u string")
    for rows in (df.limit(1), df):  # a rerun replaces the file
        store.write_text("report", rows.repartition(8), [F.desc("i")])
    back = store.read_text("report").collect()
    assert [(r.i, r.t, r.u) for r in back] == [(i, t, t) for i, t in reversed(list(enumerate(ODD_TEXTS)))]
    store.write_text("none", df.where("false"), [F.desc("i")])
    assert store.read_text("none").count() == 0
    files = spark.read.text(store.latest("none").parts("csv")[None]).collect()
    assert [r.value for r in files] == ["i,t,u"]


def test_export_lists_lines_as_written(spark, sf001):
    listed = jobs.export_result_reports(spark, sf001).collect()
    store = jobs.store_for(spark, sf001)
    for name, column in (("wage_change_by_industry", "industry_name"), ("food_inflation_ranking", "food_code"), ("price_wage_growth_gap", "year")):
        written = [str(r[column]) for r in store.read_text(f"report_{name}").collect()]
        assert written == [r.subject for r in sorted((r for r in listed if r.report == name), key=lambda r: r.line)]
    changes = [r.change_pct for r in store.read_text("report_wage_change_by_industry").collect()]
    assert changes == sorted(changes, reverse=True) and not any(math.isnan(c) for c in changes)
    assert len({(r.report, r.line) for r in listed}) == len(listed)
