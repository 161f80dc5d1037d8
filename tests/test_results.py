"""Result semantics on hand-made fact and macro rows."""

from decimal import Decimal

from pyspark.sql import types as T

from basketlens.plans import reports, results

PRIMARY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("industry_name", T.StringType()),
        T.StructField("avg_wage", T.DecimalType(18, 2)),
        T.StructField("wage_unit", T.StringType()),
        T.StructField("food_code", T.LongType()),
        T.StructField("food_name", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("price_unit", T.StringType()),
        T.StructField("purchasing_power", T.DecimalType(18, 2)),
    ]
)
SECONDARY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("capital_city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("gdp", T.DoubleType()),
        T.StructField("gini", T.DoubleType()),
        T.StructField("taxes", T.DoubleType()),
        T.StructField("gdp_per_capita", T.DecimalType(18, 2)),
        T.StructField("size_class", T.StringType()),
    ]
)


def D(x):
    return Decimal(str(x))


def fact(spark, rows):
    """rows: (year, industry, wage, food_code, price)."""
    data = [
        (y, ind, D(w), "Kč", code, f"food {code}", D(p), "kg", (D(w) / D(p)).quantize(Decimal("0.01")))
        for y, ind, w, code, p in rows
    ]
    return spark.createDataFrame(data, PRIMARY_SCHEMA)


def macro(spark, rows):
    """rows: (country, year, gdp)."""
    data = [(c, None, "Western Europe", 2e6, y, g, None, None, D(round(g / 2e6, 2)), "MALÁ") for c, y, g in rows]
    return spark.createDataFrame(data, SECONDARY_SCHEMA)


def test_inflation_compares_with_previous_available_year(spark):
    # Food 1 has years 2006, 2007, 2009: the 2009 change is against 2007.
    rows = [(2006, "A", 1000, 1, 10), (2007, "A", 1000, 1, 11), (2009, "A", 1000, 1, 12.1)]
    changes = {r.year: r.change_pct for r in reports.food_price_yoy(fact(spark, rows)).collect()}
    assert changes == {2006: None, 2007: Decimal("10.00"), 2009: Decimal("10.00")}


def test_inflation_needs_minimum_changes(spark):
    rows = [(2006 + i, "A", 1000, 1, 10 + i) for i in range(5)]  # food 1: 4 changes
    rows += [(2006 + i, "A", 1000, 2, 10 + i) for i in range(6)]  # food 2: 5 changes
    ranked = results.food_inflation(fact(spark, rows)).collect()
    assert [(r.food_code, r.n_changes) for r in ranked] == [(2, 5)]
    # Changes 10, 9.09, 8.33, 7.69, 7.14: mean of rounded changes 8.45 is above 8, below 12.
    r = ranked[0]
    assert (r.mean_change, r.min_change, r.max_change, r.band) == (
        Decimal("8.45"), Decimal("7.14"), Decimal("10.00"), "rychlé zdražování"
    )


def test_wage_change_needs_both_years(spark):
    rows = [(2006, "A", 1000, 1, 10), (2018, "A", 1800, 1, 10), (2006, "B", 1000, 1, 10)]
    got = results.wage_change(fact(spark, rows)).collect()
    assert [(r.industry_name, r.wage_first, r.wage_last, r.change_pct, r.trend) for r in got] == [
        ("A", Decimal("1000"), Decimal("1800"), Decimal("80.00"), "výrazný růst")
    ]


def test_three_years_through_gap_growth_and_comovement(spark):
    rows = [(2006, "A", 1000, 1, 10), (2007, "A", 1100, 1, 11), (2008, "A", 1210, 1, 12.1)]
    f = fact(spark, rows)
    m = macro(spark, [("Czech Republic", 2006, 100.0), ("Czech Republic", 2007, 110.0), ("Czech Republic", 2008, 121.0)])
    gap = results.price_wage_growth_gap(f).collect()
    assert [(r.year, r.price_growth, r.wage_growth, r.gap) for r in gap] == [
        (2007, Decimal("10.00"), Decimal("10.00"), Decimal("0.00")),
        (2008, Decimal("10.00"), Decimal("10.00"), Decimal("0.00")),
    ]
    growth = sorted(results.gdp_wage_price_growth(f, m).collect(), key=lambda r: r.year)
    assert [(r.year, r.gdp_growth, r.wage_growth) for r in growth] == [
        (2006, None, None), (2007, Decimal("10.00"), Decimal("10.00")), (2008, Decimal("10.00"), Decimal("10.00"))
    ]
    summary = results.gdp_comovement(f, m).first()
    assert (summary.n_years, summary.n_gdp_fast, summary.n_wage_and_gdp, summary.mean_gdp_growth) == (
        2, 2, 2, Decimal("10.00")
    )


def test_gdp_growth_before_join_but_comovement_after(spark):
    # The macro table starts a year earlier than the fact table.
    rows = [(2007, "A", 1000, 1, 10), (2008, "A", 1100, 1, 11)]
    m = macro(spark, [("Czech Republic", 2006, 100.0), ("Czech Republic", 2007, 110.0), ("Czech Republic", 2008, 121.0)])
    growth = sorted(results.gdp_wage_price_growth(fact(spark, rows), m).collect(), key=lambda r: r.year)
    assert [(r.year, r.gdp_growth, r.wage_growth) for r in growth] == [
        (2007, Decimal("10.00"), None), (2008, Decimal("10.00"), Decimal("10.00"))
    ]
    assert results.gdp_comovement(fact(spark, rows), m).first().n_years == 1


def test_empty_inputs_give_one_row(spark):
    empty = spark.createDataFrame([], PRIMARY_SCHEMA)
    profile = reports.primary_profile(empty).collect()
    assert [tuple(r) for r in profile] == [("HLAVNÍ TABULKA", 0, 0, 0, 0, 0, 0, 0)]
    summary = results.gdp_comovement(empty, spark.createDataFrame([], SECONDARY_SCHEMA)).collect()
    assert len(summary) == 1
    s = summary[0]
    assert (s.n_years, s.n_gdp_fast, s.mean_gdp_growth, s.wage_growth_when_gdp_fast) == (0, 0, None, None)


def test_strong_growth_threshold_is_strict(spark):
    rows = [(2006, "A", 1000, 1, 10), (2007, "A", 1050, 1, 10.5), (2008, "A", 1103, 1, 11.1)]
    m = macro(spark, [("Czech Republic", 2006, 100.0), ("Czech Republic", 2007, 105.0), ("Czech Republic", 2008, 111.0)])
    s = results.gdp_comovement(fact(spark, rows), m).first()
    # 2007: all growths exactly 5 (not counted); 2008: gdp 5.71, wage 5.05, price 5.71.
    assert (s.n_years, s.n_gdp_fast, s.n_wage_and_gdp, s.n_price_and_gdp) == (2, 1, 1, 1)
    assert s.wage_growth_when_gdp_fast == Decimal("5.05")


def test_top_industries_rank_unrounded_means_with_name_tie_break(spark):
    # Means 1000.004 and 1000.001 round to the same value; the unrounded order decides.
    rows = [(2018, "B", 1000.00, 1, 10), (2018, "B", 1000.01, 2, 10), (2018, "B", 1000.00, 3, 10)]
    rows += [(2018, "A", 1000.00, 1, 10), (2018, "A", 1000.00, 2, 10), (2018, "A", 1000.00, 3, 10)]
    rows += [(2018, n, 900, 1, 10) for n in ("C", "E", "D", "G", "F")]
    top = reports.top_industries(fact(spark, rows)).collect()
    assert [(r.rank, r.industry_name, r.mean_wage) for r in top] == [
        (1, "B", Decimal("1000.00")), (2, "A", Decimal("1000.00")), (3, "C", Decimal("900.00")),
        (4, "D", Decimal("900.00")), (5, "E", Decimal("900.00")),
    ]


def test_gini_completeness_bands(spark):
    rows = []
    for country, present in (("all", 4), ("more", 3), ("half", 2), ("none", 0)):
        for i in range(4):
            rows.append((country, None, "Western Europe", 2e6, 2006 + i, 1.0, 1.0 if i < present else None, None,
                         D("0.00"), "MALÁ"))
    got = {r.country: r.completeness for r in reports.gini_coverage_by_country(
        spark.createDataFrame(rows, SECONDARY_SCHEMA)).collect()}
    assert got == {"all": "KOMPLETNÍ_GINI", "more": "ČÁSTEČNÉ_GINI", "half": "MÁLO_GINI_DAT", "none": "MÁLO_GINI_DAT"}


def test_two_gdp_rows_of_one_year_share_wage_growth(spark):
    rows = [(2006, "A", 1000, 1, 10), (2007, "A", 1100, 1, 11)]
    m = macro(spark, [("X", 2006, 100.0), ("X", 2007, 110.0), ("X", 2007, 120.0)])
    got = sorted(results.gdp_wage_price_growth(fact(spark, rows), m, "X").collect(), key=lambda r: (r.year, r.gdp))
    assert [(r.year, r.gdp, r.gdp_growth, r.wage_growth) for r in got] == [
        (2006, Decimal("100"), None, None),
        (2007, Decimal("110"), Decimal("10.00"), Decimal("10.00")),
        (2007, Decimal("120"), Decimal("9.09"), Decimal("10.00")),
    ]


def test_comovement_by_country_matches_the_one_country_summary(spark):
    rows = [(2006, "A", 1000, 1, 10), (2007, "A", 1100, 1, 11), (2008, "A", 1210, 1, 12.1), (2009, "A", 1250, 1, 12)]
    f = fact(spark, rows)
    # Two countries; the second has two rows for 2008 and no 2009 row.
    m = macro(
        spark,
        [
            ("Czech Republic", 2006, 100.0),
            ("Czech Republic", 2007, 110.0),
            ("Czech Republic", 2008, 121.0),
            ("Czech Republic", 2009, 120.0),
            ("Austria", 2006, 200.0),
            ("Austria", 2008, 260.0),
            ("Austria", 2008, 250.0),
        ],
    )
    by_country = {r.country: r for r in results.gdp_comovement_by_country(f, m).collect()}
    assert set(by_country) == {"Czech Republic", "Austria"}
    home = results.gdp_comovement(f, m).first()
    assert tuple(by_country["Czech Republic"])[1:] == tuple(home)[1:]
    austria = by_country["Austria"]
    # Austria joined rows in (year, gdp) order: 2006/200, 2008/250, 2008/260.
    # Growths: 2008/250 vs 2006: gdp 25, wage 21, price 21; 2008/260 vs 2008/250: gdp 4, wage 0, price 0.
    assert (austria.n_years, austria.n_gdp_fast, austria.n_wage_and_gdp) == (2, 1, 1)
    assert austria.mean_gdp_growth == Decimal("14.50")
    assert austria.wage_growth_when_gdp_fast == Decimal("21.00")
