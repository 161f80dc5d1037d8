"""Comparisons: countries, regions, GDP against later years, deliveries, and the key answers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numeric import round_half_up
from basketlens.functions.time import utc_year
from basketlens.operators.aggregate import supported_means
from basketlens.operators.order import shared_ranks
from basketlens.operators.profile import key_coverage
from basketlens.plans.primary import (
    REGIONAL_PRICE_MEANS_SQL,
    food_price_yearly_means,
    regional_price_means,
    wage_series,
    wage_yearly_means,
)
from basketlens.plans.secondary import SECONDARY_SQL
from basketlens.plans.sql_text import over_stages
from basketlens.settings import FIRST_YEAR, LAST_YEAR, PrimaryParams

# Price growth minus wage growth, in percentage points, from which a year is a key result.
STRIKING_GAP = 10
FALLING_WAGES = "pokles"


def european_comparison(secondary: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Each country's place among the others of the year in per-capita GDP, gini and taxes, 1 being the largest.

    Country-years with conflicting figures (more than one row) count for no rank. A
    country without a figure has no rank in it; equal figures share one.
    """
    figures = ("gdp_per_capita", "gini", "taxes")
    single = secondary.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(name).alias(name) for name in figures]
    ).where(F.col("n") == 1)
    # One row per country, year and figure, so that all three are ranked in one pass.
    stacked = single.select(
        "country", "year", F.explode(F.create_map(*[x for f in figures for x in (F.lit(f), F.col(f).cast("double"))])).alias("figure", "value")
    )
    ranks = shared_ranks(stacked, ["year", "figure"], "value", (last_year - first_year + 1) * len(figures))
    of_figure = {name: F.col("figure") == name for name in figures}
    placed = stacked.join(ranks, ["year", "figure", "value"]).groupBy("country", "year").agg(
        F.max(F.when(of_figure["gdp_per_capita"], F.col("total"))).alias("n_countries"),
        *[F.max(F.when(of_figure[name], F.col("rank"))).alias(f"{name}_rank") for name in figures],
    )
    return single.join(placed, ["country", "year"]).select(
        "country", F.col("year").cast("int").alias("year"), "n_countries",
        "gdp_per_capita", F.col("gdp_per_capita_rank").alias("gdp_rank"), "gini", "gini_rank", "taxes", "taxes_rank",
    )


def gdp_time_shift(growth: DataFrame, shifts: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Correlation of GDP growth with wage and price growth of the same year and of later ones.

    ``growth`` has one row per year with gdp_growth, wage_growth and price_growth.
    One row per indicator and shift, also without any pair of years. The correlation is
    NULL with fewer than two pairs and where one side never changes.
    """
    indicators = {"WAGE": "wage_growth", "PRICE": "price_growth"}
    later = growth.select(
        "year", F.explode(F.create_map(*[x for name, c in indicators.items() for x in (F.lit(name), F.col(c))])).alias("indicator", "y")
    )
    shift = F.explode(F.array(*[F.lit(s) for s in shifts])).alias("shift")
    earlier = growth.select("year", F.col("gdp_growth").alias("x"), shift).withColumn("year", F.col("year") + F.col("shift"))
    # Each input holds one row per year of the period.
    pairs = later.join(earlier, "year").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    x, y = F.col("x").cast("double"), F.col("y").cast("double")
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # Of the parts, since ``corr`` itself divides by zero where a side never changes.
    correlation = F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y))
    found = pairs.groupBy("indicator", "shift").agg(
        F.count(F.lit(1)).alias("n_years"), F.when(varies, F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0))).alias("correlation")
    )
    every = growth.sparkSession.createDataFrame([(i, s) for i in indicators for s in shifts], "indicator string, shift int")
    return every.join(found, ["indicator", "shift"], "left").select(
        "indicator", "shift", F.coalesce("n_years", F.lit(0)).cast("long").alias("n_years"), "correlation"
    )


def regional_purchasing_power(
    payroll_regional: DataFrame, price: DataFrame, categories: DataFrame, params: PrimaryParams = PrimaryParams()
) -> DataFrame:
    """What a region's yearly mean wage buys at the region's own yearly mean prices.

    National figures (no region) stay out, and so do means that round to 0.
    """
    rows = wage_series(payroll_regional, params).where(F.col("region_code").isNotNull())
    wages = supported_means(rows, [F.col("payroll_year").alias("year"), "region_code"], "value", params.min_wage_rows)
    prices = regional_price_means(price.where(F.col("region_code").isNotNull()), categories, params)
    both = prices.join(wages.select("year", "region_code", F.col("mean_rounded").alias("avg_wage")), ["year", "region_code"])
    return both.where((F.col("avg_wage") > 0) & (F.col("price") > 0)).select(
        "year", "region_code", "avg_wage", "food_code", "food_name", "price", "price_unit",
        round_half_up(F.col("avg_wage") / F.col("price"), 2).alias("purchasing_power"),
    )


def regional_source_coverage(payroll_regional: DataFrame, price: DataFrame) -> DataFrame:
    """Wage and price rows per region and year, to see where one of the two sources has nothing."""
    wages = payroll_regional.select("region_code", F.col("payroll_year").alias("year"))
    prices = price.select("region_code", utc_year("date_from").alias("year"))
    return key_coverage(wages, prices, ["region_code", "year"], "n_wage_rows", "n_price_rows")


def published_figures(
    payroll: DataFrame, branches: DataFrame, units: DataFrame, price: DataFrame, categories: DataFrame
) -> DataFrame:
    """The yearly wages and food prices as readers see them: (series, subject, year, name, value)."""
    wages = wage_yearly_means(payroll, branches, units)
    prices = food_price_yearly_means(price, categories)
    return wages.select(
        F.lit("WAGE").alias("series"), F.col("branch_code").alias("subject"), F.col("year").cast("int").alias("year"),
        F.col("industry_name").alias("name"), F.col("avg_wage").alias("value"),
    ).unionByName(prices.select(
        F.lit("PRICE").alias("series"), F.col("food_code").cast("string").alias("subject"), F.col("year").cast("int").alias("year"),
        F.col("food_name").alias("name"), F.col("price").alias("value"),
    ))


def figure_revisions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Published figures that appeared, vanished or changed between two deliveries."""
    keys = ["series", "subject", "year"]
    old, new = (
        df.select(*keys, F.col("name").alias(f"{side}_name"), F.col("value").alias(f"{side}_value"))
        for df, side in ((earlier, "old"), (later, "new"))
    )
    change = (
        F.when(F.col("old_value").isNull(), F.lit("ADDED"))
        .when(F.col("new_value").isNull(), F.lit("REMOVED"))
        .when(F.col("old_value") != F.col("new_value"), F.lit("CHANGED"))
    )
    return old.join(new, keys, "full").select(
        *keys, F.coalesce("new_name", "old_name").alias("name"), "old_value", "new_value", change.alias("change")
    ).where(F.col("change").isNotNull())


def key_results(tables: Mapping[str, DataFrame], first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """The answers to the five research questions, taken from the result tables as shown.

    1 industries with falling wages, 2 what a mean wage buys in the first and last
    year, 3 the food that gets dearer most slowly (all of them if tied), 4 years in which
    prices outran wages by far, 5 wage and price growth in years of strong GDP growth.
    """

    def answers(question: int, df: DataFrame, subject, year, name, value: str) -> DataFrame:
        return df.select(
            F.lit(question).alias("question"), subject.cast("string").alias("subject"), year.cast("int").alias("year"),
            name.alias("name"), F.col(value).cast("decimal(18,2)").alias("value"),
        )

    last, food, food_name = F.lit(last_year), F.col("food_code"), F.col("food_name")
    power, inflation = tables["purchasing_power_change"], tables["food_inflation_ranking"]
    slowest = inflation.agg(F.min("mean_change").alias("mean_change"))
    wages = tables["wage_change_by_industry"].where(F.col("trend") == FALLING_WAGES)
    gaps = tables["price_wage_growth_gap"].where(F.col("gap") > STRIKING_GAP)
    industry, gap = F.col("industry_name"), F.lit("GAP")
    parts = [
        answers(1, wages, industry, last, industry, "change_pct"),
        answers(2, power, food, F.lit(first_year), food_name, "power_first"),
        answers(2, power, food, last, food_name, "power_last"),
        answers(3, inflation.join(F.broadcast(slowest), "mean_change"), food, last, food_name, "mean_change"),
        answers(4, gaps, gap, F.col("year"), gap, "gap"),
    ]
    for name in ("WAGE", "PRICE"):
        label = F.lit(name)
        parts.append(answers(5, tables["gdp_comovement_summary"], label, last, label, f"{name.lower()}_growth_when_gdp_fast"))
    return reduce(DataFrame.unionByName, parts)


# -- reference SQL (DuckDB over the raw tables) -------------------------------

EUROPEAN_COMPARISON_SQL = over_stages("""
SELECT s.country, s.year, count(*) OVER y AS n_countries,
       gdp_per_capita, (rank() OVER (y ORDER BY gdp_per_capita DESC))::INTEGER AS gdp_rank,
       gini, CASE WHEN gini IS NOT NULL THEN rank() OVER (y ORDER BY gini DESC NULLS LAST) END::INTEGER AS gini_rank,
       taxes, CASE WHEN taxes IS NOT NULL THEN rank() OVER (y ORDER BY taxes DESC NULLS LAST) END::INTEGER AS taxes_rank
FROM secondary_rows s
JOIN (SELECT country, year FROM secondary_rows GROUP BY ALL HAVING count(*) = 1) USING (country, year)
WINDOW y AS (PARTITION BY s.year)
""", secondary_sql=SECONDARY_SQL)

REGIONAL_PURCHASING_POWER_SQL = f"""
WITH w AS (
    SELECT payroll_year AS year, region_code,
           round((sum(value::DECIMAL(22,12)) / count(*))::DECIMAL(38,10), 2)::DECIMAL(18,2) AS avg_wage
    FROM payroll_regional
    WHERE value_type_code = 5958 AND unit_code = 200 AND calculation_code = 200 AND value > 0
      AND payroll_year BETWEEN 2006 AND 2018
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT w.year, w.region_code, w.avg_wage, p.food_code, p.food_name, p.price, p.price_unit,
       round((w.avg_wage::DOUBLE / p.price::DOUBLE)::DECIMAL(38,10), 2)::DECIMAL(18,2) AS purchasing_power
FROM w JOIN ({REGIONAL_PRICE_MEANS_SQL}) AS p USING (year, region_code)
WHERE w.avg_wage > 0 AND p.price > 0
"""

REGIONAL_SOURCE_COVERAGE_SQL = """
SELECT region_code, year::INTEGER AS year, count(*) FILTER (wage) AS n_wage_rows, count(*) FILTER (NOT wage) AS n_price_rows
FROM (SELECT region_code, payroll_year AS year, true AS wage FROM payroll_regional
      UNION ALL SELECT region_code, year(date_from AT TIME ZONE 'UTC'), false FROM price)
GROUP BY ALL
"""
