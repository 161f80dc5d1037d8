"""Wages against prices over time: chained indexes, forecasts, what moves the mean wage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.window import with_previous
from basketlens.plans.primary import wage_yearly_means
from basketlens.settings import FIRST_YEAR, LAST_YEAR, PrimaryParams

# Codes of the head-count series: value type 316 in thousands of persons.
HEAD_COUNT = PrimaryParams(value_type=316, unit=80403)
# Years with a price that a food needs for a forecast.
MIN_FORECAST_YEARS = 6


def _food_prices(primary: DataFrame) -> DataFrame:
    """(year, item, amount): each food's price. All rows of a food and year carry the same one."""
    return primary.groupBy("year", F.col("food_code").alias("item")).agg(F.max("price").cast("double").alias("amount"))


def _industry_wages(primary: DataFrame) -> DataFrame:
    """(year, item, amount): each industry's mean wage."""
    return primary.groupBy("year", F.col("industry_name").alias("item")).agg(F.avg("avg_wage").cast("double").alias("amount"))


def _chain_links(amounts: DataFrame, years: DataFrame) -> DataFrame:
    """Per year: items that the previous year has too, and the mean logarithm of their growth."""
    before = amounts.select(F.col("year").alias("prev_year"), "item", F.col("amount").alias("amount_before"))
    pairs = amounts.join(F.broadcast(years), "year").join(before, ["prev_year", "item"])
    return pairs.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg(F.log(F.col("amount") / F.col("amount_before"))).alias("log_growth")
    )


def affordability_index(primary: DataFrame) -> DataFrame:
    """Chained price and wage indexes over the items that neighbouring years share.

    Both start at 100. Every year multiplies the index by the geometric mean of
    growth over the foods (industries) present in both this and the previous year,
    so an item that comes or goes moves nothing. Once two neighbouring years
    share none, the index can't go on and is NULL from there.
    """
    # One row per year of the period: small enough to broadcast and for windows over all of it.
    years = with_previous(primary.select("year").distinct(), [], "year", ["year"])
    table = years
    for amounts, name, count in (
        (_food_prices(primary), "price_index", "n_foods"), (_industry_wages(primary), "wage_index", "n_industries")
    ):
        links = _chain_links(amounts, years).withColumnsRenamed({"n_items": count, "log_growth": f"_log_{name}"})
        table = table.join(links, "year", "left")
        so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        broken = F.max((F.col("prev_year").isNotNull() & F.col(count).isNull()).cast("int")).over(so_far) == 1
        growth = F.coalesce(F.sum(f"_log_{name}").over(so_far), F.lit(0.0))
        table = table.withColumn(name, F.when(~broken, F.exp(growth) * 100))
    return table.select(
        F.col("year").cast("int").alias("year"),
        F.coalesce("n_foods", F.lit(0)).cast("long").alias("n_foods"),
        F.coalesce("n_industries", F.lit(0)).cast("long").alias("n_industries"),
        "price_index",
        "wage_index",
        (F.col("wage_index") * 100 / F.col("price_index")).alias("affordability"),
    )


def affordability_forecast(
    primary: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR, ahead: int = 2, min_years: int = MIN_FORECAST_YEARS
) -> DataFrame:
    """Wages, prices and purchasing power ``ahead`` years past ``last_year``, next to what was observed.

    A straight line through the logarithms goes on at the mean yearly rate of
    growth. ``primary`` reaches past ``last_year`` as far as there are data; the line
    is fitted to the years up to it. Foods with fewer than ``min_years`` prices in
    that span have no forecast.
    """
    fitted = F.col("year").between(first_year, last_year)
    # Years are counted from the end of the span, which keeps the sums of the fit small.
    x = (F.col("year") - last_year).cast("double")
    y = F.when(fitted, F.log("amount"))

    def forecasts(amounts: DataFrame, keys: list[str], name: str) -> DataFrame:
        observed = F.map_from_entries(F.collect_list(F.when(F.col("year") > last_year, F.struct("year", "amount"))))
        lines = amounts.where(F.col("year").between(first_year, last_year + ahead)).groupBy(*keys).agg(
            F.count(y).alias("n_years"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("start"),
            observed.alias("observed"),
        )
        steps = F.explode(F.sequence(F.lit(1), F.lit(ahead)))
        return lines.select("*", steps.alias("step")).select(
            *keys,
            "n_years",
            (F.col("step") + last_year).cast("int").alias("year"),
            F.exp(F.col("start") + F.col("slope") * F.col("step")).alias(f"{name}_forecast"),
            F.try_element_at("observed", (F.col("step") + last_year).cast("int")).alias(f"{name}_actual"),
        )

    wages = _industry_wages(primary).groupBy("year").agg(F.avg("amount").alias("amount"))
    foods = primary.groupBy("year", "food_code", "food_name").agg(F.max("price").cast("double").alias("amount"))
    prices = forecasts(foods, ["food_code", "food_name"], "price").where(F.col("n_years") >= min_years)
    # The wage side has one row per forecast year.
    return prices.join(F.broadcast(forecasts(wages, [], "wage").drop("n_years")), "year").select(
        "food_code",
        "year",
        "food_name",
        "wage_forecast",
        "price_forecast",
        (F.col("wage_forecast") / F.col("price_forecast")).alias("power_forecast"),
        "wage_actual",
        "price_actual",
        (F.col("wage_actual") / F.col("price_actual")).alias("power_actual"),
    )


def wage_growth_decomposition(
    payroll: DataFrame, branches: DataFrame, units: DataFrame, wages: PrimaryParams = PrimaryParams(), staff: PrimaryParams = HEAD_COUNT
) -> DataFrame:
    """Each year's change in the mean wage, split into pay within industries and staff moving between them.

    Compares neighbouring calendar years over the industries that have a wage and a
    head count in both. Pay changes are weighted with the mean of both years'
    shares of staff and share changes with the mean of both wages, so the two
    effects add up to the whole change.
    """
    pay = wage_yearly_means(payroll, branches, units, wages).select("year", "branch_code", F.col("avg_wage").cast("double").alias("w"))
    heads = wage_yearly_means(payroll, branches, units, staff).select("year", "branch_code", F.col("mean").cast("double").alias("s"))
    industries = pay.join(heads, ["year", "branch_code"])
    before = industries.select((F.col("year") + 1).alias("year"), "branch_code", F.col("w").alias("w0"), F.col("s").alias("s0"))

    def weighted(amount, weight: str):
        """Mean of ``amount`` over the industries, weighted with their staff."""
        return F.sum(amount * F.col(weight)) / F.sum(weight)

    w, w0 = F.col("w"), F.col("w0")
    return industries.join(before, ["year", "branch_code"]).groupBy("year").agg(
        F.count(F.lit(1)).alias("n_industries"),
        weighted(w0, "s0").alias("previous_wage"),
        weighted(w, "s").alias("mean_wage"),
        ((weighted(w - w0, "s") + weighted(w - w0, "s0")) / 2).alias("pay_effect"),
        ((weighted(w + w0, "s") - weighted(w + w0, "s0")) / 2).alias("staff_effect"),
    )


# -- reference SQL (DuckDB over the raw tables) -------------------------------

WAGE_GROWTH_DECOMPOSITION_SQL = """
WITH g AS (
    SELECT payroll_year AS year, rtrim(industry_branch_code) AS branch, value_type_code AS kind,
           sum(value)::DECIMAL(38,12) / count(*) AS mean
    FROM payroll
    WHERE (value_type_code, unit_code) IN ((5958, 200), (316, 80403)) AND calculation_code = 200 AND value > 0
      AND payroll_year BETWEEN 2006 AND 2018 AND rtrim(industry_branch_code) IN (SELECT code FROM payroll_branch)
    GROUP BY ALL HAVING count(*) >= 2
), i AS (
    SELECT year, branch, max(round(mean::DECIMAL(38,10), 2)) FILTER (kind = 5958)::DOUBLE AS wage,
           max(mean) FILTER (kind = 316)::DOUBLE AS staff
    FROM g GROUP BY ALL HAVING count(*) = 2
), s AS (
    SELECT a.year, a.wage, b.wage AS wage0, a.staff / sum(a.staff) OVER y AS share, b.staff / sum(b.staff) OVER y AS share0
    FROM i a JOIN i b ON a.branch = b.branch AND a.year = b.year + 1 WINDOW y AS (PARTITION BY a.year)
)
SELECT year, count(*) AS n_industries, sum(share0 * wage0) AS previous_wage, sum(share * wage) AS mean_wage,
       sum((share + share0) / 2 * (wage - wage0)) AS pay_effect, sum((wage + wage0) / 2 * (share - share0)) AS staff_effect
FROM s GROUP BY year
"""
