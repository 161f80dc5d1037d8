"""Answers on top of the stage tables: changes, growth, rankings, co-movement.

Every function takes the fact table (``primary``) and, where GDP is used,
the macro table (``secondary``) as DataFrames. Means are exact decimal means
(see ``basketlens.functions.numeric``); percent changes are computed from
unrounded means and rounded last, except the inflation ranking, which by
definition averages changes already rounded to 2 places.

Scale: every global ``lag`` runs over per-year aggregates (one row per year),
never over fact rows; per-food and per-industry windows run over one row
per (item, year).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.bands import (
    INFLATION_BAND,
    INFLATION_BAND_DEFAULT,
    LIVING_STANDARD_BAND,
    LIVING_STANDARD_DEFAULT,
    POWER_TREND,
    POWER_TREND_DEFAULT,
    WAGE_TREND,
    WAGE_TREND_DEFAULT,
    band,
)
from basketlens.functions.numeric import exact_mean, growth_of_means, mean_of, mean_parts, pct_change_double, round_half_up
from basketlens.operators.aggregate import period_pivot
from basketlens.operators.window import with_previous
from basketlens.plans import sql_text as q
from basketlens.plans.primary import PRIMARY_SQL
from basketlens.plans.secondary import SECONDARY_SQL
from basketlens.settings import (
    BREAD_CODE,
    FIRST_YEAR,
    HOME_COUNTRY,
    LAST_YEAR,
    MILK_CODE,
    MIN_INFLATION_CHANGES,
    STRONG_GDP_GROWTH,
)

COMOVEMENT_LABEL = "SOUHRN VZTAHŮ HDP vs EKONOMIKA"


def industry_year_wages(primary: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Per (year, industry_name): exact mean ``wage`` of avg_wage over the rows."""
    rows = primary.where(
        F.col("avg_wage").isNotNull() & (F.col("avg_wage") > 0) & F.col("industry_name").isNotNull()
    )
    if years is not None:
        rows = rows.where(F.col("year").isin(*years))
    return rows.groupBy("year", "industry_name").agg(
        exact_mean("avg_wage").alias("wage"), mean_parts("avg_wage").alias("wage_parts")
    )


def wage_change(primary: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Per industry: wage in the first and last year, change, percent change, trend."""
    means = industry_year_wages(primary, [first_year, last_year])
    pivot = period_pivot(means, ["industry_name"], "year", first_year, last_year, "wage_parts", F.max, "w0", "w1")
    pct = growth_of_means("w1", "w0")
    w0, w1 = mean_of("w0"), mean_of("w1")
    return pivot.select(
        "industry_name",
        round_half_up(w0, 0).alias("wage_first"),
        round_half_up(w1, 0).alias("wage_last"),
        round_half_up(w1 - w0, 0).alias("change_abs"),
        round_half_up(pct, 2).alias("change_pct"),
        band(pct, WAGE_TREND, WAGE_TREND_DEFAULT).alias("trend"),
    )


def food_year_power(
    primary: DataFrame, foods: Sequence[int] | None, years: Sequence[int], require_price: bool = False
) -> DataFrame:
    """Per (food_code, food_name, year): exact mean price and purchasing power."""
    cond = F.col("purchasing_power").isNotNull() & (F.col("purchasing_power") > 0) & F.col("year").isin(*years)
    if require_price:
        cond = cond & F.col("price").isNotNull() & (F.col("price") > 0)
    if foods is not None:
        cond = cond & F.col("food_code").isin(*foods)
    return primary.where(cond).groupBy("food_code", "food_name", "year").agg(
        exact_mean("price").alias("mean_price"),
        exact_mean("purchasing_power").alias("mean_power"),
        mean_parts("purchasing_power").alias("power_parts"),
    )


def purchasing_power_endpoints(
    primary: DataFrame,
    foods: Sequence[int] = (MILK_CODE, BREAD_CODE),
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Mean price and mean purchasing power per chosen food in the first and last year."""
    means = food_year_power(primary, foods, [first_year, last_year], require_price=True)
    return means.select(
        "food_code",
        "food_name",
        F.col("year").cast("int").alias("year"),
        round_half_up("mean_price", 2).alias("mean_price"),
        round_half_up("mean_power", 2).alias("mean_power"),
    )


def power_change(
    primary: DataFrame,
    foods: Sequence[int] | None = (MILK_CODE, BREAD_CODE),
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Per food: purchasing power in the first and last year, change and trend.

    ``foods=None`` ranks every food of the fact table.
    """
    means = food_year_power(primary, foods, [first_year, last_year])
    pivot = period_pivot(
        means, ["food_code", "food_name"], "year", first_year, last_year, "power_parts", F.max, "k0", "k1"
    )
    pct = growth_of_means("k1", "k0")
    k0, k1 = mean_of("k0"), mean_of("k1")
    return pivot.select(
        "food_code",
        "food_name",
        round_half_up(k0, 2).alias("power_first"),
        round_half_up(k1, 2).alias("power_last"),
        round_half_up(k1 - k0, 2).alias("change"),
        round_half_up(pct, 2).alias("change_pct"),
        band(pct, POWER_TREND, POWER_TREND_DEFAULT).alias("trend"),
    )


def food_year_prices(primary: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per (food_code, food_name, year) of the span: exact mean price."""
    return (
        primary.where(
            F.col("price").isNotNull() & (F.col("price") > 0) & F.col("year").between(first_year, last_year)
        )
        .groupBy("food_code", "food_name", "year")
        .agg(exact_mean("price").alias("mean_price"), mean_parts("price").alias("price_parts"))
    )


def food_price_changes(primary: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Per food and year: mean price, previous available year and percent change."""
    prices = food_year_prices(primary, first_year, last_year)
    prev = with_previous(prices, ["food_code"], "year", ["year", "mean_price", "price_parts"])
    return prev.withColumn("change", growth_of_means("price_parts", "prev_price_parts"))


def food_inflation(
    primary: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    min_changes: int = MIN_INFLATION_CHANGES,
) -> DataFrame:
    """Foods ranked by mean yearly price change, with spread and inflation band."""
    changes = (
        food_price_changes(primary, first_year, last_year)
        .where(F.col("prev_mean_price").isNotNull())
        .withColumn("change", round_half_up("change", 2))
        .where(F.col("change").isNotNull())
    )
    stats = changes.groupBy("food_code", "food_name").agg(
        F.count("change").alias("n_changes"),
        exact_mean("change").alias("mean"),
        F.min("change").alias("min_change"),
        F.max("change").alias("max_change"),
        F.stddev_samp(F.col("change").cast("double")).alias("sd"),
    )
    return stats.where(F.col("n_changes") >= min_changes).select(
        "food_code",
        "food_name",
        F.col("n_changes").cast("long").alias("n_changes"),
        round_half_up("mean", 2).alias("mean_change"),
        round_half_up("min_change", 2).alias("min_change"),
        round_half_up("max_change", 2).alias("max_change"),
        round_half_up("sd", 2).alias("volatility"),
        band(F.col("mean"), INFLATION_BAND, INFLATION_BAND_DEFAULT).alias("band"),
    )


def yearly_means(
    primary: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR, positive_only: bool = True
) -> DataFrame:
    """Per year: exact means of price and avg_wage over the fact rows."""
    cond = F.col("year").between(first_year, last_year)
    if positive_only:
        cond = cond & F.col("price").isNotNull() & (F.col("price") > 0)
        cond = cond & F.col("avg_wage").isNotNull() & (F.col("avg_wage") > 0)
    return primary.where(cond).groupBy("year").agg(
        exact_mean("price").alias("mean_price"),
        exact_mean("avg_wage").alias("mean_wage"),
        mean_parts("price").alias("price_parts"),
        mean_parts("avg_wage").alias("wage_parts"),
    )


def price_wage_growth_gap(primary: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Per year after the first: price and wage growth, their gap and a band."""
    means = with_previous(yearly_means(primary, first_year, last_year), [], "year", ["price_parts", "wage_parts"])
    price_growth = growth_of_means("price_parts", "prev_price_parts")
    wage_growth = growth_of_means("wage_parts", "prev_wage_parts")
    gap = price_growth - wage_growth
    return means.where(F.col("prev_price_parts").isNotNull() & F.col("prev_wage_parts").isNotNull()).select(
        F.col("year").cast("int").alias("year"),
        round_half_up("mean_price", 2).alias("mean_price"),
        round_half_up("mean_wage", 2).alias("mean_wage"),
        round_half_up(price_growth, 2).alias("price_growth"),
        round_half_up(wage_growth, 2).alias("wage_growth"),
        round_half_up(gap, 2).alias("gap"),
        band(gap, LIVING_STANDARD_BAND, LIVING_STANDARD_DEFAULT).alias("band"),
    )


def gdp_series(secondary: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """GDP rows of one country with growth against the previous row (by year)."""
    rows = secondary.where(F.col("country") == country).select("country", "year", "gdp")
    prev = with_previous(rows.withColumn("_order", F.struct("year", "gdp")), ["country"], "_order", ["gdp"])
    return prev.select("year", "gdp", pct_change_double("gdp", "prev_gdp").alias("gdp_growth"))


def gdp_wage_price_growth(
    primary: DataFrame,
    secondary: DataFrame,
    country: str = HOME_COUNTRY,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Per year: GDP of a country next to mean wage and price, with growth of all three.

    GDP growth is taken on the country's own series before the join; wage and
    price growth compare with the previous joined year.
    """
    gdp = gdp_series(secondary, country)
    # Wage and price growth run over the distinct joined years, so two GDP
    # rows of one year share the growth against the previous joined year.
    years = yearly_means(primary, first_year, last_year).join(gdp.select("year").distinct(), "year")
    grown = with_previous(years, [], "year", ["wage_parts", "price_parts"])
    prev = grown.join(gdp, "year")
    return prev.select(
        F.col("year").cast("int").alias("year"),
        round_half_up("gdp", 0).alias("gdp"),
        round_half_up("mean_wage", 2).alias("mean_wage"),
        round_half_up("mean_price", 2).alias("mean_price"),
        round_half_up("gdp_growth", 2).alias("gdp_growth"),
        round_half_up(growth_of_means("wage_parts", "prev_wage_parts"), 2).alias("wage_growth"),
        round_half_up(growth_of_means("price_parts", "prev_price_parts"), 2).alias("price_growth"),
    )


def _comovement_stats(
    primary: DataFrame,
    gdp_rows: DataFrame,
    keys: Sequence[str],
    threshold: float,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Co-movement aggregates of GDP rows (``keys``, year, gdp) per ``keys``.

    Each key's GDP rows are joined to the national yearly means; growth of
    all three series is taken against the previous joined row of the same
    key (ordered by year, then gdp); years lacking any growth are left out.
    Counts use strict ``> threshold``. The yearly means hold at most one row
    per year of the period, so they are broadcast to the GDP rows.
    """
    means = yearly_means(primary, first_year, last_year, positive_only=False)
    joined = gdp_rows.join(F.broadcast(means), "year").withColumn("_order", F.struct("year", "gdp"))
    prev = with_previous(joined, list(keys), "_order", ["gdp", "wage_parts", "price_parts"])
    growth = prev.select(
        *keys,
        pct_change_double("gdp", "prev_gdp").alias("g"),
        growth_of_means("wage_parts", "prev_wage_parts").alias("w"),
        growth_of_means("price_parts", "prev_price_parts").alias("p"),
    ).where(F.col("g").isNotNull() & F.col("w").isNotNull() & F.col("p").isNotNull())
    t = F.lit(threshold)
    fast = F.col("g") > t
    return growth.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n_years"),
        round_half_up(exact_mean("g"), 2).alias("mean_gdp_growth"),
        round_half_up(exact_mean("w"), 2).alias("mean_wage_growth"),
        round_half_up(exact_mean("p"), 2).alias("mean_price_growth"),
        F.count_if(fast).cast("long").alias("n_gdp_fast"),
        F.count_if(fast & (F.col("w") > t)).cast("long").alias("n_wage_and_gdp"),
        F.count_if(fast & (F.col("p") > t)).cast("long").alias("n_price_and_gdp"),
        round_half_up(exact_mean(F.when(fast, F.col("w"))), 2).alias("wage_growth_when_gdp_fast"),
        round_half_up(exact_mean(F.when(fast, F.col("p"))), 2).alias("price_growth_when_gdp_fast"),
    )


COMOVEMENT_COLUMNS = (
    "n_years",
    "mean_gdp_growth",
    "mean_wage_growth",
    "mean_price_growth",
    "n_gdp_fast",
    "n_wage_and_gdp",
    "n_price_and_gdp",
    "wage_growth_when_gdp_fast",
    "price_growth_when_gdp_fast",
)


def gdp_comovement(
    primary: DataFrame,
    secondary: DataFrame,
    country: str = HOME_COUNTRY,
    threshold: float = STRONG_GDP_GROWTH,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """One-row summary of one country's GDP growth against wage and price growth.

    A global aggregate: one row also when no year has all three growths.
    """
    gdp = secondary.where(F.col("country") == country).select("year", "gdp")
    stats = _comovement_stats(primary, gdp, [], threshold, first_year, last_year)
    return stats.select(F.lit(COMOVEMENT_LABEL).cast(T.StringType()).alias("label"), *COMOVEMENT_COLUMNS)


def gdp_comovement_by_country(
    primary: DataFrame,
    secondary: DataFrame,
    threshold: float = STRONG_GDP_GROWTH,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """The co-movement summary for every country of the macro table at once.

    One row per country with at least one year of GDP, wage and price
    growth; the row of the home country equals ``gdp_comovement``. Work is
    one shuffle of the macro table by country (for the per-country ``lag``
    and the grouped aggregate); no country's rows pass through the driver.
    """
    gdp = secondary.where(F.col("country").isNotNull()).select("country", "year", "gdp")
    stats = _comovement_stats(primary, gdp, ["country"], threshold, first_year, last_year)
    return stats.select("country", *COMOVEMENT_COLUMNS)


# -- reference SQL (DuckDB over the raw tables) -------------------------------
# The texts below state the results in SQL; tests compare the jobs with them.


def wage_change_sql(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR, primary_sql: str = PRIMARY_SQL) -> str:
    """Both ends in one grouping; an industry that lacks one of them has no change."""
    start, end = (q.mean(f"CASE WHEN year = {year} THEN avg_wage END") for year in (first_year, last_year))
    growth = q.pct("ends.later", "ends.earlier")
    body = f"""
SELECT ends.industry_name,
       {q.rnd('ends.earlier', 0)} AS wage_first,
       {q.rnd('ends.later', 0)} AS wage_last,
       {q.rnd('ends.later - ends.earlier', 0)} AS change_abs,
       {q.rnd(growth, 2)} AS change_pct,
       {q.band(growth, WAGE_TREND, WAGE_TREND_DEFAULT)} AS trend
FROM (SELECT industry_name, {start} AS earlier, {end} AS later FROM primary_rows GROUP BY industry_name) AS ends
WHERE ends.later - ends.earlier IS NOT NULL
"""
    return q.over_stages(body, primary_sql)


def endpoints_sql(foods=(MILK_CODE, BREAD_CODE), first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> str:
    body = f"""
SELECT food_code, food_name, year::INTEGER AS year,
       {q.rnd(q.mean('price'), 2)} AS mean_price, {q.rnd(q.mean('purchasing_power'), 2)} AS mean_power
FROM primary_rows
WHERE food_code IN ({', '.join(str(f) for f in foods)}) AND year IN ({first_year}, {last_year})
  AND price IS NOT NULL AND price > 0 AND purchasing_power IS NOT NULL AND purchasing_power > 0
GROUP BY food_code, food_name, year
"""
    return q.over_stages(body, PRIMARY_SQL)


def _yearly_means_cte(first_year: int, last_year: int, positive_only: bool = True) -> str:
    positive = " AND price IS NOT NULL AND price > 0 AND avg_wage IS NOT NULL AND avg_wage > 0" if positive_only else ""
    return f"""y AS (
    SELECT year, {q.mean('price')} AS mp, {q.mean('avg_wage')} AS mw
    FROM primary_rows
    WHERE year BETWEEN {first_year} AND {last_year}{positive}
    GROUP BY year
)"""


def growth_gap_sql(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> str:
    gap = f"({q.pct('mp', 'pp')}) - ({q.pct('mw', 'pw')})"
    body = f"""
WITH {_yearly_means_cte(first_year, last_year)},
l AS (SELECT *, lag(mp) OVER (ORDER BY year) AS pp, lag(mw) OVER (ORDER BY year) AS pw FROM y)
SELECT year::INTEGER AS year, {q.rnd('mp', 2)} AS mean_price, {q.rnd('mw', 2)} AS mean_wage,
       {q.rnd(q.pct('mp', 'pp'), 2)} AS price_growth, {q.rnd(q.pct('mw', 'pw'), 2)} AS wage_growth,
       {q.rnd(gap, 2)} AS gap,
       {q.band(gap, LIVING_STANDARD_BAND, LIVING_STANDARD_DEFAULT)} AS band
FROM l WHERE pp IS NOT NULL AND pw IS NOT NULL
"""
    return q.over_stages(body, PRIMARY_SQL)


def gdp_growth_sql(country_sql: str = f"'{HOME_COUNTRY}'", first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> str:
    body = f"""
WITH h AS (
    SELECT year, gdp, lag(gdp) OVER (ORDER BY year, gdp) AS prev
    FROM secondary_rows WHERE country = {country_sql}
), {_yearly_means_cte(first_year, last_year)},
l AS (
    SELECT year, mp, mw, lag(mw) OVER (ORDER BY year) AS pw, lag(mp) OVER (ORDER BY year) AS pp
    FROM y WHERE year IN (SELECT year FROM h)
)
SELECT l.year::INTEGER AS year, {q.rnd('h.gdp', 0)} AS gdp, {q.rnd('mw', 2)} AS mean_wage,
       {q.rnd('mp', 2)} AS mean_price, {q.rnd(q.pct('h.gdp', 'h.prev'), 2)} AS gdp_growth,
       {q.rnd(q.pct('mw', 'pw'), 2)} AS wage_growth, {q.rnd(q.pct('mp', 'pp'), 2)} AS price_growth
FROM l JOIN h ON l.year = h.year
"""
    return q.over_stages(body, PRIMARY_SQL, SECONDARY_SQL)


def comovement_sql(threshold: float = STRONG_GDP_GROWTH, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> str:
    t = threshold
    body = f"""
WITH {_yearly_means_cte(first_year, last_year, positive_only=False)},
h AS (SELECT year, gdp FROM secondary_rows WHERE country = '{HOME_COUNTRY}'),
j AS (
    SELECT y.year, h.gdp, y.mw, y.mp,
           lag(h.gdp) OVER (ORDER BY y.year, h.gdp) AS pg,
           lag(y.mw) OVER (ORDER BY y.year, h.gdp) AS pw,
           lag(y.mp) OVER (ORDER BY y.year, h.gdp) AS pp
    FROM y JOIN h ON y.year = h.year
), k AS (
    SELECT {q.pct('gdp', 'pg')} AS g, {q.pct('mw', 'pw')} AS w, {q.pct('mp', 'pp')} AS p FROM j
), c AS (SELECT * FROM k WHERE g IS NOT NULL AND w IS NOT NULL AND p IS NOT NULL)
SELECT '{COMOVEMENT_LABEL}' AS label, count(*) AS n_years,
       {q.rnd('avg(g)', 2)} AS mean_gdp_growth, {q.rnd('avg(w)', 2)} AS mean_wage_growth,
       {q.rnd('avg(p)', 2)} AS mean_price_growth,
       count(CASE WHEN g > {t} THEN 1 END) AS n_gdp_fast,
       count(CASE WHEN g > {t} AND w > {t} THEN 1 END) AS n_wage_and_gdp,
       count(CASE WHEN g > {t} AND p > {t} THEN 1 END) AS n_price_and_gdp,
       {q.rnd(f'avg(CASE WHEN g > {t} THEN w END)', 2)} AS wage_growth_when_gdp_fast,
       {q.rnd(f'avg(CASE WHEN g > {t} THEN p END)', 2)} AS price_growth_when_gdp_fast
FROM c
"""
    return q.over_stages(body, PRIMARY_SQL, SECONDARY_SQL)



def comovement_by_country_sql(
    threshold: float = STRONG_GDP_GROWTH, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> str:
    t = threshold
    body = f"""
WITH {_yearly_means_cte(first_year, last_year, positive_only=False)},
j AS (
    SELECT h.country, y.year, h.gdp, y.mw, y.mp,
           lag(h.gdp) OVER (PARTITION BY h.country ORDER BY y.year, h.gdp) AS pg,
           lag(y.mw) OVER (PARTITION BY h.country ORDER BY y.year, h.gdp) AS pw,
           lag(y.mp) OVER (PARTITION BY h.country ORDER BY y.year, h.gdp) AS pp
    FROM y JOIN secondary_rows h ON y.year = h.year
    WHERE h.country IS NOT NULL
), k AS (
    SELECT country, {q.pct('gdp', 'pg')} AS g, {q.pct('mw', 'pw')} AS w, {q.pct('mp', 'pp')} AS p FROM j
), c AS (SELECT * FROM k WHERE g IS NOT NULL AND w IS NOT NULL AND p IS NOT NULL)
SELECT country, count(*) AS n_years,
       {q.rnd('avg(g)', 2)} AS mean_gdp_growth, {q.rnd('avg(w)', 2)} AS mean_wage_growth,
       {q.rnd('avg(p)', 2)} AS mean_price_growth,
       count(CASE WHEN g > {t} THEN 1 END) AS n_gdp_fast,
       count(CASE WHEN g > {t} AND w > {t} THEN 1 END) AS n_wage_and_gdp,
       count(CASE WHEN g > {t} AND p > {t} THEN 1 END) AS n_price_and_gdp,
       {q.rnd(f'avg(CASE WHEN g > {t} THEN w END)', 2)} AS wage_growth_when_gdp_fast,
       {q.rnd(f'avg(CASE WHEN g > {t} THEN p END)', 2)} AS price_growth_when_gdp_fast
FROM c GROUP BY country
"""
    return q.over_stages(body, PRIMARY_SQL, SECONDARY_SQL)

# Reference SQL of each result, named for what it computes.
WAGE_CHANGE_SQL = wage_change_sql()
WAGE_CHANGE_2008_2016_SQL = wage_change_sql(2008, 2016)
MILK_BREAD_ENDPOINTS_SQL = endpoints_sql()
PRICE_WAGE_GROWTH_GAP_SQL = growth_gap_sql()
HOME_GDP_WAGE_PRICE_GROWTH_SQL = gdp_growth_sql()
FIRST_COUNTRY_GDP_WAGE_PRICE_GROWTH_SQL = gdp_growth_sql(
    "(SELECT min(country) FROM secondary_rows)"
)
PRICE_WAGE_GROWTH_GAP_2008_2016_SQL = growth_gap_sql(2008, 2016)
GDP_COMOVEMENT_SQL = comovement_sql()
GDP_COMOVEMENT_THRESHOLD_3_SQL = comovement_sql(3)
GDP_COMOVEMENT_BY_COUNTRY_SQL = comovement_by_country_sql()
