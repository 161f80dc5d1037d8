"""Closer looks at the food prices: outliers, comparable units, seasons, regions, shocks.

All jobs start from price rows with a positive value, a known food code and a
week start in the period (UTC). Except for the outliers, which need single
observations, rows are reduced to one aggregate per food and year, month, week
or region before anything else, so windows and joins see few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.numeric import exact_mean, pct_change, round_half_up
from basketlens.functions.time import utc_date, utc_year, utc_year_between
from basketlens.operators.joins import bounded_count, join_dimension, join_per_group
from basketlens.operators.order import exact_quantiles, shared_ranks
from basketlens.plans.primary import food_price_yearly_means
from basketlens.settings import PrimaryParams

# Distance from the quartiles, in interquartile ranges, from which a price is an outlier.
OUTLIER_RANGES = 1.5
# Growth against the same week of the year before, in percent, above which a week belongs to a shock.
SHOCK_GROWTH = 10


def known_prices(price: DataFrame, categories: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """Price rows of the period with a positive value and a known food code."""
    rows = price.where(
        utc_year_between("date_from", params.first_year, params.last_year) & F.col("value").isNotNull() & (F.col("value") > 0)
    ).withColumnRenamed("category_code", "food_code")
    return join_dimension(rows, categories.select(F.col("code").alias("food_code")).distinct(), "food_code", "left_semi")


def _with_food_name(df: DataFrame, categories: DataFrame) -> DataFrame:
    return join_dimension(df, categories.select(F.col("code").alias("food_code"), F.col("name").alias("food_name")), "food_code")


def _group_bound(categories: DataFrame, params: PrimaryParams) -> int:
    """Upper bound of the (food, year) groups."""
    return bounded_count(categories.select("code")) * (params.last_year - params.first_year + 1)


def price_outliers(
    price: DataFrame, categories: DataFrame, ranges: float = OUTLIER_RANGES, params: PrimaryParams = PrimaryParams()
) -> DataFrame:
    """Prices more than ``ranges`` interquartile ranges outside the quartiles of their food and year.

    Quartiles are exact, also for a food that holds a large share of all rows
    (see ``basketlens.operators.order``). Repeated rows count, and are returned,
    each time. A value on a limit is no outlier.
    """
    rows = known_prices(price, categories, params).select("id", "food_code", utc_year("date_from").alias("year"), "value")
    groups = _group_bound(categories, params)
    quartiles = exact_quantiles(rows, ["food_code", "year"], "value", {"q1": 0.25, "q3": 0.75}, groups)
    spread = (F.col("q3") - F.col("q1")) * F.lit(float(ranges))
    side = F.when(F.col("value") < F.col("q1") - spread, F.lit("LOW")).when(F.col("value") > F.col("q3") + spread, F.lit("HIGH"))
    return (
        join_per_group(rows, quartiles, ["food_code", "year"], "id", groups)
        .select("id", "food_code", "year", "value", "q1", "q3", side.alias("side"))
        .where(F.col("side").isNotNull())
    )


# An amount (1 if absent) and a unit, in either case, with any white space around and between.
UNIT_PATTERN = r"(?U)^\s*([0-9]+(?:[.,][0-9]+)?)?\s*([kK][gG]|[gG]|[mM][lL]|[lL]|[kK][sS])\s*$"
# Unit as written -> the measure to compare by, and how many of the unit make one of it.
MEASURES = {"kg": ("kg", 1), "g": ("kg", 1000), "l": ("l", 1), "ml": ("l", 1000), "ks": ("ks", 1)}


def unit_measure(price_unit: Column) -> tuple[Column, Column, Column]:
    """The measure that a stated unit belongs to, the stated amount, and units per measure; NULL where it can't be read."""
    unit = F.lower(F.regexp_extract(price_unit, UNIT_PATTERN, 2))
    written = F.regexp_replace(F.regexp_extract(price_unit, UNIT_PATTERN, 1), ",", ".")
    amount = F.when(written == "", F.lit(1)).otherwise(written.try_cast(T.DecimalType(18, 6)))
    measure, per_measure = (
        F.element_at(F.create_map(*[F.lit(x) for name, of in MEASURES.items() for x in (name, of[i])]), unit) for i in (0, 1)
    )
    readable = F.coalesce(amount > 0, F.lit(False))
    return F.when(readable, measure), amount, per_measure


def comparable_unit_prices(price: DataFrame, categories: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """Yearly food prices per kilogram, litre or piece, ranked among the foods of the same year and measure.

    A food whose unit can't be read keeps its row, without measure, price and rank.
    """
    means = food_price_yearly_means(price, categories, params)
    measure, amount, per_measure = unit_measure(F.col("price_unit"))
    unit_price = F.col("mean").cast(T.DecimalType(28, 16)) * per_measure / amount
    priced = means.select(
        "food_code",
        F.col("year").cast("int").alias("year"),
        "food_name",
        measure.alias("measure"),
        F.when(measure.isNotNull(), round_half_up(unit_price, 2)).alias("unit_price"),
    )
    groups = (params.last_year - params.first_year + 1) * len(MEASURES)
    ranks = shared_ranks(priced.where(F.col("measure").isNotNull()), ["year", "measure"], "unit_price", groups)
    return priced.join(ranks, ["year", "measure", "unit_price"], "left").select(
        "food_code", "year", "food_name", "measure", "unit_price", F.col("rank").alias("price_rank")
    )


def food_price_seasonality(price: DataFrame, categories: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """How dear each food usually is in each calendar month, 100 being its trend.

    The trend of a month is the mean of the twelve months around it, the two half
    a year away counting half each; it needs all thirteen prices.
    """
    day = utc_date("date_from")
    months = (
        known_prices(price, categories, params)
        .groupBy("food_code", (F.year(day) * 12 + F.month(day) - 1).alias("at"))
        .agg(exact_mean("value").cast("double").alias("price"))
    )
    food = Window.partitionBy("food_code").orderBy("at")
    wide, narrow = food.rangeBetween(-6, 6), food.rangeBetween(-5, 5)
    trend = (F.sum("price").over(wide) + F.sum("price").over(narrow)) / 24
    compared = months.select(
        "food_code", (F.col("at") % 12 + 1).cast("int").alias("month"), (F.col("price") / trend).alias("ratio"),
        F.count("price").over(wide).alias("n_prices"),
    ).where(F.col("n_prices") == 13)
    seasons = compared.groupBy("food_code", "month").agg(
        F.count(F.lit(1)).alias("n_years"), (F.avg("ratio") * 100).alias("season_index")
    )
    return _with_food_name(seasons, categories).select("food_code", "month", "food_name", "n_years", "season_index")


def national_price_check(price: DataFrame, categories: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """Each food's yearly national price next to the mean of its regional prices, every region weighing the same."""
    per_region = (
        known_prices(price, categories, params)
        .groupBy("food_code", utc_year("date_from").alias("year"), "region_code")
        .agg(exact_mean("value").cast("double").alias("price"))
    )
    national = F.col("region_code").isNull()
    checked = per_region.groupBy("food_code", "year").agg(
        F.max(F.when(national, F.col("price"))).alias("national_price"),
        F.avg(F.when(~national, F.col("price"))).alias("regional_price"),
        F.count("region_code").alias("n_regions"),
    )
    return _with_food_name(checked, categories).select(
        "food_code", "year", "food_name", "national_price", "regional_price", "n_regions",
        (F.col("national_price") / F.col("regional_price")).alias("ratio"),
    )


def price_shock_episodes(
    price: DataFrame, categories: DataFrame, threshold: float = SHOCK_GROWTH, params: PrimaryParams = PrimaryParams()
) -> DataFrame:
    """Longest runs of successive weeks in which a food costs over ``threshold`` percent more than a year before.

    Weeks begin at local midnight on Monday, which is still Sunday in UTC, and
    are named by that Sunday. A week is compared with the one 52 weeks earlier; a
    week without either price ends a run.
    """
    sunday = F.next_day(F.date_sub(utc_date("date_from"), 7), "Sun")
    weeks = known_prices(price, categories, params).groupBy("food_code", sunday.alias("week")).agg(
        round_half_up(exact_mean("value"), 2).alias("price")
    )
    food = Window.partitionBy("food_code").orderBy("day")
    a_year_before = F.max("price").over(food.rangeBetween(-364, -364))
    dear = (
        weeks.withColumn("day", F.unix_date("week"))
        .withColumn("growth", pct_change(F.col("price"), a_year_before))
        .where(F.col("growth") > threshold)
    )
    # Successive weeks of a run lie as far apart as their numbers, so this difference stays the same.
    runs = dear.withColumn("run", F.col("day") - 7 * F.row_number().over(food))
    episodes = runs.groupBy("food_code", "run").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        F.count(F.lit(1)).alias("n_weeks"),
        round_half_up(F.max("growth"), 2).alias("peak_growth"),
    )
    return _with_food_name(episodes, categories).select(
        "food_code", "first_week", "food_name", "last_week", "n_weeks", "peak_growth"
    )


# -- reference SQL (DuckDB over the raw tables) -------------------------------

_PRICES = """p AS (
    SELECT p.id, c.code AS food_code, c.name AS food_name, p.value, p.region_code,
           p.date_from AT TIME ZONE 'UTC' AS moment
    FROM price p JOIN price_category c ON p.category_code = c.code
    WHERE p.value > 0 AND year(p.date_from AT TIME ZONE 'UTC') BETWEEN 2006 AND 2018
)"""

PRICE_OUTLIERS_SQL = f"""
WITH {_PRICES}, q AS (
    SELECT food_code, year(moment) AS year, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM p GROUP BY ALL
)
SELECT p.id, p.food_code, q.year::INTEGER AS year, p.value, q.q1, q.q3,
       CASE WHEN p.value < q.q1 THEN 'LOW' ELSE 'HIGH' END AS side
FROM p JOIN q ON p.food_code = q.food_code AND year(p.moment) = q.year
WHERE p.value NOT BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
"""

FOOD_PRICE_SEASONALITY_SQL = f"""
WITH {_PRICES}, m AS (
    SELECT food_code, food_name, date_trunc('month', moment)::DATE AS month, avg(value) AS price FROM p GROUP BY ALL
), t AS (
    SELECT a.food_code, a.food_name, a.month, a.price,
           sum(b.price * CASE WHEN abs(datediff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend
    FROM m a JOIN m b ON a.food_code = b.food_code AND abs(datediff('month', a.month, b.month)) <= 6
    GROUP BY ALL HAVING count(*) = 13
)
SELECT food_code, month(month)::INTEGER AS month, food_name, count(*) AS n_years, 100 * avg(price / trend) AS season_index
FROM t GROUP BY food_code, month(month), food_name
"""

NATIONAL_PRICE_CHECK_SQL = f"""
WITH {_PRICES}, r AS (
    SELECT food_code, food_name, year(moment) AS year, region_code, avg(value) AS price FROM p GROUP BY ALL
), s AS (
    SELECT food_code, year::INTEGER AS year, food_name,
           avg(price) FILTER (region_code IS NULL) AS national_price,
           avg(price) FILTER (region_code IS NOT NULL) AS regional_price, count(region_code) AS n_regions
    FROM r GROUP BY ALL
)
SELECT *, national_price / regional_price AS ratio FROM s
"""

PRICE_SHOCK_EPISODES_SQL = f"""
WITH {_PRICES}, w AS (
    SELECT food_code, food_name, moment::DATE - dayofweek(moment)::INTEGER AS week,
           round((sum(value::DECIMAL(22,12)) / count(*))::DECIMAL(38,10), 2) AS price
    FROM p GROUP BY ALL
), g AS (
    SELECT a.food_code, a.food_name, a.week, (a.price - b.price) * 100 / b.price AS growth
    FROM w a JOIN w b ON a.food_code = b.food_code AND a.week = b.week + 364
    WHERE b.price > 0 AND (a.price - b.price) * 100 > 10 * b.price
), first AS (
    SELECT * FROM g WHERE NOT EXISTS (SELECT 1 FROM g h WHERE h.food_code = g.food_code AND h.week = g.week - 7)
), e AS (
    SELECT g.*, (SELECT max(f.week) FROM first f WHERE f.food_code = g.food_code AND f.week <= g.week) AS first_week FROM g
)
SELECT food_code, first_week, food_name, max(week) AS last_week, count(*) AS n_weeks,
       round(max(growth)::DECIMAL(38,10), 2)::DECIMAL(18,2) AS peak_growth
FROM e GROUP BY ALL
"""
