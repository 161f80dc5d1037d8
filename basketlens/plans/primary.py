"""The wage-by-food fact table.

Wage side: payroll rows of the wage series (value type, unit and
calculation codes), in the period, with a positive value and a known branch
(codes compared after removing trailing blanks) are reduced to one exact
mean per (year, branch); groups with too few rows are dropped. Price side:
positive prices with a known food code, whose week starts in the period
(calendar year in UTC), are reduced to one exact mean per (food, year) with
a minimum group size. Both means are rounded to 2 places half away from
zero; the fact table pairs every industry with every food of the same year
(pairs with a rounded mean of 0 are dropped) and adds purchasing power,
the wage divided by the price.

Scale: the raw tables are only scanned (filters pushed into the Parquet
reader), partially aggregated per task and shuffled as one partial row per
group and task. Codebook joins happen after aggregation. The year join is
a broadcast of the wage side, whose size is bounded by the branch codebook
times the years of the period and is checked before broadcasting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numeric import round_half_up
from basketlens.functions.time import utc_year, utc_year_between
from basketlens.operators.aggregate import supported_means
from basketlens.operators.joins import BROADCAST_ROW_LIMIT, bounded_count, join_dimension, salted_join
from basketlens.settings import PrimaryParams

PRIMARY_COLUMNS = (
    "year",
    "industry_name",
    "avg_wage",
    "wage_unit",
    "food_code",
    "food_name",
    "price",
    "price_unit",
    "purchasing_power",
)


def wage_series(payroll: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """Rows of the chosen payroll series in the period with a positive value."""
    p = params
    return payroll.where(
        (F.col("value_type_code") == p.value_type)
        & (F.col("unit_code") == p.unit)
        & (F.col("calculation_code") == p.calculation)
        & F.col("payroll_year").between(p.first_year, p.last_year)
        & F.col("value").isNotNull()
        & (F.col("value") > 0)
    )


def wage_rows(payroll: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """Payroll rows of the wage series that pass the row filters (branch not yet checked)."""
    return wage_series(payroll, params).where(F.col("industry_branch_code").isNotNull()).select(
        F.col("payroll_year").alias("year"),
        F.rtrim(F.col("industry_branch_code")).alias("branch_code"),
        F.col("unit_code"),
        F.col("value"),
    )


def wage_groups(payroll: DataFrame, branches: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """All (year, branch) groups of known branches after the row filters, any size."""
    agg = supported_means(wage_rows(payroll, params), ["year", "branch_code", "unit_code"], "value", 1)
    names = branches.select(F.col("code").alias("branch_code"), F.col("name").alias("industry_name"))
    return join_dimension(agg, names, "branch_code")


def wage_yearly_means(
    payroll: DataFrame,
    branches: DataFrame,
    units: DataFrame,
    params: PrimaryParams = PrimaryParams(),
) -> DataFrame:
    """Supported yearly mean wage per branch: the wage stage of the fact table.

    Columns: year, branch_code, industry_name, wage_unit, n_rows, avg_wage
    (decimal(18,2)) and the unrounded exact ``mean``.
    """
    groups = wage_groups(payroll, branches, params).where(F.col("n_rows") >= params.min_wage_rows)
    unit_names = units.select(F.col("code").alias("unit_code"), F.col("name").alias("wage_unit"))
    out = join_dimension(groups, unit_names, "unit_code")
    return out.select(
        "year",
        "branch_code",
        "industry_name",
        "wage_unit",
        "n_rows",
        F.col("mean_rounded").alias("avg_wage"),
        "mean",
    )


def price_rows(price: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """Price rows that pass the row filters (code not yet checked), with UTC year."""
    return price.where(
        utc_year_between("date_from", params.first_year, params.last_year)
        & F.col("value").isNotNull()
        & (F.col("value") > 0)
    ).select(
        F.col("category_code").alias("food_code"),
        utc_year("date_from").alias("year"),
        F.col("value"),
    )


def regional_price_means(
    price: DataFrame, categories: DataFrame, params: PrimaryParams = PrimaryParams()
) -> DataFrame:
    """Supported yearly mean price per reporting region and food.

    Same row filters and minimum group size as the price stage; a NULL region
    is the national figure and forms its own group.
    """
    rows = price.where(
        utc_year_between("date_from", params.first_year, params.last_year)
        & F.col("value").isNotNull()
        & (F.col("value") > 0)
    ).select(
        "region_code",
        F.col("category_code").alias("food_code"),
        utc_year("date_from").alias("year"),
        "value",
    )
    agg = supported_means(rows, ["region_code", "food_code", "year"], "value", params.min_price_rows)
    foods = categories.select(F.col("code").alias("food_code"), F.col("name").alias("food_name"), "price_unit")
    return join_dimension(agg, foods, "food_code").select(
        "region_code",
        "food_code",
        F.col("year").cast("int").alias("year"),
        "food_name",
        "price_unit",
        "n_rows",
        F.col("mean_rounded").alias("price"),
    )


def price_groups(price: DataFrame, categories: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """All (food, year) groups of known foods after the row filters, any size."""
    agg = supported_means(price_rows(price, params), ["food_code", "year"], "value", 1)
    foods = categories.select(
        F.col("code").alias("food_code"), F.col("name").alias("food_name"), "price_unit"
    )
    return join_dimension(agg, foods, "food_code")


def food_price_yearly_means(
    price: DataFrame, categories: DataFrame, params: PrimaryParams = PrimaryParams()
) -> DataFrame:
    """Supported yearly mean price per food: the price stage of the fact table.

    Columns: food_code, year, food_name, price_unit, n_rows, price
    (decimal(18,2)) and the unrounded exact ``mean``.
    """
    groups = price_groups(price, categories, params).where(F.col("n_rows") >= params.min_price_rows)
    return groups.select(
        "food_code",
        "year",
        "food_name",
        "price_unit",
        "n_rows",
        F.col("mean_rounded").alias("price"),
        "mean",
    )


def pair_wages_and_prices(wages: DataFrame, prices: DataFrame, wage_rows_bound: int | None = None) -> DataFrame:
    """Pair every supported industry-year with every supported food of that year.

    ``wages`` needs year, industry_name, wage_unit, avg_wage; ``prices`` needs
    year, food_code, food_name, price_unit, price. Pairs with a rounded mean of
    0 are dropped before the division.

    ``wage_rows_bound`` is an upper bound of the wage rows (branches in the
    codebook times years). Within the broadcast limit the wage side is
    broadcast and the pairs are produced where the price groups already
    are; otherwise (or without a bound) the year join is salted by food so
    that one year's pairs spread over many tasks.
    """
    w = wages.where(F.col("avg_wage") > 0).select("year", "industry_name", "avg_wage", "wage_unit")
    p = prices.where(F.col("price") > 0).select("year", "food_code", "food_name", "price", "price_unit")
    if wage_rows_bound is not None and wage_rows_bound <= BROADCAST_ROW_LIMIT:
        paired = p.join(F.broadcast(w), "year")
    else:
        paired = salted_join(p, w, "year", "food_code", salts=64)
    return paired.select(
        F.col("year").cast("int").alias("year"),
        "industry_name",
        "avg_wage",
        "wage_unit",
        "food_code",
        "food_name",
        "price",
        "price_unit",
        round_half_up(F.col("avg_wage") / F.col("price"), 2).alias("purchasing_power"),
    )


def build_primary(
    payroll: DataFrame,
    branches: DataFrame,
    units: DataFrame,
    price: DataFrame,
    categories: DataFrame,
    params: PrimaryParams = PrimaryParams(),
) -> DataFrame:
    """The wage-by-food fact table, one row per (year, industry_name, food_code)."""
    wages = wage_yearly_means(payroll, branches, units, params)
    prices = food_price_yearly_means(price, categories, params)
    return pair_wages_and_prices(wages, prices, wage_bound(branches, params))


def wage_bound(branches: DataFrame, params: PrimaryParams = PrimaryParams()) -> int:
    """Upper bound of supported wage groups: codebook branches times years."""
    return bounded_count(branches.select("code")) * (params.last_year - params.first_year + 1)


def _primary_sql(first_year: int, last_year: int, min_wage_rows: int, min_price_rows: int) -> str:
    return f"""
WITH wage_groups AS (
    SELECT p.payroll_year AS year,
           b.name AS industry_name,
           u.name AS wage_unit,
           round((sum(p.value::DECIMAL(22,12)) / count(*))::DECIMAL(38,10), 2)::DECIMAL(18,2) AS avg_wage
    FROM payroll p
    JOIN payroll_branch b ON rtrim(p.industry_branch_code) = b.code
    JOIN payroll_unit u ON p.unit_code = u.code
    WHERE p.value_type_code = 5958 AND p.unit_code = 200 AND p.calculation_code = 200
      AND p.payroll_year BETWEEN {first_year} AND {last_year}
      AND p.value IS NOT NULL AND p.value > 0 AND p.industry_branch_code IS NOT NULL
    GROUP BY p.payroll_year, rtrim(p.industry_branch_code), b.name, u.name
    HAVING count(*) >= {min_wage_rows}
),
price_groups AS (
    SELECT c.code AS food_code,
           year(p.date_from AT TIME ZONE 'UTC') AS year,
           c.name AS food_name,
           c.price_unit AS price_unit,
           round((sum(p.value::DECIMAL(22,12)) / count(*))::DECIMAL(38,10), 2)::DECIMAL(18,2) AS price
    FROM price p
    JOIN price_category c ON p.category_code = c.code
    WHERE year(p.date_from AT TIME ZONE 'UTC') BETWEEN {first_year} AND {last_year}
      AND p.value IS NOT NULL AND p.value > 0
    GROUP BY c.code, year(p.date_from AT TIME ZONE 'UTC'), c.name, c.price_unit
    HAVING count(*) >= {min_price_rows}
)
SELECT w.year::INTEGER AS year, w.industry_name, w.avg_wage, w.wage_unit,
       p.food_code, p.food_name, p.price, p.price_unit,
       round((w.avg_wage::DOUBLE / p.price::DOUBLE)::DECIMAL(38,10), 2)::DECIMAL(18,2) AS purchasing_power
FROM wage_groups w
JOIN price_groups p ON w.year = p.year
WHERE w.avg_wage > 0 AND p.price > 0
"""


# Reference SQL (DuckDB, raw tables as views) of the fact table.
PRIMARY_SQL = _primary_sql(2006, 2018, 2, 3)

# Reference SQL of the fact table for 2008-2016 with minimum group sizes 3 and 4.
PRIMARY_CUSTOM_SQL = _primary_sql(2008, 2016, 3, 4)

# Reference SQL of the wage stage.
WAGE_YEARLY_MEANS_SQL = """
SELECT p.payroll_year AS year,
       rtrim(p.industry_branch_code) AS branch_code,
       b.name AS industry_name,
       u.name AS wage_unit,
       count(*) AS n_rows,
       round((sum(p.value::DECIMAL(22,12)) / count(*))::DECIMAL(38,10), 2)::DECIMAL(18,2) AS avg_wage
FROM payroll p
JOIN payroll_branch b ON rtrim(p.industry_branch_code) = b.code
JOIN payroll_unit u ON p.unit_code = u.code
WHERE p.value_type_code = 5958 AND p.unit_code = 200 AND p.calculation_code = 200
  AND p.payroll_year BETWEEN 2006 AND 2018
  AND p.value IS NOT NULL AND p.value > 0 AND p.industry_branch_code IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2
"""

# Reference SQL of the price stage.
FOOD_PRICE_YEARLY_MEANS_SQL = """
SELECT c.code AS food_code,
       year(p.date_from AT TIME ZONE 'UTC')::INTEGER AS year,
       c.name AS food_name,
       c.price_unit AS price_unit,
       count(*) AS n_rows,
       round((sum(p.value::DECIMAL(22,12)) / count(*))::DECIMAL(38,10), 2)::DECIMAL(18,2) AS price
FROM price p
JOIN price_category c ON p.category_code = c.code
WHERE year(p.date_from AT TIME ZONE 'UTC') BETWEEN 2006 AND 2018
  AND p.value IS NOT NULL AND p.value > 0
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 3
"""

# Reference SQL of the regional price means.
REGIONAL_PRICE_MEANS_SQL = """
SELECT p.region_code, c.code AS food_code,
       year(p.date_from AT TIME ZONE 'UTC')::INTEGER AS year,
       c.name AS food_name, c.price_unit AS price_unit, count(*) AS n_rows,
       round((sum(p.value::DECIMAL(22,12)) / count(*))::DECIMAL(38,10), 2)::DECIMAL(18,2) AS price
FROM price p
JOIN price_category c ON p.category_code = c.code
WHERE year(p.date_from AT TIME ZONE 'UTC') BETWEEN 2006 AND 2018
  AND p.value IS NOT NULL AND p.value > 0
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 3
"""
