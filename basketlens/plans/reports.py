"""Reports over the stage tables: profiles, coverage, rankings and series.

All inputs are the fact table (``primary``) or the macro table
(``secondary``) as DataFrames. Rankings aggregate first (one row per ranked
item) and rank afterwards, so no window ever runs over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.bands import GINI_COMPLETE, GINI_PARTIAL, GINI_SPARSE
from basketlens.functions.numeric import exact_mean, growth_of_means, mean_parts, pct_change, pct_change_double, round_half_up
from basketlens.operators.profile import approx_table_profile, key_coverage, null_coverage, table_profile
from basketlens.operators.ranking import top_k
from basketlens.operators.window import with_previous
from basketlens.plans import sql_text as q
from basketlens.plans.primary import PRIMARY_SQL
from basketlens.plans.results import food_price_changes, industry_year_wages
from basketlens.plans.secondary import SECONDARY_SQL
from basketlens.settings import FIRST_YEAR, LAST_YEAR

PRIMARY_LABEL = "HLAVNÍ TABULKA"
SECONDARY_LABEL = "DOPLŇKOVÁ TABULKA"

_PRIMARY_PROFILE_ORDER = (
    "label", "n_rows", "n_years", "n_industries", "n_foods", "n_no_power", "n_bad_wage", "n_bad_price",
)
_SECONDARY_PROFILE_ORDER = (
    "label", "n_rows", "n_years", "n_countries", "n_regions", "n_no_gdp_per_capita", "n_bad_gdp",
)


def _primary_profile_args():
    distinct = {"n_years": "year", "n_industries": "industry_name", "n_foods": "food_name"}
    defects = {
        "n_no_power": F.col("purchasing_power").isNull(),
        "n_bad_wage": F.col("avg_wage") <= 0,
        "n_bad_price": F.col("price") <= 0,
    }
    return distinct, defects


def _secondary_profile_args():
    distinct = {"n_years": "year", "n_countries": "country", "n_regions": "region"}
    defects = {"n_no_gdp_per_capita": F.col("gdp_per_capita").isNull(), "n_bad_gdp": F.col("gdp") <= 0}
    return distinct, defects


def primary_profile(primary: DataFrame) -> DataFrame:
    """One-row quality profile of the fact table with exact distinct counts."""
    distinct, defects = _primary_profile_args()
    return table_profile(primary, PRIMARY_LABEL, distinct, defects, _PRIMARY_PROFILE_ORDER)


def primary_profile_approx(primary: DataFrame) -> DataFrame:
    """As ``primary_profile`` with approximate distinct counts (exact when small)."""
    distinct, defects = _primary_profile_args()
    return approx_table_profile(primary, PRIMARY_LABEL, distinct, defects, _PRIMARY_PROFILE_ORDER)


def secondary_profile(secondary: DataFrame) -> DataFrame:
    """One-row quality profile of the macro table with exact distinct counts."""
    distinct, defects = _secondary_profile_args()
    return table_profile(secondary, SECONDARY_LABEL, distinct, defects, _SECONDARY_PROFILE_ORDER)


def secondary_profile_approx(secondary: DataFrame) -> DataFrame:
    """As ``secondary_profile`` with approximate distinct counts (exact when small)."""
    distinct, defects = _secondary_profile_args()
    return approx_table_profile(secondary, SECONDARY_LABEL, distinct, defects, _SECONDARY_PROFILE_ORDER)


def secondary_null_coverage(secondary: DataFrame) -> DataFrame:
    """Rows and non-null gini and taxes of the macro table, with percents."""
    cov = null_coverage(secondary, ["gini", "taxes"])
    return cov.select(
        F.col("n_rows").cast("long"),
        F.col("n_gini").cast("long"),
        F.col("n_taxes").cast("long"),
        "pct_gini",
        "pct_taxes",
    )


def secondary_coverage_by_country(secondary: DataFrame) -> DataFrame:
    """Per country: rows, non-null gini and taxes, and their percents."""
    cov = null_coverage(secondary, ["gini", "taxes"], keys=["country"])
    return cov.select("country", "n_rows", "n_gini", "n_taxes", "pct_gini", "pct_taxes")


def gini_coverage_by_country(secondary: DataFrame) -> DataFrame:
    """Per country: rows, non-null gini values and a completeness band."""
    agg = secondary.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("gini").alias("n_gini")
    )
    completeness = (
        F.when(F.col("n_gini") == F.col("n_rows"), F.lit(GINI_COMPLETE))
        .when(F.col("n_gini") * 2 > F.col("n_rows"), F.lit(GINI_PARTIAL))
        .otherwise(F.lit(GINI_SPARSE))
    )
    return agg.select("country", "n_rows", "n_gini", completeness.alias("completeness"))


def year_coverage(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Per year of the fact table: its rows and the macro table's rows (0 when none)."""
    counts = key_coverage(primary, secondary, ["year"], "n_primary", "n_secondary")
    return counts.where(F.col("n_primary") > 0).select(F.col("year").cast("int").alias("year"), "n_primary", "n_secondary")


def _industry_means(primary: DataFrame) -> DataFrame:
    return primary.groupBy("year", "industry_name").agg(exact_mean("avg_wage").alias("mean"))


def _food_means(primary: DataFrame) -> DataFrame:
    return primary.groupBy("year", "food_name", "price_unit").agg(exact_mean("price").alias("mean"))


def _binary(c: str):
    # Binary (code-point) order of text, independent of collation settings.
    return F.encode(F.col(c), "UTF-8")


def top_industries(primary: DataFrame, year: int = LAST_YEAR, k: int = 5) -> DataFrame:
    """The ``k`` industries with the highest mean wage in ``year``."""
    means = _industry_means(primary.where(F.col("year") == year))
    ranked = top_k(means, [F.col("mean").desc(), _binary("industry_name").asc()], k)
    return ranked.select(
        F.col("rank").cast("int"), "industry_name", round_half_up("mean", 2).alias("mean_wage")
    )


def top_foods(primary: DataFrame, year: int = LAST_YEAR, k: int = 5) -> DataFrame:
    """The ``k`` dearest (food_name, price_unit) groups by mean price in ``year``."""
    means = _food_means(primary.where(F.col("year") == year))
    order = [F.col("mean").desc(), _binary("food_name").asc(), _binary("price_unit").asc()]
    ranked = top_k(means, order, k)
    return ranked.select(
        F.col("rank").cast("int"), "food_name", "price_unit", round_half_up("mean", 2).alias("mean_price")
    )


def top_industries_every_year(primary: DataFrame, k: int = 5) -> DataFrame:
    """For every year, the ``k`` industries with the highest mean wage."""
    ranked = top_k(
        _industry_means(primary), [F.col("mean").desc(), _binary("industry_name").asc()], k, ["year"]
    )
    return ranked.select(
        F.col("year").cast("int"),
        F.col("rank").cast("int"),
        "industry_name",
        round_half_up("mean", 2).alias("mean_wage"),
    )


def top_foods_every_year(primary: DataFrame, k: int = 5) -> DataFrame:
    """For every year, the ``k`` dearest foods by mean price."""
    order = [F.col("mean").desc(), _binary("food_name").asc(), _binary("price_unit").asc()]
    ranked = top_k(_food_means(primary), order, k, ["year"])
    return ranked.select(
        F.col("year").cast("int"),
        F.col("rank").cast("int"),
        "food_name",
        "price_unit",
        round_half_up("mean", 2).alias("mean_price"),
    )


def food_price_yoy(primary: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Per food and year: mean price, previous available year and percent change."""
    ch = food_price_changes(primary, first_year, last_year)
    return ch.select(
        "food_code",
        "food_name",
        F.col("year").cast("int").alias("year"),
        round_half_up("mean_price", 2).alias("mean_price"),
        F.col("prev_year").cast("int").alias("prev_year"),
        round_half_up("change", 2).alias("change_pct"),
    )


def wage_yoy_by_industry(primary: DataFrame) -> DataFrame:
    """Per industry and year: wage, previous available year and percent change."""
    wages = with_previous(industry_year_wages(primary), ["industry_name"], "year", ["year", "wage_parts"])
    return wages.select(
        "industry_name",
        F.col("year").cast("int").alias("year"),
        round_half_up("wage", 2).alias("wage"),
        F.col("prev_year").cast("int").alias("prev_year"),
        round_half_up(growth_of_means("wage_parts", "prev_wage_parts"), 2).alias("change_pct"),
    )


def purchasing_power_series(primary: DataFrame) -> DataFrame:
    """Per food and year: industries, mean, minimum and maximum purchasing power."""
    rows = primary.where(F.col("purchasing_power").isNotNull() & (F.col("purchasing_power") > 0))
    agg = rows.groupBy("food_code", "food_name", "year").agg(
        F.count(F.lit(1)).alias("n_industries"),
        exact_mean("purchasing_power").alias("mean"),
        F.min("purchasing_power").alias("min_power"),
        F.max("purchasing_power").alias("max_power"),
    )
    return agg.select(
        "food_code",
        "food_name",
        F.col("year").cast("int").alias("year"),
        "n_industries",
        round_half_up("mean", 2).alias("mean_power"),
        "min_power",
        "max_power",
    )


def yearly_purchasing_power(primary: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Per year: industry-food pairs, mean purchasing power and its yearly change."""
    agg = (
        primary.where(F.col("year").between(first_year, last_year))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_pairs"), exact_mean("purchasing_power").alias("mean"), mean_parts("purchasing_power").alias("parts"))
    )
    prev = with_previous(agg, [], "year", ["parts"])
    return prev.select(
        F.col("year").cast("int").alias("year"),
        "n_pairs",
        round_half_up("mean", 2).alias("mean_power"),
        round_half_up(growth_of_means("parts", "prev_parts"), 2).alias("change_pct"),
    )


def power_change_by_industry_food(
    primary: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Per industry and food: purchasing power in the first and last year and percent change."""
    rows = primary.where(F.col("year").isin(first_year, last_year))
    pivot = rows.groupBy("industry_name", "food_code").agg(
        F.max(F.when(F.col("year") == first_year, F.col("purchasing_power"))).alias("power_first"),
        F.max(F.when(F.col("year") == last_year, F.col("purchasing_power"))).alias("power_last"),
        F.count_if(F.col("year") == first_year).alias("n0"),
        F.count_if(F.col("year") == last_year).alias("n1"),
    ).where((F.col("n0") > 0) & (F.col("n1") > 0))
    return pivot.select(
        "industry_name",
        "food_code",
        "power_first",
        "power_last",
        round_half_up(pct_change("power_last", "power_first"), 2).alias("change_pct"),
    )


def gdp_growth_by_country(secondary: DataFrame) -> DataFrame:
    """Per country and year: GDP, per-capita GDP and growth against the previous kept year.

    Country-years holding more than one row (conflicting figures) are left out.
    """
    counted = secondary.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("gdp").alias("gdp"),
        F.first("gdp_per_capita").alias("gdp_per_capita"),
    )
    single = counted.where(F.col("n") == 1)
    prev = with_previous(single, ["country"], "year", ["gdp"])
    return prev.select(
        "country",
        F.col("year").cast("int").alias("year"),
        "gdp",
        "gdp_per_capita",
        round_half_up(pct_change_double("gdp", "prev_gdp"), 2).alias("gdp_growth"),
    )


def size_class_by_year(secondary: DataFrame) -> DataFrame:
    """Per year and size class: distinct countries, rows and summed GDP."""
    return secondary.groupBy("year", "size_class").agg(
        F.count_distinct("country").alias("n_countries"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("gdp").alias("total_gdp"),
    ).select(F.col("year").cast("int"), "size_class", "n_countries", "n_rows", "total_gdp")


def secondary_duplicate_country_years(secondary: DataFrame) -> DataFrame:
    """Country-years with more than one row in the macro table, with GDP range."""
    agg = secondary.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("gdp").alias("min_gdp"), F.max("gdp").alias("max_gdp")
    )
    return agg.where(F.col("n_rows") > 1).select(
        "country", F.col("year").cast("int"), "n_rows", "min_gdp", "max_gdp"
    )


# -- reference SQL (DuckDB over the raw tables) -------------------------------

PRIMARY_PROFILE_SQL = q.over_stages(f"""
SELECT '{PRIMARY_LABEL}' AS label, count(*) AS n_rows, count(DISTINCT year) AS n_years,
       count(DISTINCT industry_name) AS n_industries, count(DISTINCT food_name) AS n_foods,
       count(CASE WHEN purchasing_power IS NULL THEN 1 END) AS n_no_power,
       count(CASE WHEN avg_wage <= 0 THEN 1 END) AS n_bad_wage,
       count(CASE WHEN price <= 0 THEN 1 END) AS n_bad_price
FROM primary_rows
""", PRIMARY_SQL)

SECONDARY_PROFILE_SQL = q.over_stages(f"""
SELECT '{SECONDARY_LABEL}' AS label, count(*) AS n_rows, count(DISTINCT year) AS n_years,
       count(DISTINCT country) AS n_countries, count(DISTINCT region) AS n_regions,
       count(CASE WHEN gdp_per_capita IS NULL THEN 1 END) AS n_no_gdp_per_capita,
       count(CASE WHEN gdp <= 0 THEN 1 END) AS n_bad_gdp
FROM secondary_rows
""", secondary_sql=SECONDARY_SQL)


def _pct_sql(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN {q.rnd(f'{part} * 100.0 / {whole}', 1)} END"


SECONDARY_NULL_COVERAGE_SQL = q.over_stages(f"""
SELECT count(*) AS n_rows, count(gini) AS n_gini, count(taxes) AS n_taxes,
       {_pct_sql('count(gini)', 'count(*)')} AS pct_gini,
       {_pct_sql('count(taxes)', 'count(*)')} AS pct_taxes
FROM secondary_rows
""", secondary_sql=SECONDARY_SQL)

SECONDARY_COVERAGE_BY_COUNTRY_SQL = q.over_stages(f"""
SELECT country, count(*) AS n_rows, count(gini) AS n_gini, count(taxes) AS n_taxes,
       {_pct_sql('count(gini)', 'count(*)')} AS pct_gini,
       {_pct_sql('count(taxes)', 'count(*)')} AS pct_taxes
FROM secondary_rows GROUP BY country
""", secondary_sql=SECONDARY_SQL)

GINI_COVERAGE_BY_COUNTRY_SQL = q.over_stages(f"""
SELECT country, count(*) AS n_rows, count(gini) AS n_gini,
       CASE WHEN count(gini) = count(*) THEN '{GINI_COMPLETE}'
            WHEN count(gini) > count(*) * 0.5 THEN '{GINI_PARTIAL}'
            ELSE '{GINI_SPARSE}' END AS completeness
FROM secondary_rows GROUP BY country
""", secondary_sql=SECONDARY_SQL)

YEAR_COVERAGE_SQL = q.over_stages("""
SELECT h.year::INTEGER AS year, h.n_primary, coalesce(d.n_secondary, 0) AS n_secondary
FROM (SELECT year, count(*) AS n_primary FROM primary_rows GROUP BY year) h
LEFT JOIN (SELECT year, count(*) AS n_secondary FROM secondary_rows GROUP BY year) d ON h.year = d.year
""", PRIMARY_SQL, SECONDARY_SQL)


def _top_industries_sql(year_filter: str, partition: str, k: int = 5) -> str:
    year_col = "year::INTEGER AS year, " if partition else ""
    part = f"PARTITION BY {partition} " if partition else ""
    return q.over_stages(f"""
WITH m AS (
    SELECT year, industry_name, {q.mean('avg_wage')} AS mean
    FROM primary_rows {year_filter} GROUP BY year, industry_name
), r AS (
    SELECT *, row_number() OVER ({part}ORDER BY mean DESC, industry_name) AS rnk FROM m
)
SELECT {year_col}rnk::INTEGER AS rank, industry_name, {q.rnd('mean', 2)} AS mean_wage
FROM r WHERE rnk <= {k}
""", PRIMARY_SQL)


def _top_foods_sql(year_filter: str, partition: str, k: int = 5) -> str:
    year_col = "year::INTEGER AS year, " if partition else ""
    part = f"PARTITION BY {partition} " if partition else ""
    return q.over_stages(f"""
WITH m AS (
    SELECT year, food_name, price_unit, {q.mean('price')} AS mean
    FROM primary_rows {year_filter} GROUP BY year, food_name, price_unit
), r AS (
    SELECT *, row_number() OVER ({part}ORDER BY mean DESC, food_name, price_unit) AS rnk FROM m
)
SELECT {year_col}rnk::INTEGER AS rank, food_name, price_unit, {q.rnd('mean', 2)} AS mean_price
FROM r WHERE rnk <= {k}
""", PRIMARY_SQL)


TOP_INDUSTRIES_LAST_YEAR_SQL = _top_industries_sql(f"WHERE year = {LAST_YEAR}", "")
TOP_FOODS_LAST_YEAR_SQL = _top_foods_sql(f"WHERE year = {LAST_YEAR}", "")
TOP_INDUSTRIES_EVERY_YEAR_SQL = _top_industries_sql("", "year")
TOP_FOODS_EVERY_YEAR_SQL = _top_foods_sql("", "year")

FOOD_PRICE_YOY_SQL = q.over_stages(f"""
WITH m AS (
    SELECT food_code, food_name, year, {q.mean('price')} AS mp
    FROM primary_rows
    WHERE price IS NOT NULL AND price > 0 AND year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}
    GROUP BY food_code, food_name, year
), l AS (
    SELECT *, lag(year) OVER (PARTITION BY food_code ORDER BY year) AS prev_year,
              lag(mp) OVER (PARTITION BY food_code ORDER BY year) AS prev
    FROM m
)
SELECT food_code, food_name, year::INTEGER AS year, {q.rnd('mp', 2)} AS mean_price,
       prev_year::INTEGER AS prev_year, {q.rnd(q.pct('mp', 'prev'), 2)} AS change_pct
FROM l
""", PRIMARY_SQL)

WAGE_YOY_SQL = q.over_stages(f"""
WITH m AS (
    SELECT industry_name, year, {q.mean('avg_wage')} AS w
    FROM primary_rows
    WHERE avg_wage IS NOT NULL AND avg_wage > 0 AND industry_name IS NOT NULL
    GROUP BY industry_name, year
), l AS (
    SELECT *, lag(year) OVER (PARTITION BY industry_name ORDER BY year) AS prev_year,
              lag(w) OVER (PARTITION BY industry_name ORDER BY year) AS prev
    FROM m
)
SELECT industry_name, year::INTEGER AS year, {q.rnd('w', 2)} AS wage, prev_year::INTEGER AS prev_year,
       {q.rnd(q.pct('w', 'prev'), 2)} AS change_pct
FROM l
""", PRIMARY_SQL)

PURCHASING_POWER_SERIES_SQL = q.over_stages(f"""
SELECT food_code, food_name, year::INTEGER AS year, count(*) AS n_industries,
       {q.rnd(q.mean('purchasing_power'), 2)} AS mean_power,
       min(purchasing_power) AS min_power, max(purchasing_power) AS max_power
FROM primary_rows
WHERE purchasing_power IS NOT NULL AND purchasing_power > 0
GROUP BY food_code, food_name, year
""", PRIMARY_SQL)

YEARLY_PURCHASING_POWER_SQL = q.over_stages(f"""
WITH m AS (
    SELECT year, count(*) AS n_pairs, {q.mean('purchasing_power')} AS k
    FROM primary_rows WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR} GROUP BY year
)
SELECT year::INTEGER AS year, n_pairs, {q.rnd('k', 2)} AS mean_power,
       {q.rnd(q.pct('k', 'lag(k) OVER (ORDER BY year)'), 2)} AS change_pct
FROM m
""", PRIMARY_SQL)

POWER_CHANGE_BY_INDUSTRY_FOOD_SQL = q.over_stages(f"""
WITH v AS (
    SELECT industry_name, food_code,
           max(CASE WHEN year = {FIRST_YEAR} THEN purchasing_power END) AS power_first,
           max(CASE WHEN year = {LAST_YEAR} THEN purchasing_power END) AS power_last,
           count(CASE WHEN year = {FIRST_YEAR} THEN 1 END) AS n0,
           count(CASE WHEN year = {LAST_YEAR} THEN 1 END) AS n1
    FROM primary_rows WHERE year IN ({FIRST_YEAR}, {LAST_YEAR})
    GROUP BY industry_name, food_code
)
SELECT industry_name, food_code, power_first, power_last,
       {q.rnd(q.pct('power_last', 'power_first'), 2)} AS change_pct
FROM v WHERE n0 > 0 AND n1 > 0
""", PRIMARY_SQL)

GDP_GROWTH_BY_COUNTRY_SQL = q.over_stages(f"""
WITH single AS (
    SELECT country, year, min(gdp) AS gdp, min(gdp_per_capita) AS gdp_per_capita
    FROM secondary_rows GROUP BY country, year HAVING count(*) = 1
), l AS (
    SELECT *, lag(gdp) OVER (PARTITION BY country ORDER BY year) AS prev FROM single
)
SELECT country, year::INTEGER AS year, gdp, gdp_per_capita, {q.rnd(q.pct('gdp', 'prev'), 2)} AS gdp_growth
FROM l
""", secondary_sql=SECONDARY_SQL)

SIZE_CLASS_BY_YEAR_SQL = q.over_stages("""
SELECT year::INTEGER AS year, size_class, count(DISTINCT country) AS n_countries, count(*) AS n_rows,
       sum(gdp) AS total_gdp
FROM secondary_rows GROUP BY year, size_class
""", secondary_sql=SECONDARY_SQL)

SECONDARY_DUPLICATE_COUNTRY_YEARS_SQL = q.over_stages("""
SELECT country, year::INTEGER AS year, count(*) AS n_rows, min(gdp) AS min_gdp, max(gdp) AS max_gdp
FROM secondary_rows GROUP BY country, year HAVING count(*) > 1
""", secondary_sql=SECONDARY_SQL)
