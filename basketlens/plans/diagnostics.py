"""Quality reports over the raw tables.

They explain what the stage builds keep and drop: row filters (rejects with
the first rule broken), minimum-support shortfalls, codes no codebook
defines, repeated observations, coverage of years and columns.

Scale: the raw fact tables are aggregated to small groups (per year, per
code) before any codebook join; joins of raw rows with a codebook use a
size-checked broadcast. Reports that must look at every id (duplicate ids,
repeated observations) are one hash aggregation on those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.time import central_european_year, utc_year
from basketlens.operators.joins import join_dimension, maybe_broadcast
from basketlens.operators.profile import pct_of
from basketlens.operators.quality import duplicate_keys, first_failing_rule
from basketlens.plans.primary import price_groups, wage_groups
from basketlens.settings import PrimaryParams
from basketlens.sources.schemas import RAW_SCHEMAS


def _branch_known(payroll: DataFrame, branches: DataFrame) -> DataFrame:
    """Payroll rows with ``branch_known``: the trimmed code is in the codebook."""
    codes = branches.select(F.col("code").alias("_code")).distinct().withColumn("branch_known", F.lit(True))
    joined = payroll.join(
        maybe_broadcast(codes), F.rtrim(payroll["industry_branch_code"]) == F.col("_code"), "left"
    )
    return joined.drop("_code").withColumn("branch_known", F.coalesce(F.col("branch_known"), F.lit(False)))


def _category_known(price: DataFrame, categories: DataFrame) -> DataFrame:
    codes = categories.select(F.col("code").alias("_code")).distinct().withColumn("category_known", F.lit(True))
    joined = price.join(maybe_broadcast(codes), price["category_code"] == F.col("_code"), "left")
    return joined.drop("_code").withColumn("category_known", F.coalesce(F.col("category_known"), F.lit(False)))


def payroll_reject_reason(params: PrimaryParams = PrimaryParams()):
    """First failing wage-side rule of a payroll row (needs ``branch_known``)."""
    p = params
    return first_failing_rule(
        [
            ("VALUE_TYPE", F.col("value_type_code") != p.value_type),
            ("UNIT", F.col("unit_code") != p.unit),
            ("CALCULATION", F.col("calculation_code") != p.calculation),
            ("YEAR", ~F.col("payroll_year").between(p.first_year, p.last_year)),
            ("VALUE_NULL", F.col("value").isNull()),
            ("VALUE_NOT_POSITIVE", F.col("value") <= 0),
            ("BRANCH_NULL", F.col("industry_branch_code").isNull()),
            ("BRANCH_UNKNOWN", ~F.col("branch_known")),
        ]
    )


def price_reject_reason(params: PrimaryParams = PrimaryParams()):
    """First failing price-side rule of a price row (needs ``category_known``)."""
    year = utc_year("date_from")
    return first_failing_rule(
        [
            ("YEAR", ~year.between(params.first_year, params.last_year)),
            ("VALUE_NULL", F.col("value").isNull()),
            ("VALUE_NOT_POSITIVE", F.col("value") <= 0),
            ("CATEGORY_UNKNOWN", ~F.col("category_known")),
        ]
    )


def payroll_quarantine(payroll: DataFrame, branches: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """Rejected payroll rows with all input columns and ``reason``."""
    flagged = _branch_known(payroll, branches).withColumn("reason", payroll_reject_reason(params))
    return flagged.where(F.col("reason").isNotNull()).select(*payroll.columns, "reason")


def price_quarantine(price: DataFrame, categories: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """Rejected price rows with all input columns and ``reason``."""
    flagged = _category_known(price, categories).withColumn("reason", price_reject_reason(params))
    return flagged.where(F.col("reason").isNotNull()).select(*price.columns, "reason")


def split_price_rows(price: DataFrame, categories: DataFrame, params: PrimaryParams = PrimaryParams()):
    """(accepted rows, rejected rows with reason) of a price batch or stream."""
    flagged = _category_known(price, categories).withColumn("reason", price_reject_reason(params))
    accepted = flagged.where(F.col("reason").isNull()).select(*price.columns)
    rejected = flagged.where(F.col("reason").isNotNull()).select(*price.columns, "reason")
    return accepted, rejected


def raw_year_coverage(
    payroll: DataFrame,
    branches: DataFrame,
    price: DataFrame,
    categories: DataFrame,
    params: PrimaryParams = PrimaryParams(),
) -> DataFrame:
    """Per year: raw payroll and price rows, and those passing the row filters."""
    p = params
    pay_ok = (
        (F.col("value_type_code") == p.value_type)
        & (F.col("unit_code") == p.unit)
        & (F.col("calculation_code") == p.calculation)
        & F.col("payroll_year").between(p.first_year, p.last_year)
        & F.col("value").isNotNull()
        & (F.col("value") > 0)
        & F.col("industry_branch_code").isNotNull()
    )
    pay_groups = payroll.groupBy(
        F.col("payroll_year").alias("year"), F.rtrim("industry_branch_code").alias("code")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(pay_ok).alias("n_ok"))
    known_branch = branches.select(F.col("code"), F.lit(True).alias("known")).distinct()
    pay = (
        join_dimension(pay_groups, known_branch, "code", "left")
        .groupBy("year")
        .agg(
            F.sum("n").alias("payroll_rows"),
            F.sum(F.when(F.col("known"), F.col("n_ok")).otherwise(F.lit(0))).alias("payroll_kept"),
        )
    )
    price_ok = (
        utc_year("date_from").between(p.first_year, p.last_year) & F.col("value").isNotNull() & (F.col("value") > 0)
    )
    pr_groups = price.groupBy(utc_year("date_from").alias("year"), F.col("category_code").alias("code")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(price_ok).alias("n_ok")
    )
    known_food = categories.select(F.col("code"), F.lit(True).alias("known")).distinct()
    pr = (
        join_dimension(pr_groups, known_food, "code", "left")
        .groupBy("year")
        .agg(
            F.sum("n").alias("price_rows"),
            F.sum(F.when(F.col("known"), F.col("n_ok")).otherwise(F.lit(0))).alias("price_kept"),
        )
    )
    out = pay.join(pr, "year", "full")
    return out.select(
        F.col("year").cast("int").alias("year"),
        F.coalesce("payroll_rows", F.lit(0)).cast("long").alias("payroll_rows"),
        F.coalesce("price_rows", F.lit(0)).cast("long").alias("price_rows"),
        F.coalesce("payroll_kept", F.lit(0)).cast("long").alias("payroll_kept"),
        F.coalesce("price_kept", F.lit(0)).cast("long").alias("price_kept"),
    )


def raw_null_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, non-null values and non-null percent."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]
        )
        stack = ", ".join(f"'{c}', c{i}" for i, c in enumerate(df.columns))
        long_form = counts.selectExpr("n_rows", f"stack({len(df.columns)}, {stack}) AS (column_name, n_values)")
        parts.append(long_form.select(F.lit(name).alias("table_name"), "column_name", "n_rows", "n_values"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "table_name",
        "column_name",
        F.col("n_rows").cast("long"),
        F.col("n_values").cast("long"),
        pct_of(F.col("n_values"), F.col("n_rows")).alias("pct"),
    )


def support_shortfalls(
    payroll: DataFrame,
    branches: DataFrame,
    price: DataFrame,
    categories: DataFrame,
    params: PrimaryParams = PrimaryParams(),
) -> DataFrame:
    """Wage and price groups that the fact-table build drops for too few rows."""
    wages = wage_groups(payroll, branches, params).where(F.col("n_rows") < params.min_wage_rows)
    prices = price_groups(price, categories, params).where(F.col("n_rows") < params.min_price_rows)
    w = wages.select(
        F.lit("WAGE").alias("side"), F.col("branch_code").alias("code"), F.col("year").cast("int"), "n_rows"
    )
    p = prices.select(
        F.lit("PRICE").alias("side"), F.col("food_code").cast("string").alias("code"), F.col("year").cast("int"), "n_rows"
    )
    return w.unionByName(p)


def payroll_code_combinations(
    payroll: DataFrame, value_types: DataFrame, units: DataFrame, calculations: DataFrame
) -> DataFrame:
    """Code combinations present in payroll with names, rows and non-null values."""
    combos = payroll.groupBy("value_type_code", "unit_code", "calculation_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("value").alias("n_values")
    )
    vt = value_types.select(F.col("code").alias("value_type_code"), F.col("name").alias("value_type_name"))
    un = units.select(F.col("code").alias("unit_code"), F.col("name").alias("unit_name"))
    ca = calculations.select(F.col("code").alias("calculation_code"), F.col("name").alias("calculation_name"))
    out = join_dimension(combos, vt, "value_type_code", "left")
    out = join_dimension(out, un, "unit_code", "left")
    out = join_dimension(out, ca, "calculation_code", "left")
    return out.select(
        "value_type_code",
        "unit_code",
        "calculation_code",
        "value_type_name",
        "unit_name",
        "calculation_name",
        "n_rows",
        "n_values",
    )


def economies_duplicate_keys(economies: DataFrame) -> DataFrame:
    """Country-years present more than once, with rows and distinct versions.

    Whole rows are grouped first (NULL equals NULL), then counted per key.
    """
    versions = economies.groupBy(*economies.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy("country", "year").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_key.where(F.col("n_rows") > 1).select(
        "country", F.col("year").cast("int"), F.col("n_rows").cast("long"), F.col("n_versions").cast("long")
    )


def price_duplicate_ids(price: DataFrame) -> DataFrame:
    """Price ids present in more than one row, with their row counts."""
    return duplicate_keys(price.select("id"), ["id"]).select("id", "n_rows")


PAYROLL_OBSERVATION_COLUMNS = (
    "value",
    "value_type_code",
    "unit_code",
    "calculation_code",
    "industry_branch_code",
    "payroll_year",
    "payroll_quarter",
)


def payroll_repeated_observations(payroll: DataFrame) -> DataFrame:
    """Observations reported more than once (under different ids)."""
    out = duplicate_keys(payroll, list(PAYROLL_OBSERVATION_COLUMNS), [F.min("id").alias("min_id")])
    return out.select(*PAYROLL_OBSERVATION_COLUMNS, "n_rows", "min_id")


def unknown_codes(
    payroll: DataFrame,
    branches: DataFrame,
    units: DataFrame,
    value_types: DataFrame,
    calculations: DataFrame,
    price: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Non-null fact codes that no codebook defines, with fact row counts.

    Payroll rows are first counted per combination of all four codes, in one scan;
    the few combinations then serve every code column.
    """
    codes = ["industry_branch_code", "unit_code", "value_type_code", "calculation_code"]
    combinations = payroll.groupBy(*codes).agg(F.count(F.lit(1)).alias("n"))
    prices = price.groupBy("category_code").agg(F.count(F.lit(1)).alias("n"))

    def missing(fact: DataFrame, code: F.Column, column: str, book: DataFrame) -> DataFrame:
        counts = fact.where(code.isNotNull()).groupBy(code.alias("code")).agg(F.sum("n").alias("n_rows"))
        known = book.select(F.col("code").cast(counts.schema["code"].dataType).alias("code")).distinct()
        left = counts.join(maybe_broadcast(known), "code", "left_anti")
        return left.select(F.lit(column).alias("column"), F.col("code").cast("string").alias("code"), "n_rows")

    parts = [
        missing(combinations, F.rtrim("industry_branch_code"), "industry_branch_code", branches),
        missing(combinations, F.col("unit_code"), "unit_code", units),
        missing(combinations, F.col("value_type_code"), "value_type_code", value_types),
        missing(combinations, F.col("calculation_code"), "calculation_code", calculations),
        missing(prices, F.col("category_code"), "category_code", categories),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def branch_code_variants(payroll: DataFrame) -> DataFrame:
    """Stored branch codes that carry trailing blanks, with row counts."""
    rows = payroll.where(
        F.col("industry_branch_code").isNotNull()
        & (F.col("industry_branch_code") != F.rtrim("industry_branch_code"))
    )
    return rows.groupBy(F.col("industry_branch_code").alias("stored_code")).agg(
        F.count(F.lit(1)).alias("n_rows")
    ).select("stored_code", F.rtrim("stored_code").alias("code"), "n_rows")


def unmatched_economy_countries(countries: DataFrame, economies: DataFrame) -> DataFrame:
    """Economy country names equal to no country of the list (exact text)."""
    per_country = economies.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    names = countries.select("country").distinct()
    return per_country.join(maybe_broadcast(names), "country", "left_anti").select(
        "country", "n_rows", F.col("first_year").cast("int"), F.col("last_year").cast("int")
    )


def country_year_gaps(economies: DataFrame) -> DataFrame:
    """Per economy country: span of years, years present and missing, rows, usable GDP rows."""
    years = economies.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("gdp").isNotNull() & (F.col("gdp") > 0)).alias("g")
    )
    agg = years.groupBy("country").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.sum("n").alias("n_rows"),
        F.sum("g").alias("n_gdp"),
    )
    return agg.select(
        "country",
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
        F.col("n_years").cast("long"),
        (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("long").alias("n_missing"),
        F.col("n_rows").cast("long"),
        F.col("n_gdp").cast("long"),
    )


def price_year_boundary_rows(price: DataFrame) -> DataFrame:
    """Price rows whose week start falls in another year in local time than in UTC."""
    years = price.select("id", utc_year("date_from").alias("utc_year"), central_european_year("date_from").alias("local_year"))
    return years.where(F.col("utc_year") != F.col("local_year"))


def price_distinct_counts_approx(price: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC year: rows, and approximate distinct ids, foods and regions.

    One scan: rows are first reduced per (year, food, region) to a count and
    a mergeable HyperLogLog sketch of the ids; the sketches are then merged
    per year. Foods and regions are counted exactly from those groups.
    """
    groups = price.groupBy(
        utc_year("date_from").alias("year"), F.col("category_code"), F.col("region_code")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg(F.col("id"), lg_config_k).alias("ids"),
    )
    per_year = groups.groupBy("year").agg(
        F.sum("n").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("n_ids"),
        F.count_distinct("category_code").alias("n_foods"),
        F.count_distinct("region_code").alias("n_regions"),
    )
    return per_year.select(
        F.col("year").cast(T.IntegerType()),
        F.col("n_rows").cast("long"),
        F.col("n_ids").cast("long"),
        F.col("n_foods").cast("long"),
        F.col("n_regions").cast("long"),
    )


# -- reference SQL (DuckDB over the raw tables) -------------------------------

_UTC_YEAR = "year(date_from AT TIME ZONE 'UTC')"
_WAGE_ROW_OK = (
    "value_type_code = 5958 AND unit_code = 200 AND calculation_code = 200 "
    "AND payroll_year BETWEEN 2006 AND 2018 AND value IS NOT NULL AND value > 0 "
    "AND industry_branch_code IS NOT NULL"
)
_PRICE_ROW_OK = f"{_UTC_YEAR} BETWEEN 2006 AND 2018 AND value IS NOT NULL AND value > 0"

RAW_YEAR_COVERAGE_SQL = f"""
WITH pay AS (
    SELECT payroll_year AS year, count(*) AS payroll_rows,
           count(CASE WHEN {_WAGE_ROW_OK}
                       AND rtrim(industry_branch_code) IN (SELECT code FROM payroll_branch) THEN 1 END) AS payroll_kept
    FROM payroll GROUP BY payroll_year
), pr AS (
    SELECT {_UTC_YEAR} AS year, count(*) AS price_rows,
           count(CASE WHEN {_PRICE_ROW_OK}
                       AND category_code IN (SELECT code FROM price_category) THEN 1 END) AS price_kept
    FROM price GROUP BY {_UTC_YEAR}
)
SELECT coalesce(pay.year, pr.year)::INTEGER AS year,
       coalesce(payroll_rows, 0) AS payroll_rows, coalesce(price_rows, 0) AS price_rows,
       coalesce(payroll_kept, 0) AS payroll_kept, coalesce(price_kept, 0) AS price_kept
FROM pay FULL JOIN pr ON pay.year = pr.year
"""

RAW_NULL_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
    f"count({column}) AS n_values, "
    f"CASE WHEN count(*) > 0 THEN round((count({column}) * 100.0 / count(*))::DECIMAL(38,10), 1)::DECIMAL(18,1) END AS pct "
    f"FROM {table}"
    for table in ("payroll", "price", "countries", "economies")
    for column in RAW_SCHEMAS[table].fieldNames()
)

SUPPORT_SHORTFALLS_SQL = f"""
SELECT 'WAGE' AS side, rtrim(industry_branch_code) AS code, payroll_year::INTEGER AS year, count(*) AS n_rows
FROM payroll
WHERE {_WAGE_ROW_OK} AND rtrim(industry_branch_code) IN (SELECT code FROM payroll_branch)
GROUP BY rtrim(industry_branch_code), payroll_year HAVING count(*) < 2
UNION ALL
SELECT 'PRICE' AS side, category_code::VARCHAR AS code, {_UTC_YEAR}::INTEGER AS year, count(*) AS n_rows
FROM price
WHERE {_PRICE_ROW_OK} AND category_code IN (SELECT code FROM price_category)
GROUP BY category_code, {_UTC_YEAR} HAVING count(*) < 3
"""

PAYROLL_CODE_COMBINATIONS_SQL = """
SELECT p.value_type_code, p.unit_code, p.calculation_code,
       vt.name AS value_type_name, u.name AS unit_name, c.name AS calculation_name,
       count(*) AS n_rows, count(p.value) AS n_values
FROM payroll p
LEFT JOIN payroll_value_type vt ON p.value_type_code = vt.code
LEFT JOIN payroll_unit u ON p.unit_code = u.code
LEFT JOIN payroll_calculation c ON p.calculation_code = c.code
GROUP BY 1, 2, 3, 4, 5, 6
"""

ECONOMIES_DUPLICATE_KEYS_SQL = """
WITH versions AS (
    SELECT country, year, gdp, population, gini, taxes, count(*) AS n
    FROM economies GROUP BY ALL
)
SELECT country, year::INTEGER AS year, sum(n)::BIGINT AS n_rows, count(*) AS n_versions
FROM versions GROUP BY country, year HAVING sum(n) > 1
"""

PRICE_DUPLICATE_IDS_SQL = "SELECT id, count(*) AS n_rows FROM price GROUP BY id HAVING count(*) > 1"

PAYROLL_REPEATED_OBSERVATIONS_SQL = """
SELECT value, value_type_code, unit_code, calculation_code, industry_branch_code, payroll_year, payroll_quarter,
       count(*) AS n_rows, min(id) AS min_id
FROM payroll GROUP BY ALL HAVING count(*) > 1
"""

PAYROLL_REJECTS_SQL = """
SELECT id, CASE
    WHEN value_type_code <> 5958 THEN 'VALUE_TYPE'
    WHEN unit_code <> 200 THEN 'UNIT'
    WHEN calculation_code <> 200 THEN 'CALCULATION'
    WHEN payroll_year NOT BETWEEN 2006 AND 2018 THEN 'YEAR'
    WHEN value IS NULL THEN 'VALUE_NULL'
    WHEN value <= 0 THEN 'VALUE_NOT_POSITIVE'
    WHEN industry_branch_code IS NULL THEN 'BRANCH_NULL'
    WHEN rtrim(industry_branch_code) NOT IN (SELECT code FROM payroll_branch) THEN 'BRANCH_UNKNOWN'
  END AS reason
FROM payroll
WHERE reason IS NOT NULL
"""

PRICE_REJECTS_SQL = f"""
SELECT id, CASE
    WHEN {_UTC_YEAR} NOT BETWEEN 2006 AND 2018 THEN 'YEAR'
    WHEN value IS NULL THEN 'VALUE_NULL'
    WHEN value <= 0 THEN 'VALUE_NOT_POSITIVE'
    WHEN category_code NOT IN (SELECT code FROM price_category) THEN 'CATEGORY_UNKNOWN'
  END AS reason
FROM price
WHERE reason IS NOT NULL
"""

UNKNOWN_CODES_SQL = """
SELECT 'industry_branch_code' AS "column", rtrim(industry_branch_code) AS code, count(*) AS n_rows
FROM payroll WHERE industry_branch_code IS NOT NULL
  AND rtrim(industry_branch_code) NOT IN (SELECT code FROM payroll_branch)
GROUP BY 2
UNION ALL
SELECT 'unit_code', unit_code::VARCHAR, count(*) FROM payroll
WHERE unit_code IS NOT NULL AND unit_code NOT IN (SELECT code FROM payroll_unit) GROUP BY 2
UNION ALL
SELECT 'value_type_code', value_type_code::VARCHAR, count(*) FROM payroll
WHERE value_type_code IS NOT NULL AND value_type_code NOT IN (SELECT code FROM payroll_value_type) GROUP BY 2
UNION ALL
SELECT 'calculation_code', calculation_code::VARCHAR, count(*) FROM payroll
WHERE calculation_code IS NOT NULL AND calculation_code NOT IN (SELECT code FROM payroll_calculation) GROUP BY 2
UNION ALL
SELECT 'category_code', category_code::VARCHAR, count(*) FROM price
WHERE category_code IS NOT NULL AND category_code NOT IN (SELECT code FROM price_category) GROUP BY 2
"""

BRANCH_CODE_VARIANTS_SQL = """
SELECT industry_branch_code AS stored_code, rtrim(industry_branch_code) AS code, count(*) AS n_rows
FROM payroll
WHERE industry_branch_code IS NOT NULL AND industry_branch_code <> rtrim(industry_branch_code)
GROUP BY 1, 2
"""

UNMATCHED_ECONOMY_COUNTRIES_SQL = """
SELECT country, count(*) AS n_rows, min(year)::INTEGER AS first_year, max(year)::INTEGER AS last_year
FROM economies
WHERE country NOT IN (SELECT country FROM countries)
GROUP BY country
"""

COUNTRY_YEAR_GAPS_SQL = """
SELECT country, min(year)::INTEGER AS first_year, max(year)::INTEGER AS last_year,
       count(DISTINCT year) AS n_years,
       (max(year) - min(year) + 1 - count(DISTINCT year))::BIGINT AS n_missing,
       count(*) AS n_rows, count(CASE WHEN gdp IS NOT NULL AND gdp > 0 THEN 1 END) AS n_gdp
FROM economies GROUP BY country
"""

PRICE_YEAR_BOUNDARY_ROWS_SQL = f"""
SELECT id, {_UTC_YEAR}::INTEGER AS utc_year, year(date_from AT TIME ZONE 'Europe/Prague')::INTEGER AS local_year
FROM price
WHERE {_UTC_YEAR} <> year(date_from AT TIME ZONE 'Europe/Prague')
"""
