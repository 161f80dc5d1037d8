"""The European country-year macro table.

Countries of the European regions with a positive population are joined by
exact country text to the economy figures of the period with a positive GDP.
Identical result rows are kept once (the sources repeat rows); a
country-year with two different figures keeps both. Per-capita GDP is
rounded to 2 places half away from zero and the population gets a size band.

Scale: the country list is small and joined with a checked broadcast; the
de-duplication is one shuffle over the joined country-year rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.bands import SIZE_CLASS, SIZE_CLASS_DEFAULT, band
from basketlens.functions.numeric import round_half_up
from basketlens.operators.joins import join_dimension
from basketlens.settings import SecondaryParams

SECONDARY_COLUMNS = (
    "country",
    "capital_city",
    "region",
    "population",
    "year",
    "gdp",
    "gini",
    "taxes",
    "gdp_per_capita",
    "size_class",
)


def european_countries(countries: DataFrame, params: SecondaryParams = SecondaryParams()) -> DataFrame:
    """Countries of the European regions with a positive population."""
    return countries.where(
        F.col("region_in_world").isin(*params.regions) & (F.col("population") > 0)
    ).select(
        "country",
        "capital_city",
        F.col("region_in_world").alias("region"),
        "population",
    )


def period_economies(economies: DataFrame, params: SecondaryParams = SecondaryParams()) -> DataFrame:
    """Economy figures of the period with a positive GDP."""
    return economies.where(
        F.col("year").between(params.first_year, params.last_year)
        & F.col("gdp").isNotNull()
        & (F.col("gdp") > 0)
    ).select("country", "year", "gdp", "gini", "taxes")


def finish_secondary(joined: DataFrame) -> DataFrame:
    """Add per-capita GDP and size band to joined, de-duplicated rows."""
    return joined.select(
        "country",
        "capital_city",
        "region",
        "population",
        F.col("year").cast("int").alias("year"),
        "gdp",
        "gini",
        "taxes",
        round_half_up(F.col("gdp") / F.col("population"), 2).alias("gdp_per_capita"),
        band(F.col("population"), SIZE_CLASS, SIZE_CLASS_DEFAULT).alias("size_class"),
    )


def join_countries(economies_rows: DataFrame, european: DataFrame) -> DataFrame:
    """Economy rows joined to their European country (exact text)."""
    joined = join_dimension(economies_rows, european, "country")
    return joined.select(
        "country", "capital_city", "region", "population", "year", "gdp", "gini", "taxes"
    )


def build_secondary(
    countries: DataFrame, economies: DataFrame, params: SecondaryParams = SecondaryParams()
) -> DataFrame:
    """The macro table: one row per distinct European country-year figure set."""
    joined = join_countries(period_economies(economies, params), european_countries(countries, params))
    # Per-capita GDP and size band are functions of the other columns, so
    # de-duplicating before computing them gives the same rows.
    return finish_secondary(joined.distinct())


def _secondary_sql(first_year: int = 2006, last_year: int = 2018) -> str:
    return f"""
SELECT DISTINCT c.country, c.capital_city, c.region_in_world AS region, c.population,
       e.year::INTEGER AS year, e.gdp, e.gini, e.taxes,
       round((e.gdp / c.population)::DECIMAL(38,10), 2)::DECIMAL(18,2) AS gdp_per_capita,
       CASE WHEN c.population > 50000000 THEN 'VELKÁ'
            WHEN c.population > 10000000 THEN 'STŘEDNÍ'
            WHEN c.population > 1000000 THEN 'MALÁ'
            ELSE 'VELMI_MALÁ' END AS size_class
FROM countries c
JOIN economies e ON c.country = e.country
WHERE c.region_in_world IN ('Eastern Europe', 'Western Europe', 'Southern Europe',
                            'Central and Southeast Europe', 'Nordic Countries',
                            'Baltic Countries', 'British Isles')
  AND c.population > 0
  AND e.year BETWEEN {first_year} AND {last_year}
  AND e.gdp IS NOT NULL AND e.gdp > 0
"""


# Reference SQL (DuckDB, raw tables as views) of the macro table.
SECONDARY_SQL = _secondary_sql()
