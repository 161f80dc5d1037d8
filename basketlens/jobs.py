"""Job entry points: each takes a session and a folder of raw tables.

Jobs about the raw data read the raw tables with their declared schemas.
Results and reports read the stored stage tables; these are built first where
they are missing or their raw tables have changed (see
``basketlens.plans.refresh``). Jobs that produce stage or result tables write them
to the table store (see ``basketlens.sources.store``) under the session's warehouse
folder and return the table as written.

The warehouse folder is ``spark.basketlens.warehouse`` when set, otherwise a
folder inside ``spark.checkpoint.dir``; each raw folder gets its own
sub-folder so that tables built from different inputs never mix.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans import affordability, codebooks, comparisons, diagnostics, prices, primary, reports, results, secondary
from basketlens.plans.exports import export_reports
from basketlens.plans.incremental import PRIMARY_TABLE, SECONDARY_TABLE
from basketlens.plans.refresh import RESULTS, StoredTables, refresh_stale
from basketlens.session import path_join, warehouse_root
from basketlens.settings import LAST_YEAR, PrimaryParams, SecondaryParams
from basketlens.sources.raw import RawTables, schema_report
from basketlens.sources.store import TableStore


def store_for(spark: SparkSession, raw_dir: str) -> TableStore:
    """The table store that holds tables built from ``raw_dir``."""
    digest = hashlib.sha1(raw_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    tail = raw_dir.rstrip("/").rsplit("/", 1)[-1] or "raw"
    return TableStore(spark, path_join(warehouse_root(spark), f"{tail}-{digest}"))


def primary_frame(spark: SparkSession, raw_dir: str, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """The fact table computed from the raw tables (not written)."""
    raw = RawTables(spark, raw_dir)
    return primary.build_primary(
        raw.payroll(), raw.payroll_branch(), raw.payroll_unit(), raw.price(), raw.price_category(), params
    )


def secondary_frame(spark: SparkSession, raw_dir: str, params: SecondaryParams = SecondaryParams()) -> DataFrame:
    """The macro table computed from the raw tables (not written)."""
    raw = RawTables(spark, raw_dir)
    return secondary.build_secondary(raw.countries(), raw.economies(), params)


def stored_tables(spark: SparkSession, raw_dir: str) -> StoredTables:
    """Stage and result tables of ``raw_dir``, kept up to date with its files."""
    return StoredTables(RawTables(spark, raw_dir), store_for(spark, raw_dir))


def _write_and_read(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    store.write(name, df)
    return store.read(name)


# -- stage tables -------------------------------------------------------------

def build_primary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the wage-by-food fact table (partitioned by year)."""
    tables = stored_tables(spark, raw_dir)
    tables.build_primary()
    return tables.store.read(PRIMARY_TABLE)


def fold_into_primary(
    spark: SparkSession, raw_dir: str, payroll_batch: DataFrame, price_batch: DataFrame, batch_id: str | None = None
) -> DataFrame:
    """Fold new payroll and price rows into the fact table that ``build_primary`` stored; return it."""
    tables = stored_tables(spark, raw_dir)
    tables.maintainer().fold(payroll_batch, price_batch, batch_id)
    return tables.store.read(PRIMARY_TABLE)


def build_primary_custom(
    spark: SparkSession,
    raw_dir: str,
    first_year: int = 2008,
    last_year: int = 2016,
    min_wage_rows: int = 3,
    min_price_rows: int = 4,
) -> DataFrame:
    """Build and store the fact table for a chosen span and minimum group sizes."""
    params = PrimaryParams(first_year, last_year, min_wage_rows, min_price_rows)
    tables = stored_tables(spark, raw_dir)
    tables.build_primary(params)
    return tables.primary(params)


def build_secondary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the European macro table (partitioned by year)."""
    tables = stored_tables(spark, raw_dir)
    tables.build_secondary()
    return tables.store.read(SECONDARY_TABLE)


def wage_yearly_means(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Supported yearly mean wage per industry branch."""
    raw = RawTables(spark, raw_dir)
    return primary.wage_yearly_means(raw.payroll(), raw.payroll_branch(), raw.payroll_unit()).drop("mean")


def food_price_yearly_means(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Supported yearly mean price per food."""
    raw = RawTables(spark, raw_dir)
    return primary.food_price_yearly_means(raw.price(), raw.price_category()).drop("mean")


# -- result tables ------------------------------------------------------------

def _result(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    tables = stored_tables(spark, raw_dir)
    tables.build_result(name)
    return tables.store.read(name)


def wage_change_by_industry(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First-versus-last wage change per industry with trend; stored as a result table."""
    return _result(spark, raw_dir, "wage_change_by_industry")


def purchasing_power_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchasing power change of milk and bread with trend; stored as a result table."""
    return _result(spark, raw_dir, "purchasing_power_change")


def food_inflation_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Foods ranked by mean yearly price change with inflation band; stored."""
    return _result(spark, raw_dir, "food_inflation_ranking")


def price_wage_growth_gap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly price-minus-wage growth gap with living-standard band; stored."""
    return _result(spark, raw_dir, "price_wage_growth_gap")


def gdp_wage_price_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Home-country GDP next to mean wage and price, with yearly growth; stored."""
    return _result(spark, raw_dir, "gdp_wage_price_growth")


def gdp_comovement_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-row GDP co-movement summary; stored as a result table."""
    return _result(spark, raw_dir, "gdp_comovement_summary")


# -- parameterised variants ---------------------------------------------------

def _stages(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = stored_tables(spark, raw_dir)
    return tables.primary(), tables.secondary()


def wage_change_custom_years(spark: SparkSession, raw_dir: str, first_year: int = 2008, last_year: int = 2016) -> DataFrame:
    """First-versus-last wage change per industry for a chosen pair of years."""
    if not first_year < last_year:
        raise ValueError("first_year must be before last_year")
    return results.wage_change(stored_tables(spark, raw_dir).primary(), first_year, last_year)


def inflation_ranking_custom_period(
    spark: SparkSession, raw_dir: str, first_year: int = 2008, last_year: int = 2016, min_changes: int = 4
) -> DataFrame:
    """Food inflation ranking over a chosen span with a chosen minimum of changes."""
    return results.food_inflation(stored_tables(spark, raw_dir).primary(), first_year, last_year, min_changes)


def gdp_comovement_custom_threshold(spark: SparkSession, raw_dir: str, threshold: float = 3) -> DataFrame:
    """GDP co-movement summary with a chosen strong-growth threshold."""
    return results.gdp_comovement(*_stages(spark, raw_dir), threshold=threshold)


def gdp_comovement_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """GDP co-movement summary for every country of the macro table, one row per country."""
    return results.gdp_comovement_by_country(*_stages(spark, raw_dir))


def price_wage_growth_gap_custom_period(
    spark: SparkSession, raw_dir: str, first_year: int = 2008, last_year: int = 2016
) -> DataFrame:
    """Price-minus-wage growth gap with living-standard band over a chosen span."""
    return results.price_wage_growth_gap(stored_tables(spark, raw_dir).primary(), first_year, last_year)


def power_change_custom_years(
    spark: SparkSession, raw_dir: str, first_year: int = 2008, last_year: int = 2016
) -> DataFrame:
    """Purchasing-power change of milk and bread between two chosen years, with trend."""
    if not first_year < last_year:
        raise ValueError("first_year must be before last_year")
    return results.power_change(stored_tables(spark, raw_dir).primary(), first_year=first_year, last_year=last_year)


def regional_price_means(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Supported yearly mean price per reporting region and food (NULL region = national)."""
    raw = RawTables(spark, raw_dir)
    return primary.regional_price_means(raw.price(), raw.price_category())


def first_european_country(secondary_df: DataFrame) -> str | None:
    """First country of the macro table in binary text order."""
    row = secondary_df.select("country").orderBy(F.encode("country", "UTF-8")).limit(1).first()
    return None if row is None else row.country


def gdp_wage_price_growth_custom_country(spark: SparkSession, raw_dir: str, country: str | None = None) -> DataFrame:
    """GDP growth of a chosen European country next to home wage and price growth.

    Without ``country`` the first country of the macro table (binary order)
    is used.
    """
    fact, macro = _stages(spark, raw_dir)
    chosen = country if country is not None else first_european_country(macro)
    return results.gdp_wage_price_growth(fact, macro, chosen if chosen is not None else "")


def purchasing_power_endpoints(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean price and purchasing power of milk and bread in the first and last year."""
    return results.purchasing_power_endpoints(stored_tables(spark, raw_dir).primary())


def power_change_all_foods(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchasing power change with trend for every food."""
    return results.power_change(stored_tables(spark, raw_dir).primary(), foods=None)


def power_change_by_industry_food(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Purchasing power change per industry and food between the first and last year."""
    return reports.power_change_by_industry_food(stored_tables(spark, raw_dir).primary())


# -- reports over the stage tables ------------------------------------------

def primary_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.primary_profile(stored_tables(spark, raw_dir).primary())


def primary_profile_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.primary_profile_approx(stored_tables(spark, raw_dir).primary())


def secondary_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.secondary_profile(stored_tables(spark, raw_dir).secondary())


def secondary_profile_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.secondary_profile_approx(stored_tables(spark, raw_dir).secondary())


def secondary_null_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.secondary_null_coverage(stored_tables(spark, raw_dir).secondary())


def secondary_coverage_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.secondary_coverage_by_country(stored_tables(spark, raw_dir).secondary())


def gini_coverage_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.gini_coverage_by_country(stored_tables(spark, raw_dir).secondary())


def year_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.year_coverage(*_stages(spark, raw_dir))


def top_industries_by_wage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_industries(stored_tables(spark, raw_dir).primary())


def top_foods_by_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_foods(stored_tables(spark, raw_dir).primary())


def top_industries_every_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_industries_every_year(stored_tables(spark, raw_dir).primary())


def top_foods_every_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_foods_every_year(stored_tables(spark, raw_dir).primary())


def food_price_yoy(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.food_price_yoy(stored_tables(spark, raw_dir).primary())


def wage_yoy_by_industry(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.wage_yoy_by_industry(stored_tables(spark, raw_dir).primary())


def purchasing_power_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.purchasing_power_series(stored_tables(spark, raw_dir).primary())


def yearly_purchasing_power(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.yearly_purchasing_power(stored_tables(spark, raw_dir).primary())


def gdp_growth_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.gdp_growth_by_country(stored_tables(spark, raw_dir).secondary())


def size_class_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.size_class_by_year(stored_tables(spark, raw_dir).secondary())


def secondary_duplicate_country_years(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.secondary_duplicate_country_years(stored_tables(spark, raw_dir).secondary())


# -- prices in detail -----------------------------------------------------------

def price_outliers(spark: SparkSession, raw_dir: str, ranges: float = prices.OUTLIER_RANGES) -> DataFrame:
    """Prices far outside the quartiles of their food and year."""
    raw = RawTables(spark, raw_dir)
    return prices.price_outliers(raw.price(), raw.price_category(), ranges)


def comparable_unit_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly food prices per kilogram, litre or piece, with ranks."""
    raw = RawTables(spark, raw_dir)
    return prices.comparable_unit_prices(raw.price(), raw.price_category())


def food_price_seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How dear each food usually is in each calendar month, apart from the trend."""
    raw = RawTables(spark, raw_dir)
    return prices.food_price_seasonality(raw.price(), raw.price_category())


def national_price_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """National yearly food prices next to the mean of the regional ones."""
    raw = RawTables(spark, raw_dir)
    return prices.national_price_check(raw.price(), raw.price_category())


def price_shock_episodes(spark: SparkSession, raw_dir: str, threshold: float = prices.SHOCK_GROWTH) -> DataFrame:
    """Stretches of weeks in which a food costs far more than a year before."""
    raw = RawTables(spark, raw_dir)
    return prices.price_shock_episodes(raw.price(), raw.price_category(), threshold)


# -- affordability over time and in comparison -----------------------------------

def affordability_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chained yearly price and wage indexes over what neighbouring years share."""
    return affordability.affordability_index(stored_tables(spark, raw_dir).primary())


def affordability_forecast(spark: SparkSession, raw_dir: str, ahead: int = 2) -> DataFrame:
    """Wages, prices and purchasing power ``ahead`` years past the period, next to the observed ones."""
    params = PrimaryParams(last_year=LAST_YEAR + ahead)
    return affordability.affordability_forecast(stored_tables(spark, raw_dir).primary(params), ahead=ahead)


def wage_growth_decomposition(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Yearly change in the mean wage, split into pay and staff effects."""
    raw = RawTables(spark, raw_dir)
    return affordability.wage_growth_decomposition(raw.payroll(), raw.payroll_branch(), raw.payroll_unit())


def regional_purchasing_power(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What a region's yearly mean wage buys at its own prices."""
    raw = RawTables(spark, raw_dir)
    return comparisons.regional_purchasing_power(raw.payroll_regional(), raw.price(), raw.price_category())


def regional_source_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Wage and price rows per region and year, regions known to one source only included."""
    raw = RawTables(spark, raw_dir)
    return comparisons.regional_source_coverage(raw.payroll_regional(), raw.price())


def european_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ranks of the European countries in per-capita GDP, gini and taxes, year by year."""
    return comparisons.european_comparison(stored_tables(spark, raw_dir).secondary())


def gdp_time_shift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Correlation of GDP growth with wage and price growth of the same and the next year."""
    return comparisons.gdp_time_shift(stored_tables(spark, raw_dir).result("gdp_wage_price_growth"))


def key_results_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The answers to the five research questions; stored as a result table."""
    tables = stored_tables(spark, raw_dir)
    answers = comparisons.key_results({name: tables.result(name) for name in RESULTS})
    return _write_and_read(tables.store, "key_results_summary", answers)


def export_result_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the result tables as ordered text files; one row per line of each report."""
    return export_reports(stored_tables(spark, raw_dir))


# -- codebooks ----------------------------------------------------------------

def codebook_branches(spark: SparkSession, raw_dir: str) -> DataFrame:
    return codebooks.labelled(RawTables(spark, raw_dir).payroll_branch(), codebooks.BRANCH_LABEL)


def codebook_value_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    return codebooks.labelled(RawTables(spark, raw_dir).payroll_value_type(), codebooks.VALUE_TYPE_LABEL)


def codebook_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    return codebooks.labelled(RawTables(spark, raw_dir).payroll_unit(), codebooks.UNIT_LABEL)


def codebook_food_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return codebooks.labelled(
        RawTables(spark, raw_dir).price_category(), codebooks.FOOD_CATEGORY_LABEL, ("code", "name", "price_unit")
    )


# -- raw-table diagnostics ----------------------------------------------------

def validate_raw_schemas(spark: SparkSession, raw_dir: str) -> DataFrame:
    return schema_report(spark, RawTables(spark, raw_dir))


def raw_year_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return diagnostics.raw_year_coverage(raw.payroll(), raw.payroll_branch(), raw.price(), raw.price_category())


def raw_null_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return diagnostics.raw_null_coverage(
        {"payroll": raw.payroll(), "price": raw.price(), "countries": raw.countries(), "economies": raw.economies()}
    )


def support_shortfalls(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return diagnostics.support_shortfalls(raw.payroll(), raw.payroll_branch(), raw.price(), raw.price_category())


def payroll_code_combinations(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return diagnostics.payroll_code_combinations(
        raw.payroll(), raw.payroll_value_type(), raw.payroll_unit(), raw.payroll_calculation()
    )


def economies_duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.economies_duplicate_keys(RawTables(spark, raw_dir).economies())


def price_duplicate_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.price_duplicate_ids(RawTables(spark, raw_dir).price())


def payroll_repeated_observations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.payroll_repeated_observations(RawTables(spark, raw_dir).payroll())


def payroll_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine rejected payroll rows (stored with all columns); returns id and reason."""
    raw = RawTables(spark, raw_dir)
    quarantine = diagnostics.payroll_quarantine(raw.payroll(), raw.payroll_branch())
    stored = _write_and_read(store_for(spark, raw_dir), "payroll_quarantine", quarantine)
    return stored.select("id", "reason")


def price_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine rejected price rows (stored with all columns); returns id and reason."""
    raw = RawTables(spark, raw_dir)
    quarantine = diagnostics.price_quarantine(raw.price(), raw.price_category())
    stored = _write_and_read(store_for(spark, raw_dir), "price_quarantine", quarantine)
    return stored.select("id", "reason")


def unknown_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return diagnostics.unknown_codes(
        raw.payroll(),
        raw.payroll_branch(),
        raw.payroll_unit(),
        raw.payroll_value_type(),
        raw.payroll_calculation(),
        raw.price(),
        raw.price_category(),
    )


def branch_code_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.branch_code_variants(RawTables(spark, raw_dir).payroll())


def unmatched_economy_countries(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    return diagnostics.unmatched_economy_countries(raw.countries(), raw.economies())


def country_year_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.country_year_gaps(RawTables(spark, raw_dir).economies())


def price_year_boundary_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.price_year_boundary_rows(RawTables(spark, raw_dir).price())


def price_distinct_counts_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.price_distinct_counts_approx(RawTables(spark, raw_dir).price())


# -- orchestration ------------------------------------------------------------

def refresh_all_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bring both stage tables and all six result tables up to date; row count per table."""
    return refresh_stale_results(spark, raw_dir).select("table_name", "n_rows")


def refresh_stale_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """As ``refresh_all_results``, and whether each table had to be rebuilt."""
    return refresh_stale(RawTables(spark, raw_dir), store_for(spark, raw_dir))
