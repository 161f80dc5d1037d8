"""Every job with reference SQL, compared with DuckDB over the same raw tables."""

import pytest

from basketlens import jobs
from basketlens.plans import affordability, codebooks, comparisons, diagnostics, prices, primary, reports, results, secondary
from tests.oracle import diff

CASES = {
    "build_primary_custom": (jobs.build_primary_custom, primary.PRIMARY_CUSTOM_SQL),
    "wage_change_by_industry": (jobs.wage_change_by_industry, results.WAGE_CHANGE_SQL),
    "wage_change_custom_years": (jobs.wage_change_custom_years, results.WAGE_CHANGE_2008_2016_SQL),
    "purchasing_power_endpoints": (jobs.purchasing_power_endpoints, results.MILK_BREAD_ENDPOINTS_SQL),
    "power_change_by_industry_food": (jobs.power_change_by_industry_food, reports.POWER_CHANGE_BY_INDUSTRY_FOOD_SQL),
    "price_wage_growth_gap": (jobs.price_wage_growth_gap, results.PRICE_WAGE_GROWTH_GAP_SQL),
    "gdp_wage_price_growth": (jobs.gdp_wage_price_growth, results.HOME_GDP_WAGE_PRICE_GROWTH_SQL),
    "gdp_wage_price_growth_custom_country": (
        jobs.gdp_wage_price_growth_custom_country, results.FIRST_COUNTRY_GDP_WAGE_PRICE_GROWTH_SQL,
    ),
    "gdp_comovement_summary": (jobs.gdp_comovement_summary, results.GDP_COMOVEMENT_SQL),
    "gdp_comovement_custom_threshold": (jobs.gdp_comovement_custom_threshold, results.GDP_COMOVEMENT_THRESHOLD_3_SQL),
    "gdp_comovement_by_country": (jobs.gdp_comovement_by_country, results.GDP_COMOVEMENT_BY_COUNTRY_SQL),
    "primary_profile": (jobs.primary_profile, reports.PRIMARY_PROFILE_SQL),
    "secondary_profile": (jobs.secondary_profile, reports.SECONDARY_PROFILE_SQL),
    "secondary_null_coverage": (jobs.secondary_null_coverage, reports.SECONDARY_NULL_COVERAGE_SQL),
    "secondary_coverage_by_country": (jobs.secondary_coverage_by_country, reports.SECONDARY_COVERAGE_BY_COUNTRY_SQL),
    "gini_coverage_by_country": (jobs.gini_coverage_by_country, reports.GINI_COVERAGE_BY_COUNTRY_SQL),
    "year_coverage": (jobs.year_coverage, reports.YEAR_COVERAGE_SQL),
    "top_industries_by_wage": (jobs.top_industries_by_wage, reports.TOP_INDUSTRIES_LAST_YEAR_SQL),
    "top_foods_by_price": (jobs.top_foods_by_price, reports.TOP_FOODS_LAST_YEAR_SQL),
    "top_industries_every_year": (jobs.top_industries_every_year, reports.TOP_INDUSTRIES_EVERY_YEAR_SQL),
    "top_foods_every_year": (jobs.top_foods_every_year, reports.TOP_FOODS_EVERY_YEAR_SQL),
    "food_price_yoy": (jobs.food_price_yoy, reports.FOOD_PRICE_YOY_SQL),
    "wage_yoy_by_industry": (jobs.wage_yoy_by_industry, reports.WAGE_YOY_SQL),
    "purchasing_power_series": (jobs.purchasing_power_series, reports.PURCHASING_POWER_SERIES_SQL),
    "yearly_purchasing_power": (jobs.yearly_purchasing_power, reports.YEARLY_PURCHASING_POWER_SQL),
    "gdp_growth_by_country": (jobs.gdp_growth_by_country, reports.GDP_GROWTH_BY_COUNTRY_SQL),
    "size_class_by_year": (jobs.size_class_by_year, reports.SIZE_CLASS_BY_YEAR_SQL),
    "secondary_duplicate_country_years": (
        jobs.secondary_duplicate_country_years, reports.SECONDARY_DUPLICATE_COUNTRY_YEARS_SQL,
    ),
    "codebook_branches": (jobs.codebook_branches, codebooks.BRANCH_LISTING_SQL),
    "codebook_value_types": (jobs.codebook_value_types, codebooks.VALUE_TYPE_LISTING_SQL),
    "codebook_units": (jobs.codebook_units, codebooks.UNIT_LISTING_SQL),
    "codebook_food_categories": (jobs.codebook_food_categories, codebooks.FOOD_CATEGORY_LISTING_SQL),
    "raw_year_coverage": (jobs.raw_year_coverage, diagnostics.RAW_YEAR_COVERAGE_SQL),
    "raw_null_coverage": (jobs.raw_null_coverage, diagnostics.RAW_NULL_COVERAGE_SQL),
    "support_shortfalls": (jobs.support_shortfalls, diagnostics.SUPPORT_SHORTFALLS_SQL),
    "payroll_code_combinations": (jobs.payroll_code_combinations, diagnostics.PAYROLL_CODE_COMBINATIONS_SQL),
    "economies_duplicate_keys": (jobs.economies_duplicate_keys, diagnostics.ECONOMIES_DUPLICATE_KEYS_SQL),
    "price_duplicate_ids": (jobs.price_duplicate_ids, diagnostics.PRICE_DUPLICATE_IDS_SQL),
    "payroll_repeated_observations": (
        jobs.payroll_repeated_observations, diagnostics.PAYROLL_REPEATED_OBSERVATIONS_SQL,
    ),
    "payroll_rejects": (jobs.payroll_rejects, diagnostics.PAYROLL_REJECTS_SQL),
    "price_rejects": (jobs.price_rejects, diagnostics.PRICE_REJECTS_SQL),
    "unknown_codes": (jobs.unknown_codes, diagnostics.UNKNOWN_CODES_SQL),
    "branch_code_variants": (jobs.branch_code_variants, diagnostics.BRANCH_CODE_VARIANTS_SQL),
    "unmatched_economy_countries": (jobs.unmatched_economy_countries, diagnostics.UNMATCHED_ECONOMY_COUNTRIES_SQL),
    "country_year_gaps": (jobs.country_year_gaps, diagnostics.COUNTRY_YEAR_GAPS_SQL),
    "price_year_boundary_rows": (jobs.price_year_boundary_rows, diagnostics.PRICE_YEAR_BOUNDARY_ROWS_SQL),
    "build_secondary": (jobs.build_secondary, secondary.SECONDARY_SQL),
    "price_wage_growth_gap_custom_period": (
        jobs.price_wage_growth_gap_custom_period, results.PRICE_WAGE_GROWTH_GAP_2008_2016_SQL,
    ),
    "regional_price_means": (jobs.regional_price_means, primary.REGIONAL_PRICE_MEANS_SQL),
    "price_outliers": (jobs.price_outliers, prices.PRICE_OUTLIERS_SQL),
    "food_price_seasonality": (jobs.food_price_seasonality, prices.FOOD_PRICE_SEASONALITY_SQL),
    "national_price_check": (jobs.national_price_check, prices.NATIONAL_PRICE_CHECK_SQL),
    "price_shock_episodes": (jobs.price_shock_episodes, prices.PRICE_SHOCK_EPISODES_SQL),
    "wage_growth_decomposition": (jobs.wage_growth_decomposition, affordability.WAGE_GROWTH_DECOMPOSITION_SQL),
    "european_comparison": (jobs.european_comparison, comparisons.EUROPEAN_COMPARISON_SQL),
    "regional_purchasing_power": (jobs.regional_purchasing_power, comparisons.REGIONAL_PURCHASING_POWER_SQL),
    "regional_source_coverage": (jobs.regional_source_coverage, comparisons.REGIONAL_SOURCE_COVERAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = CASES[name]
    problems = diff(job(spark, folder), folder, sql)
    assert not problems, "\n".join(problems)
