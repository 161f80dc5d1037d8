"""Codebook listings with a constant label, values as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(codebook: DataFrame, label: str, columns: tuple[str, ...] = ("code", "name")) -> DataFrame:
    """The codebook rows behind a constant ``label`` column."""
    return codebook.select(F.lit(label).alias("label"), *columns)


BRANCH_LABEL = "INDUSTRY_BRANCH"
VALUE_TYPE_LABEL = "VALUE_TYPE"
UNIT_LABEL = "UNIT"
FOOD_CATEGORY_LABEL = "FOOD_CATEGORY"


# Reference SQL (DuckDB over the raw tables) of the listings.
BRANCH_LISTING_SQL = f"SELECT '{BRANCH_LABEL}' AS label, code, name FROM payroll_branch"
VALUE_TYPE_LISTING_SQL = f"SELECT '{VALUE_TYPE_LABEL}' AS label, code, name FROM payroll_value_type"
UNIT_LISTING_SQL = f"SELECT '{UNIT_LABEL}' AS label, code, name FROM payroll_unit"
FOOD_CATEGORY_LISTING_SQL = f"SELECT '{FOOD_CATEGORY_LABEL}' AS label, code, name, price_unit FROM price_category"
