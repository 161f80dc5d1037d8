"""Declared schemas of the raw tables.

Reading with a declared schema keeps a job from silently picking up a
changed column type; ``validate_raw_schemas`` compares these declarations
with what the files hold before a build runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PAYROLL = _schema(
    ("id", LONG),
    ("value", LONG),
    ("value_type_code", LONG),
    ("unit_code", LONG),
    ("calculation_code", LONG),
    ("industry_branch_code", STR),
    ("payroll_year", INT),
    ("payroll_quarter", INT),
)

PAYROLL_REGIONAL = _schema(
    ("id", LONG),
    ("value", LONG),
    ("value_type_code", LONG),
    ("unit_code", LONG),
    ("calculation_code", LONG),
    ("region_code", STR),
    ("payroll_year", INT),
    ("payroll_quarter", INT),
)

PRICE = _schema(
    ("id", LONG),
    ("value", DBL),
    ("category_code", LONG),
    ("date_from", TS),
    ("date_to", TS),
    ("region_code", STR),
)

PRICE_CATEGORY = _schema(("code", LONG), ("name", STR), ("price_unit", STR))
PAYROLL_BRANCH = _schema(("code", STR), ("name", STR))
PAYROLL_UNIT = _schema(("code", LONG), ("name", STR))
PAYROLL_VALUE_TYPE = _schema(("code", LONG), ("name", STR))
PAYROLL_CALCULATION = _schema(("code", LONG), ("name", STR))

COUNTRIES = _schema(
    ("country", STR),
    ("capital_city", STR),
    ("region_in_world", STR),
    ("population", DBL),
    ("surface_area", DBL),
)

ECONOMIES = _schema(
    ("country", STR),
    ("year", INT),
    ("gdp", DBL),
    ("population", DBL),
    ("gini", DBL),
    ("taxes", DBL),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "payroll": PAYROLL,
    "payroll_regional": PAYROLL_REGIONAL,
    "payroll_branch": PAYROLL_BRANCH,
    "payroll_unit": PAYROLL_UNIT,
    "payroll_value_type": PAYROLL_VALUE_TYPE,
    "payroll_calculation": PAYROLL_CALCULATION,
    "price": PRICE,
    "price_category": PRICE_CATEGORY,
    "countries": COUNTRIES,
    "economies": ECONOMIES,
}
