"""Verbal bands: map a number to a label by ordered thresholds.

A band is a list of ``(operator, threshold, label)`` rules tried in order;
the first rule that holds gives the label, otherwise the default. A NULL
input falls through every comparison to the default, so bands are applied
after the NULL filter of the result they describe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    ">=": lambda c, t: c >= t,
    ">": lambda c, t: c > t,
    "<=": lambda c, t: c <= t,
    "<": lambda c, t: c < t,
    "=": lambda c, t: c == t,
}

Rule = tuple[str, float, str]


def band(value: Column, rules: list[Rule] | tuple[Rule, ...], default: str) -> Column:
    """Chained ``when`` over the rules, first match wins."""
    expr = None
    for op, threshold, label in rules:
        cond = _OPS[op](value, F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# Wage trend of an industry, on the unrounded percent change (lower bound closed).
WAGE_TREND = (
    (">=", 80, "výrazný růst"),
    (">=", 50, "silný růst"),
    (">=", 20, "mírný růst"),
    (">=", 0, "stagnace"),
)
WAGE_TREND_DEFAULT = "pokles"

# Purchasing-power trend of a food, on the unrounded percent change.
POWER_TREND = (
    (">=", 30, "výrazné zlepšení"),
    (">=", 10, "zlepšení"),
    (">=", -5, "stabilní"),
    (">=", -15, "mírné zhoršení"),
)
POWER_TREND_DEFAULT = "výrazné zhoršení"

# Inflation band of a food, on the mean yearly change (upper bound closed).
INFLATION_BAND = (
    ("<=", 0, "zlevňování"),
    ("<=", 2, "velmi pomalé zdražování"),
    ("<=", 5, "pomalé zdražování"),
    ("<=", 8, "střední zdražování"),
    ("<=", 12, "rychlé zdražování"),
)
INFLATION_BAND_DEFAULT = "velmi rychlé zdražování"

# Living-standard band of a year, on the price-minus-wage growth gap.
LIVING_STANDARD_BAND = (
    (">=", 10, "výrazné zhoršení životní úrovně"),
    (">=", 5, "zhoršení životní úrovně"),
    (">=", -2, "stabilní životní úroveň"),
    (">=", -8, "mírné zlepšení životní úrovně"),
)
LIVING_STANDARD_DEFAULT = "výrazné zlepšení životní úrovně"

# Population size class of a country (strict lower bounds).
SIZE_CLASS = (
    (">", 50_000_000, "VELKÁ"),
    (">", 10_000_000, "STŘEDNÍ"),
    (">", 1_000_000, "MALÁ"),
)
SIZE_CLASS_DEFAULT = "VELMI_MALÁ"

# Labels of gini completeness per country.
GINI_COMPLETE = "KOMPLETNÍ_GINI"
GINI_PARTIAL = "ČÁSTEČNÉ_GINI"
GINI_SPARSE = "MÁLO_GINI_DAT"
