"""Business constants of the affordability analysis and the parameter objects
that carry them through the jobs.

The values below are the ones the analysis is defined with; every job takes
them as parameters so that a different period, threshold or country can be
analysed without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Payroll codes that select the wage series: value type 5958 is the mean gross
# wage per employee, unit 200 is the currency unit, calculation 200 is the
# full-time-equivalent recalculation.
WAGE_VALUE_TYPE = 5958
WAGE_UNIT = 200
WAGE_CALCULATION = 200

# Food codes of semi-skimmed pasteurised milk and rye-caraway bread.
MILK_CODE = 114201
BREAD_CODE = 111301

# The analysed period.
FIRST_YEAR = 2006
LAST_YEAR = 2018

# Minimum number of observations behind a yearly mean.
MIN_WAGE_ROWS = 2
MIN_PRICE_ROWS = 3

# Minimum number of year-on-year changes for a food to be ranked.
MIN_INFLATION_CHANGES = 5

# Country whose wages and prices the raw tables hold.
HOME_COUNTRY = "Czech Republic"

# Regions of the world table that count as Europe (exact text).
EUROPEAN_REGIONS = (
    "Eastern Europe",
    "Western Europe",
    "Southern Europe",
    "Central and Southeast Europe",
    "Nordic Countries",
    "Baltic Countries",
    "British Isles",
)

# GDP growth (percent) above which a year counts as a strong-growth year.
STRONG_GDP_GROWTH = 5


@dataclass(frozen=True)
class PrimaryParams:
    """Parameters of the wage-by-food fact-table build."""

    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    min_wage_rows: int = MIN_WAGE_ROWS
    min_price_rows: int = MIN_PRICE_ROWS
    value_type: int = WAGE_VALUE_TYPE
    unit: int = WAGE_UNIT
    calculation: int = WAGE_CALCULATION

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError("first_year must not be after last_year")
        if self.min_wage_rows < 1 or self.min_price_rows < 1:
            raise ValueError("minimum group sizes must be at least 1")


@dataclass(frozen=True)
class SecondaryParams:
    """Parameters of the European macro-table build."""

    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    regions: tuple[str, ...] = field(default=EUROPEAN_REGIONS)
