"""Column expressions shared by the jobs (all built-in Spark expressions)."""

from basketlens.functions.bands import band
from basketlens.functions.numeric import (
    exact_mean,
    mean_rounded,
    pct_change,
    pct_change_double,
    round_half_up,
    to_exact,
)
from basketlens.functions.time import central_european_year, utc_year, utc_year_between

__all__ = [
    "band",
    "exact_mean",
    "mean_rounded",
    "pct_change",
    "pct_change_double",
    "round_half_up",
    "to_exact",
    "central_european_year",
    "utc_year",
    "utc_year_between",
]
