"""Small raw folders built by the tests (made-up rows, declared schemas)."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from basketlens.sources.schemas import RAW_SCHEMAS

BRANCHES = [("A", "Agriculture"), ("B", "Mining"), ("C", "Manufacturing")]
UNITS = [(200, "currency"), (80403, "thousands of persons")]
VALUE_TYPES = [(316, "head count"), (5958, "mean gross wage")]
CALCULATIONS = [(100, "head-based"), (200, "full-time equivalent")]
CATEGORIES = [(111301, "Bread", "1 kg"), (114201, "Milk", "1 l"), (118201, "Salt", "g")]


def week(year: int, month: int = 3, day: int = 10) -> datetime:
    """A week start at local midnight, stored as a UTC instant (23:00 the day before)."""
    return datetime(year, month, day, tzinfo=timezone.utc) - timedelta(hours=1)


def wage(i: int, value, year: int, branch="A", vt=5958, unit=200, calc=200, quarter=1):
    return (i, value, vt, unit, calc, branch, year, quarter)


def price(i: int, value, code: int, when: datetime, region="RG01"):
    return (i, value, code, when, when + timedelta(days=6), region)


def write_raw(spark, folder: str, **tables) -> str:
    """Write the given tables (rows as tuples) plus default codebooks as Parquet."""
    defaults = {
        "payroll_branch": BRANCHES,
        "payroll_unit": UNITS,
        "payroll_value_type": VALUE_TYPES,
        "payroll_calculation": CALCULATIONS,
        "price_category": CATEGORIES,
        "payroll": [],
        "payroll_regional": [],
        "price": [],
        "countries": [],
        "economies": [],
    }
    defaults.update(tables)
    for name, rows in defaults.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
