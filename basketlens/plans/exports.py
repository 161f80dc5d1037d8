"""Result tables as ordered text reports for readers.

Each report is one delimited UTF-8 file with a header and all columns of its
result table, its lines in the order in which the analysis is presented.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.plans.refresh import StoredTables


class Report(NamedTuple):
    subject: str  # the column that says what a line is about
    order: tuple[str, ...]  # columns to sort by; a minus sign puts the largest first


REPORTS = {
    "wage_change_by_industry": Report("industry_name", ("-change_pct", "industry_name")),
    "purchasing_power_change": Report("food_code", ("food_code",)),
    "food_inflation_ranking": Report("food_code", ("mean_change", "food_code")),
    "price_wage_growth_gap": Report("year", ("year",)),
    "gdp_wage_price_growth": Report("year", ("year", "gdp")),
    "gdp_comovement_summary": Report("label", ("label",)),
}


def sort_columns(df: DataFrame, order: tuple[str, ...]) -> list[Column]:
    """Sort expressions for ``order``; text sorts in binary order, whatever the session's collation."""
    columns = []
    for name in order:
        column = F.col(name.removeprefix("-"))
        if isinstance(df.schema[name.removeprefix("-")].dataType, T.StringType):
            column = F.encode(column, "UTF-8")
        columns.append(column.desc() if name.startswith("-") else column.asc())
    return columns


def report_table(name: str) -> str:
    """Name under which a report's files are kept in the table store."""
    return f"report_{name}"


def export_reports(tables: StoredTables) -> DataFrame:
    """Write every report and list its lines: (report, line, subject).

    A report has one line per industry, food or year, so a single task can put it
    in order and write its file. A rerun replaces the file of each report at once; the
    one before stays readable until then.
    """
    listed = []
    for name, report in REPORTS.items():
        rows = tables.result(name)
        order = sort_columns(rows, report.order)
        tables.store.write_text(report_table(name), rows, order)
        listed.append(rows.select(
            F.lit(name).alias("report"),
            F.row_number().over(Window.orderBy(*order)).alias("line"),
            F.col(report.subject).cast("string").alias("subject"),
        ))
    return reduce(DataFrame.unionByName, listed)
