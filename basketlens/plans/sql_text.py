"""Small text helpers for the reference SQL (DuckDB dialect) of the jobs.

The reference SQL states what a job returns in plain SQL over the raw
tables, registered as views under their table names; tests run it in DuckDB
and compare with the Spark result. Means are taken over decimals and
rounded after a cast to ``DECIMAL(38,10)``, which drops floating-point
noise of the division before rounding half away from zero.
"""

from __future__ import annotations


def mean(x: str) -> str:
    """Unrounded mean of ``x`` (sum over decimals divided by the count)."""
    return f"(sum(({x})::DECIMAL(22,12)) / count({x}))"


def rnd(x: str, places: int) -> str:
    """``x`` rounded half away from zero to ``places`` as DECIMAL(18, places)."""
    return f"round(({x})::DECIMAL(38,10), {places})::DECIMAL(18,{places})"


def dec(x: str) -> str:
    """``x`` as DECIMAL(38,10), for comparisons against band thresholds."""
    return f"({x})::DECIMAL(38,10)"


def pct(new: str, old: str) -> str:
    """Percent change, NULL unless ``old`` > 0."""
    return f"CASE WHEN {old} > 0 THEN ({new} - {old}) * 100 / {old} END"


def band(x: str, rules, default: str) -> str:
    """CASE expression of ordered threshold rules, first match wins."""
    whens = " ".join(f"WHEN {dec(x)} {op} {threshold} THEN '{label}'" for op, threshold, label in rules)
    return f"CASE {whens} ELSE '{default}' END"


def over_stages(body: str, primary_sql: str | None = None, secondary_sql: str | None = None) -> str:
    """Prefix ``body`` with the stage tables as CTEs ``primary_rows`` / ``secondary_rows``."""
    ctes = []
    if primary_sql is not None:
        ctes.append(f"primary_rows AS ({primary_sql})")
    if secondary_sql is not None:
        ctes.append(f"secondary_rows AS ({secondary_sql})")
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
