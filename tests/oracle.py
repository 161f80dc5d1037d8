"""Compare a Spark result with a reference SQL text run in DuckDB.

The raw tables of a folder are registered in DuckDB as views under their
table names; the SQL runs over them. Rows are compared as multisets after
normalising values: decimals and integers exactly, floating-point values to
a relative tolerance, text exactly.
"""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(raw_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat(sep=" "))
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, int):
        return ("n", str(Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    return ("s", str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(raw_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def diff(spark_df, raw_dir: str, sql: str, limit: int = 10) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    cols, expected = rows_of_sql(raw_dir, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} sql {cols}")
        return problems
    got = rows_of_spark(spark_df)
    a, b = Counter(got), Counter(expected)
    only_spark = list((a - b).elements())
    only_sql = list((b - a).elements())
    for r in only_spark[:limit]:
        problems.append(f"only in spark: {r}")
    for r in only_sql[:limit]:
        problems.append(f"only in sql:   {r}")
    if only_spark or only_sql:
        problems.append(f"{len(only_spark)} rows only in spark, {len(only_sql)} only in sql, {len(got)} vs {len(expected)}")
    return problems
