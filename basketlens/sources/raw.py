"""Readers for the raw tables.

A raw folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader applies the declared schema so that column pruning and filter
pushdown reach the Parquet scan and a changed source type is caught by
``validate_raw_schemas`` instead of flowing through the jobs.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.session import path_join
from basketlens.sources.rows import rows_frame
from basketlens.sources.schemas import RAW_SCHEMAS

# Files whose footers are read at the same time.
FOOTER_READERS = 16


class RawTables:
    """Access to the raw tables of one folder (or of explicit paths)."""

    def __init__(self, spark: SparkSession, base_dir: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.paths = dict(paths or {})

    def path(self, name: str) -> str:
        return self.paths.get(name) or path_join(self.base_dir, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read one raw table with its declared schema."""
        return self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))

    def files(self, name: str) -> list[str]:
        """Paths of all data files of a table."""
        return sorted(self.read(name).inputFiles())

    def found_schemas(self, name: str) -> list[T.StructType]:
        """The different schemas among all files of a table, in the order of the files.

        Only footers are read, several files at a time. A merged schema would
        hide a file that lacks a column, so every file is asked by itself.
        """
        files = self.files(name)
        with ThreadPoolExecutor(max_workers=FOOTER_READERS) as pool:
            schemas = pool.map(lambda path: self.spark.read.parquet(path).schema, files)
            found = {schema.json(): schema for schema in schemas}
        return list(found.values()) or [self.spark.read.parquet(self.path(name)).schema]

    def fingerprints(self, names: Iterable[str]) -> dict[str, str]:
        """Per table, a value that changes when its files do.

        Taken from path, length and time of change in the listing of the files;
        their contents are not read.
        """
        listings = [
            self.spark.read.format("binaryFile").load(self.path(name))
            .select(F.lit(name).alias("name"), "path", "length", "modificationTime").coalesce(1)
            for name in dict.fromkeys(names)
        ]
        file_hash = F.xxhash64("path", "length", "modificationTime")
        grouped = reduce(DataFrame.unionByName, listings).groupBy("name").agg(
            F.count(F.lit(1)).alias("n"), F.bit_xor(file_hash).alias("h")
        )
        return {r.name: f"{r.n}-{r.h}" for r in grouped.collect()}

    def payroll(self) -> DataFrame:
        return self.read("payroll")

    def payroll_regional(self) -> DataFrame:
        return self.read("payroll_regional")

    def price(self) -> DataFrame:
        return self.read("price")

    def price_category(self) -> DataFrame:
        return self.read("price_category")

    def payroll_branch(self) -> DataFrame:
        return self.read("payroll_branch")

    def payroll_unit(self) -> DataFrame:
        return self.read("payroll_unit")

    def payroll_value_type(self) -> DataFrame:
        return self.read("payroll_value_type")

    def payroll_calculation(self) -> DataFrame:
        return self.read("payroll_calculation")

    def countries(self) -> DataFrame:
        return self.read("countries")

    def economies(self) -> DataFrame:
        return self.read("economies")


class SchemaMismatch(RuntimeError):
    """Raised when a raw table does not have its declared columns and types."""


def _types(schema: T.StructType) -> dict[str, tuple[str, str]]:
    return {f.name.lower(): (f.name, f.dataType.simpleString()) for f in schema.fields}


def schema_rows(raw: RawTables, tables: list[str] | None = None) -> list[tuple]:
    """(table, column, expected type, found type, ok) per declared or found column.

    All files of a table count: where one differs from the declaration, its
    type is the one reported. Built from footers only, so it stays a handful of
    rows per table whatever the data size.
    """
    rows = []
    for table in tables or list(RAW_SCHEMAS):
        expected = _types(RAW_SCHEMAS[table])
        found = [_types(schema) for schema in raw.found_schemas(table)]
        for key in dict.fromkeys([*expected, *(k for columns in found for k in columns)]):
            wanted = expected.get(key)
            per_file = [columns.get(key) for columns in found]
            types = [column[1] if column else None for column in per_file]
            expected_type = wanted[1] if wanted else None
            found_type = next((t for t in types if t != expected_type), expected_type)
            name = wanted[0] if wanted else next(column[0] for column in per_file if column)
            rows.append((table, name, expected_type, found_type, wanted is not None and found_type == expected_type))
    return rows


def schema_report(spark: SparkSession, raw: RawTables, tables: list[str] | None = None) -> DataFrame:
    """One row per (table, column) that is declared or found.

    ``expected_type`` and ``found_type`` are Spark type names (as in
    ``DataFrame.dtypes``), NULL where the column is absent on that side;
    ``ok`` is true when both are present and equal. Column names compare
    case-insensitively. Only file footers are read.
    """
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("expected_type", T.StringType(), True),
            T.StructField("found_type", T.StringType(), True),
            T.StructField("ok", T.BooleanType(), False),
        ]
    )
    return rows_frame(spark, schema_rows(raw, tables), schema)


def require_valid_schemas(spark: SparkSession, raw: RawTables, tables: list[str] | None = None) -> None:
    """Stop before any build when a raw table deviates from its declaration."""
    bad = [r for r in schema_rows(raw, tables) if not r[4]]
    if bad:
        details = ", ".join(f"{table}.{column}: expected {exp}, found {got}" for table, column, exp, got, _ in bad)
        raise SchemaMismatch(f"raw tables do not match their declared schemas: {details}")
