"""Streams whose rows are all rejected leave empty tables, not missing ones."""

import os

from basketlens.sources.raw import RawTables
from basketlens.sources.schemas import RAW_SCHEMAS
from basketlens.sources.store import TableStore
from basketlens.streaming import jobs


def test_streams_without_accepted_rows(spark, sf001, scratch_dir):
    raw = RawTables(spark, sf001)
    for table in ("price", "payroll"):
        raw.read(table).where("value is null").limit(5).write.parquet(os.path.join(scratch_dir, table))
    stream = lambda table: spark.readStream.schema(RAW_SCHEMAS[table]).parquet(os.path.join(scratch_dir, table))
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    place = lambda name: os.path.join(scratch_dir, name)
    branches, units, foods = (raw.read(t) for t in ("payroll_branch", "payroll_unit", "price_category"))
    assert jobs.maintain_price_means(stream("price"), foods, store, place("a")).count() == 0
    assert jobs.maintain_wage_means(stream("payroll"), branches, store, place("b")).count() == 0
    assert jobs.maintain_primary(stream("payroll"), stream("price"), branches, units, foods, store, place("c")).count() == 0
