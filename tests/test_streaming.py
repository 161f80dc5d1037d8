"""Streams over files that arrive one after another, with late rows and restarts."""

import os

from basketlens.plans import diagnostics, primary
from basketlens.sources.raw import RawTables
from basketlens.sources.schemas import RAW_SCHEMAS
from basketlens.sources.store import TableStore
from basketlens.streaming import jobs as streams
from tests.fixtures import price, wage, week, write_raw
from tests.oracle import rows_of_spark

FIRST = [price(i, 10.0 + i, 111301, week(2006)) for i in range(1, 5)]
SECOND = [price(i, 20.0 + i, 114201, week(2007)) for i in range(5, 9)] + [price(1, 11.0, 111301, week(2006))]
# Arrives after the restart: a late row for 2006, a repeated id, a rejected row.
LATE = [price(20, 30.0, 111301, week(2006)), price(5, 25.0, 114201, week(2007)), price(21, None, 111301, week(2006))]


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS["price"]).coalesce(1).write.mode("append").parquet(folder)


def _codebooks(spark, scratch_dir):
    return RawTables(spark, write_raw(spark, os.path.join(scratch_dir, "raw")))


def test_price_means_survive_restart_and_late_rows(spark, scratch_dir):
    raw = _codebooks(spark, scratch_dir)
    src, ck = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "ck")
    store = TableStore(spark, os.path.join(scratch_dir, "store"))

    def run():
        stream = streams.read_stream(spark, src, "price", max_files_per_trigger=1)
        return streams.maintain_price_means(stream, raw.price_category(), store, ck)

    _arrive(spark, src, FIRST)
    _arrive(spark, src, SECOND)
    run()
    _arrive(spark, src, LATE)
    got = run()
    batch = spark.read.schema(RAW_SCHEMAS["price"]).parquet(src)
    expected = primary.food_price_yearly_means(batch, raw.price_category()).select("food_code", "year", "n_rows", "price")
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(expected))


def test_dedup_and_rejects_are_exactly_once(spark, scratch_dir):
    raw = _codebooks(spark, scratch_dir)
    src = os.path.join(scratch_dir, "src")
    for rows in (FIRST, SECOND):
        _arrive(spark, src, rows)

    def run():
        stream = streams.read_stream(spark, src, "price", max_files_per_trigger=1)
        kept = streams.dedup_price_stream(stream, os.path.join(scratch_dir, "dedup"), os.path.join(scratch_dir, "ck1"))
        stream = streams.read_stream(spark, src, "price", max_files_per_trigger=1)
        _, rejected = streams.split_price_stream(
            stream, raw.price_category(), os.path.join(scratch_dir, "ok"), os.path.join(scratch_dir, "bad"),
            os.path.join(scratch_dir, "ck2"),
        )
        return kept, rejected

    run()
    _arrive(spark, src, LATE)
    kept, rejected = run()
    ids = sorted(r.id for r in kept.collect())
    assert ids == sorted({r[0] for r in FIRST + SECOND + LATE})
    assert [(r.id, r.reason) for r in rejected.collect()] == [(21, "VALUE_NULL")]
    all_rows = spark.read.schema(RAW_SCHEMAS["price"]).parquet(src)
    batch_rejects = diagnostics.price_quarantine(all_rows, raw.price_category())
    assert rows_of_spark(rejected) == rows_of_spark(batch_rejects)


def test_primary_stream_equals_batch_build(spark, scratch_dir):
    payroll = [wage(i, 1000 + i, 2006, branch="A") for i in range(1, 4)] + [wage(9, 2000, 2007, branch="B")]
    raw = RawTables(spark, write_raw(spark, os.path.join(scratch_dir, "raw"), payroll=payroll))
    pay_src, price_src = os.path.join(scratch_dir, "pay"), os.path.join(scratch_dir, "price")
    spark.createDataFrame(payroll[:2], RAW_SCHEMAS["payroll"]).coalesce(1).write.parquet(pay_src)
    _arrive(spark, price_src, FIRST + SECOND)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    ck = os.path.join(scratch_dir, "ck")

    def run():
        return streams.maintain_primary(
            streams.read_stream(spark, pay_src, "payroll"), streams.read_stream(spark, price_src, "price"),
            raw.payroll_branch(), raw.payroll_unit(), raw.price_category(), store, ck,
        )

    run()
    spark.createDataFrame(payroll[2:], RAW_SCHEMAS["payroll"]).coalesce(1).write.mode("append").parquet(pay_src)
    _arrive(spark, price_src, LATE + [price(30, 5.0, 114201, week(2007))])
    got = run()
    pay_all = spark.read.schema(RAW_SCHEMAS["payroll"]).parquet(pay_src)
    price_all = spark.read.schema(RAW_SCHEMAS["price"]).parquet(price_src)
    expected = primary.build_primary(pay_all, raw.payroll_branch(), raw.payroll_unit(), price_all, raw.price_category())
    assert expected.count() > 0
    assert sorted(rows_of_spark(got)) == sorted(rows_of_spark(expected))


def test_codebooks_with_repeated_codes_are_checked_without_a_shuffle(spark):
    frame = lambda table, rows: spark.createDataFrame(rows, RAW_SCHEMAS[table])
    prices = frame("price", [price(1, 10.0, 111301, week(2006)), price(1, 10.0, 111301, week(2006)), price(2, 5.0, 999, week(2006))])
    wages = frame("payroll", [wage(1, 100, 2006, branch="A "), wage(2, 200, 2006), wage(3, 300, 2006, branch="X"), wage(4, 400, 2006, branch=None)])
    foods = frame("price_category", [(111301, "Bread", "1 kg"), (111301, "Bread", "500 g")])
    branches = frame("payroll_branch", [("A", "Agriculture"), ("A", "Farming")])

    price_groups = streams.price_group_stream(prices, foods)
    wage_groups = streams.wage_group_stream(wages, branches)
    stage_groups = streams.stage_group_stream(wages, prices, branches, foods)
    for groups in (price_groups, wage_groups, stage_groups):
        # Only the groups themselves are shuffled.
        assert groups._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.food_code, r.year, r.n_rows, r.value_sum) for r in price_groups.collect()] == [(111301, 2006, 2, 20)]
    assert [(r.year, r.branch_code, r.n_rows, r.value_sum) for r in wage_groups.collect()] == [(2006, "A", 2, 300)]
    got = sorted((r.side, r.code, r.year, r.n_rows, r.value_sum) for r in stage_groups.collect())
    assert got == [("PRICE", "111301", 2006, 2, 20), ("WAGE", "A", 2006, 2, 300)]


def test_each_micro_batch_is_computed_once(spark, scratch_dir):
    foods = _codebooks(spark, scratch_dir).price_category()
    src = os.path.join(scratch_dir, "src")
    for rows in (FIRST, SECOND, LATE):
        _arrive(spark, src, rows)
    plans = []

    class WatchedStore(TableStore):
        def replace_parts(self, name, df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().replace_parts(name, df, *args, **kwargs)

    store = WatchedStore(spark, os.path.join(scratch_dir, "store"))
    stream = streams.read_stream(spark, src, "price", max_files_per_trigger=1)
    streams.maintain_price_means(stream, foods, store, os.path.join(scratch_dir, "ck"))
    assert len(plans) == 3
    for plan in plans:
        # The rows of the micro-batch come from the cache wherever the plan needs them.
        assert plan.count("Scan ExistingRDD") == plan.count("InMemoryRelation") == 1
    got = sorted((r.food_code, r.year, r.n_rows, r.value_sum) for r in store.read(streams.PRICE_GROUPS).collect())
    assert got == [(111301, 2006, 6, 91), (114201, 2007, 5, 131)]
