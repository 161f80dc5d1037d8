"""Folding batches into the stage tables equals a full rebuild."""

import pytest
from pyspark.sql import functions as F

from basketlens import jobs
from basketlens.plans import incremental, primary, secondary
from basketlens.sources.raw import RawTables
from basketlens.sources.schemas import RAW_SCHEMAS
from basketlens.sources.store import TableStore
from tests.fixtures import price, wage, week, write_raw
from tests.oracle import rows_of_spark


def _raw(spark, folder):
    payroll = [wage(i, 1000 + 10 * i, 2006 + i % 3, branch="AB"[i % 2]) for i in range(1, 25)]
    payroll += [wage(100, 5000, 2006, branch="A")]  # late row for an old year, new id
    prices = [price(i, 10.0 + i % 7, [111301, 114201][i % 2], week(2006 + i % 3)) for i in range(1, 40)]
    prices += [price(39, 10.0 + 39 % 7, 114201, week(2006 + 39 % 3))]  # repeated row
    prices += [price(200, 99.0, 111301, week(2009)), price(201, 98.0, 111301, week(2009)),
               price(202, 97.0, 111301, week(2009))]
    payroll += [wage(300 + i, 2000, 2009, branch="A") for i in range(3)]
    return RawTables(spark, write_raw(spark, folder, payroll=payroll, price=prices))


def _full(raw):
    return primary.build_primary(raw.payroll(), raw.payroll_branch(), raw.payroll_unit(), raw.price(), raw.price_category())


def _maintainer(spark, raw, root):
    return incremental.PrimaryMaintainer(TableStore(spark, root), raw.payroll_branch(), raw.payroll_unit(), raw.price_category())


def test_fold_equals_full_build_and_repeat_is_noop(spark, scratch_dir):
    raw = _raw(spark, scratch_dir + "/raw")
    m = _maintainer(spark, raw, scratch_dir + "/store")
    old_pay, new_pay = raw.payroll().where(F.col("id") < 30), raw.payroll().where(F.col("id") >= 30)
    old_price, new_price = raw.price().where(F.col("id") < 30), raw.price().where(F.col("id") >= 30)
    m.build(old_pay, old_price)
    before = m.store.latest(incremental.PRIMARY_TABLE)
    m.fold(new_pay, new_price)
    after = m.store.latest(incremental.PRIMARY_TABLE)
    assert sorted(rows_of_spark(m.table())) == sorted(rows_of_spark(_full(raw)))
    m.fold(new_pay, new_price)
    assert m.store.latest(incremental.PRIMARY_TABLE).version == after.version
    assert after.version == before.version + 1


def test_restart_after_a_stop_resumes(spark, scratch_dir, monkeypatch):
    raw = _raw(spark, scratch_dir + "/raw")
    m = _maintainer(spark, raw, scratch_dir + "/store")
    m.build(raw.payroll().where(F.col("id") < 30), raw.price().where(F.col("id") < 30))
    new_pay, new_price = raw.payroll().where(F.col("id") >= 30), raw.price().where(F.col("id") >= 30)
    original, before = TableStore.commit, sorted(rows_of_spark(m.table()))

    def stop(self, *args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(TableStore, "commit", stop)
    with pytest.raises(RuntimeError):
        m.fold(new_pay, new_price, batch_id="b1")
    assert sorted(rows_of_spark(_maintainer(spark, raw, scratch_dir + "/store").table())) == before
    monkeypatch.setattr(TableStore, "commit", original)
    m.fold(new_pay, new_price, batch_id="b1")
    assert sorted(rows_of_spark(m.table())) == sorted(rows_of_spark(_full(raw)))


def test_fold_onto_a_stored_build_and_build_again(spark, scratch_dir):
    """Build, fold, build, fold: each state equals a build over the rows that it stands for."""
    early, late = ([wage(i, 1000 + 10 * i, 2006 + i % 3) for i in ids] for ids in (range(1, 20), range(20, 40)))
    prices = [price(i, 10.0 + i % 7, 111301, week(2006 + i % 3)) for i in range(1, 40)]
    only_2007 = [wage(100 + i, 9000, 2007, branch="B") for i in range(2)]
    folder = write_raw(spark, scratch_dir + "/raw", payroll=early, price=prices)
    schema = RAW_SCHEMAS["payroll"]
    batches = [spark.createDataFrame(rows, schema) for rows in (late, only_2007)]
    no_prices = spark.createDataFrame([], RAW_SCHEMAS["price"])
    raw = RawTables(spark, folder)

    def full(payroll):
        table = primary.build_primary(payroll, raw.payroll_branch(), raw.payroll_unit(), raw.price(), raw.price_category())
        return sorted(rows_of_spark(table))

    def stored():
        return sorted(rows_of_spark(jobs.store_for(spark, folder).read(jobs.PRIMARY_TABLE)))

    jobs.build_primary(spark, folder)
    assert stored() == full(raw.payroll())
    jobs.fold_into_primary(spark, folder, batches[0], no_prices)
    assert stored() == full(raw.payroll().unionByName(batches[0]))
    before = jobs.store_for(spark, folder).latest(jobs.PRIMARY_TABLE).parts()
    jobs.fold_into_primary(spark, folder, batches[1], no_prices)
    after = jobs.store_for(spark, folder).latest(jobs.PRIMARY_TABLE).parts()
    assert stored() == full(raw.payroll().unionByName(batches[0]).unionByName(batches[1]))
    assert {year for year in after if after[year] != before[year]} == {"2007"}
    jobs.build_primary(spark, folder)
    assert stored() == full(raw.payroll())
    jobs.fold_into_primary(spark, folder, batches[1], no_prices)  # counts as new after the build
    assert stored() == full(raw.payroll().unionByName(batches[1]))


def test_secondary_upsert_equals_full_build(spark, scratch_dir):
    countries = [("X", "x", "Western Europe", 2e6, 1.0), ("Y", "y", "Eastern Europe", 3e7, 1.0)]
    economies = [("X", 2006 + i, 100.0 + i, 1.0, None, None) for i in range(6)]
    economies += [("Y", 2006 + i, 200.0 + i, 1.0, 30.0, None) for i in range(6)]
    batch = [("X", 2009, 103.0, 1.0, None, None), ("X", 2009, 150.0, 1.0, None, None),  # same, and a revision
             ("Y", 2012, 300.0, 1.0, None, None)]
    raw = RawTables(spark, write_raw(spark, scratch_dir + "/raw", countries=countries, economies=economies))
    m = incremental.SecondaryMaintainer(TableStore(spark, scratch_dir + "/store"), raw.countries())
    m.build(raw.economies())
    batch_df = spark.createDataFrame(batch, raw.economies().schema)
    m.upsert(batch_df)
    m.upsert(batch_df)
    full = secondary.build_secondary(raw.countries(), raw.economies().unionByName(batch_df))
    assert sorted(rows_of_spark(m.table())) == sorted(rows_of_spark(full))
    assert m.table().where((F.col("country") == "X") & (F.col("year") == 2009)).count() == 2
