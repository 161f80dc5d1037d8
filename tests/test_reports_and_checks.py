"""Approximate counts, schema validation, refresh restarts and plan shapes."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from basketlens import jobs
from basketlens.functions.time import utc_year
from basketlens.plans import refresh
from basketlens.sources.raw import RawTables, SchemaMismatch, require_valid_schemas, schema_report
from basketlens.sources.store import TableStore
from tests.fixtures import price, wage, week, write_raw


def _close(approx, exact):
    return approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd_dir"])
def test_approximate_profiles_are_close(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    for approx_job, exact_job in (
        (jobs.primary_profile_approx, jobs.primary_profile),
        (jobs.secondary_profile_approx, jobs.secondary_profile),
    ):
        a, e = approx_job(spark, folder).first().asDict(), exact_job(spark, folder).first().asDict()
        assert a.keys() == e.keys()
        for key in a:
            if key.startswith("n_"):
                assert _close(a[key], e[key]), (key, a[key], e[key])
            else:
                assert a[key] == e[key]


def test_price_distinct_counts_are_close(spark, sf001):
    approx = {r.year: r for r in jobs.price_distinct_counts_approx(spark, sf001).collect()}
    price = RawTables(spark, sf001).price()
    exact = price.groupBy(utc_year("date_from").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct("category_code").alias("n_foods"),
        F.count_distinct("region_code").alias("n_regions"),
    ).collect()
    assert set(approx) == {r.year for r in exact}
    for r in exact:
        a = approx[r.year]
        assert a.n_rows == r.n_rows
        for key in ("n_ids", "n_foods", "n_regions"):
            assert abs(a[key] - r[key]) <= 0.05 * r[key], (r.year, key, a[key], r[key])


def test_schema_validation_reports_and_stops(spark, scratch_dir):
    folder = write_raw(spark, os.path.join(scratch_dir, "raw"))
    raw = RawTables(spark, folder)
    assert all(r.ok for r in schema_report(spark, raw).collect())
    bad = os.path.join(scratch_dir, "bad")
    write_raw(spark, bad)
    changed = spark.createDataFrame([], "code string, name string, extra int")
    changed.write.mode("append").parquet(os.path.join(bad, "payroll_unit_v2.parquet"))
    raw_bad = RawTables(spark, bad, {"payroll_unit": os.path.join(bad, "payroll_unit_v2.parquet")})
    report = {(r.table_name, r.column_name): r for r in schema_report(spark, raw_bad, ["payroll_unit"]).collect()}
    assert report[("payroll_unit", "code")].found_type == "string" and not report[("payroll_unit", "code")].ok
    assert report[("payroll_unit", "extra")].expected_type is None
    with pytest.raises(SchemaMismatch):
        require_valid_schemas(spark, raw_bad, ["payroll_unit"])


def test_refresh_restart_skips_complete_tables(spark, sf001, scratch_dir, monkeypatch):
    raw = RawTables(spark, sf001)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    original = TableStore.write

    def stop_at_inflation(self, name, *args, **kwargs):
        if name == "food_inflation_ranking":
            raise RuntimeError("stopped")
        return original(self, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "write", stop_at_inflation)
    with pytest.raises(RuntimeError):
        refresh.refresh_stale(raw, store)
    monkeypatch.setattr(TableStore, "write", original)
    fresh = TableStore(spark, store.root)
    versions = {n: fresh.latest(n).version for n in ("build_primary", "wage_change_by_industry")}
    counts = {r.table_name: r.n_rows for r in refresh.refresh_stale(raw, fresh).collect()}
    assert {n: fresh.latest(n).version for n in versions} == versions
    assert counts["food_inflation_ranking"] == jobs.food_inflation_ranking(spark, sf001).count()
    assert len(counts) == 8
    assert not any(r.rebuilt for r in refresh.refresh_stale(raw, fresh).collect())


def test_refresh_one_table_at_a_time_gives_the_same_tables(spark, sf001, scratch_dir):
    raw = RawTables(spark, sf001)
    side_by_side = TableStore(spark, os.path.join(scratch_dir, "side"))
    one_by_one = TableStore(spark, os.path.join(scratch_dir, "serial"))
    a = [tuple(r) for r in refresh.refresh_stale(raw, side_by_side).collect()]
    b = [tuple(r) for r in refresh.refresh_stale(raw, one_by_one, parallel=1).collect()]
    assert a == b and len(a) == 8
    for name in ("wage_change_by_industry", "gdp_comovement_summary"):
        assert sorted(side_by_side.read(name).collect()) == sorted(one_by_one.read(name).collect())



def test_only_tables_behind_changed_inputs_are_rebuilt(spark, sf001, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    now = RawTables(spark, sf001)
    earlier = os.path.join(scratch_dir, "economies.parquet")
    now.economies().where(F.col("year") != 2018).write.parquet(earlier)
    assert all(r.rebuilt for r in refresh.refresh_stale(RawTables(spark, sf001, {"economies": earlier}), store).collect())
    files = {name: store.latest(name).parts() for name in ("build_primary", "food_inflation_ranking")}
    rebuilt = {r.table_name for r in refresh.refresh_stale(now, store).collect() if r.rebuilt}
    assert rebuilt == {"build_secondary", "gdp_wage_price_growth", "gdp_comovement_summary"}
    assert {name: store.latest(name).parts() for name in files} == files
    assert sorted(store.read("gdp_wage_price_growth").collect()) == sorted(jobs.gdp_wage_price_growth(spark, sf001).collect())


def test_reports_read_the_stored_table_until_its_inputs_change(spark, scratch_dir):
    wages = [wage(i, 1000 + i, 2018) for i in range(4)]
    folder = write_raw(spark, scratch_dir + "/raw", payroll=wages, price=[price(i, 10.0, 111301, week(2018)) for i in range(4)])
    first = jobs.top_foods_by_price(spark, folder)
    again = jobs.top_foods_by_price(spark, folder)
    assert [r.mean_price for r in first.collect()] == [10]
    assert "price.parquet" not in _plan(again) and "year=2018" in _plan(again)
    assert jobs.store_for(spark, folder).latest(jobs.PRIMARY_TABLE).version == 1
    more = spark.createDataFrame([price(9, 60.0, 111301, week(2018))], RawTables(spark, folder).price().schema)
    more.write.mode("append").parquet(folder + "/price.parquet")
    assert [r.mean_price for r in jobs.top_foods_by_price(spark, folder).collect()] == [20]
    assert jobs.store_for(spark, folder).latest(jobs.PRIMARY_TABLE).version == 2


def test_a_folded_batch_makes_results_stale(spark, scratch_dir):
    folder = write_raw(spark, scratch_dir + "/raw", payroll=[wage(i, 1000, 2018) for i in range(4)],
                       price=[price(i, 10.0, 111301, week(2018)) for i in range(4)])
    assert all(r.rebuilt for r in jobs.refresh_stale_results(spark, folder).collect())
    new = spark.createDataFrame([wage(9, 2000, 2018)], RawTables(spark, folder).payroll().schema)
    jobs.fold_into_primary(spark, folder, new, RawTables(spark, folder).price().limit(0))
    rebuilt = {r.table_name for r in jobs.refresh_stale_results(spark, folder).collect() if r.rebuilt}
    assert rebuilt == set(refresh.RESULTS)


def test_a_deviating_second_file_stops_every_build(spark, scratch_dir):
    folder = write_raw(spark, scratch_dir + "/raw")
    odd = spark.createDataFrame([], "code string, name string")  # payroll_unit codes are numbers
    odd.write.mode("append").parquet(folder + "/payroll_unit.parquet")
    spark.createDataFrame([], "country string, year int").write.mode("append").parquet(folder + "/economies.parquet")
    bad = {(r.table_name, r.column_name): r.found_type for r in jobs.validate_raw_schemas(spark, folder).collect() if not r.ok}
    assert bad[("payroll_unit", "code")] == "string" and bad[("economies", "gdp")] is None
    assert set(t for t, _ in bad) == {"payroll_unit", "economies"}
    for job in (jobs.build_primary, jobs.build_primary_custom, jobs.build_secondary, jobs.wage_change_by_industry,
                jobs.gdp_comovement_summary, jobs.refresh_all_results):
        with pytest.raises(SchemaMismatch):
            job(spark, folder)


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_fact_table_plan_pushes_filters_and_broadcasts_wages(spark, sf001):
    plan = _plan(jobs.primary_frame(spark, sf001))
    assert "PushedFilters: [IsNotNull(date_from), GreaterThanOrEqual(date_from" in plan
    assert "EqualTo(value_type_code,5958)" in plan
    assert "ReadSchema: struct<value:double,category_code:bigint,date_from:timestamp>" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "Window" not in plan


def test_growth_windows_run_on_yearly_aggregates(spark, sf001):
    plan = _plan(jobs.price_wage_growth_gap(spark, sf001))
    # The table is read back from the store: the plan is a scan of the written result.
    assert "Scan parquet" in plan
    from basketlens.plans import results

    gap_plan = _plan(results.price_wage_growth_gap(jobs.primary_frame(spark, sf001)))
    tree = gap_plan.split("\n\n")[0]
    window_at = tree.index("Window")
    assert "HashAggregate" in tree[window_at:]  # the window consumes the per-year aggregate below it
