"""The fact and macro tables on hand-made rows and on the shared test tables."""

from decimal import Decimal

import pytest

from basketlens import jobs
from basketlens.plans import primary, secondary
from tests.fixtures import price, wage, week, write_raw
from tests.oracle import diff


def _fact(spark, folder):
    return {(r.year, r.industry_name, r.food_code): r for r in jobs.primary_frame(spark, folder).collect()}


def test_wage_row_filters_and_support(spark, scratch_dir):
    payroll = [
        wage(1, 100, 2010), wage(2, 200, 2010),            # A 2010: mean 150, kept
        wage(3, 300, 2010, branch="B"),                     # B 2010: one row, below support
        wage(4, None, 2010, branch="C"), wage(5, 0, 2010, branch="C"), wage(6, -1, 2010, branch="C"),
        wage(7, 100, 2010, branch=None), wage(8, 100, 2010, branch="Z"), wage(9, 100, 2010, branch="Z"),
        wage(10, 100, 2010, vt=316), wage(11, 100, 2010, unit=80403), wage(12, 100, 2010, calc=100),
        wage(13, 100, 2005), wage(14, 100, 2019), wage(15, 100, 2005), wage(16, 100, 2019),
        wage(17, 500, 2011, branch="B "), wage(18, 600, 2011, branch="B"),  # trailing blank joins
    ]
    prices = [price(i, 10.0, 111301, week(y)) for i, y in enumerate([2010] * 3 + [2011] * 3, start=100)]
    folder = write_raw(spark, scratch_dir + "/raw", payroll=payroll, price=prices)
    fact = _fact(spark, folder)
    assert set(fact) == {(2010, "Agriculture", 111301), (2011, "Mining", 111301)}
    assert fact[(2010, "Agriculture", 111301)].avg_wage == Decimal("150.00")
    assert fact[(2011, "Mining", 111301)].avg_wage == Decimal("550.00")
    assert fact[(2011, "Mining", 111301)].purchasing_power == Decimal("55.00")
    assert not diff(jobs.primary_frame(spark, folder), folder, primary.PRIMARY_SQL)


def test_price_support_zero_mean_and_utc_year(spark, scratch_dir):
    payroll = [wage(1, 1000, y) for y in (2006, 2007)] + [wage(2 + y, 1000, y) for y in (2006, 2007)]
    prices = [
        price(1, 10.0, 111301, week(2006)), price(2, 11.0, 111301, week(2006)),            # 2 rows: dropped
        price(3, 0.004, 118201, week(2006)), price(4, 0.004, 118201, week(2006)),
        price(5, 0.004, 118201, week(2006)),                                               # mean 0.00: dropped
        price(6, 10.0, 114201, week(2007, 1, 1)),                                          # UTC year 2006
        price(7, 20.0, 114201, week(2007, 1, 1)), price(8, 30.0, 114201, week(2007, 1, 1)),
        price(9, 10.0, 114201, week(2007, 1, 1)),                                          # repeated row counts
        price(10, None, 114201, week(2006)), price(11, -3.0, 114201, week(2006)),
        price(12, 10.0, 999999, week(2006)), price(13, 10.0, 999999, week(2006)),
        price(14, 10.0, 999999, week(2006)),                                               # unknown code
    ]
    folder = write_raw(spark, scratch_dir + "/raw", payroll=payroll, price=prices)
    fact = _fact(spark, folder)
    assert set(fact) == {(2006, "Agriculture", 114201)}
    row = fact[(2006, "Agriculture", 114201)]
    assert (row.price, row.purchasing_power) == (Decimal("17.50"), Decimal("57.14"))
    means = {(r.food_code, r.year): r for r in jobs.food_price_yearly_means(spark, folder).collect()}
    assert means[(118201, 2006)].price == Decimal("0.00")
    assert not diff(jobs.primary_frame(spark, folder), folder, primary.PRIMARY_SQL)


def test_secondary_dedup_and_size_class(spark, scratch_dir):
    countries = [
        ("Big", "B", "Western Europe", 50_000_001.0, 1.0),
        ("Mid", "M", "Eastern Europe", 50_000_000.0, 1.0),
        ("Mid", "M", "Eastern Europe", 50_000_000.0, 1.0),     # repeated row
        ("Small", None, "Nordic Countries", 1_000_000.0, 1.0),
        ("Far", "F", "Asia", 5_000_000.0, 1.0),
        ("Empty", "E", "Baltic Countries", 0.0, 1.0),
    ]
    economies = [
        ("Big", 2010, 1000.0, 1.0, None, None),
        ("Mid", 2010, 300.0, 1.0, 30.0, 10.0), ("Mid", 2010, 300.0, 1.0, 30.0, 10.0),
        ("Mid", 2011, 310.0, 1.0, 30.0, None), ("Mid", 2011, 320.0, 1.0, 30.0, None),  # revised gdp
        ("Small", 2005, 10.0, 1.0, None, None), ("Small", 2010, -1.0, 1.0, None, None),
        ("Small", 2012, 5.0, 1.0, None, None), ("small", 2012, 5.0, 1.0, None, None),
        ("Far", 2010, 10.0, 1.0, None, None), ("Empty", 2010, 10.0, 1.0, None, None),
    ]
    folder = write_raw(spark, scratch_dir + "/raw", countries=countries, economies=economies)
    rows = jobs.secondary_frame(spark, folder).collect()
    got = sorted((r.country, r.year, r.gdp, r.size_class) for r in rows)
    assert got == [
        ("Big", 2010, 1000.0, "VELKÁ"),
        ("Mid", 2010, 300.0, "STŘEDNÍ"),
        ("Mid", 2011, 310.0, "STŘEDNÍ"),
        ("Mid", 2011, 320.0, "STŘEDNÍ"),
        ("Small", 2012, 5.0, "VELMI_MALÁ"),
    ]
    assert not diff(jobs.secondary_frame(spark, folder), folder, secondary.SECONDARY_SQL)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd_dir"])
def test_stage_builds_match_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert not diff(jobs.primary_frame(spark, folder), folder, primary.PRIMARY_SQL)
    assert not diff(jobs.secondary_frame(spark, folder), folder, secondary.SECONDARY_SQL)
    assert not diff(jobs.wage_yearly_means(spark, folder), folder, primary.WAGE_YEARLY_MEANS_SQL)
    assert not diff(jobs.food_price_yearly_means(spark, folder), folder, primary.FOOD_PRICE_YEARLY_MEANS_SQL)


def test_build_writes_a_year_partitioned_table(spark, sf001):
    written = jobs.build_primary(spark, sf001)
    store = jobs.store_for(spark, sf001)
    commit = store.latest(jobs.PRIMARY_TABLE)
    assert commit.partition_by == "year"
    assert commit.n_rows == written.count() == jobs.primary_frame(spark, sf001).count()
    again = jobs.build_primary(spark, sf001)
    store.refresh()
    assert store.latest(jobs.PRIMARY_TABLE).version == commit.version + 1
    assert again.count() == commit.n_rows
