"""Versioned tables: atomic replacement, partition replacement, batch ledger."""

import pytest
from pyspark.sql import functions as F

from basketlens.sources.store import TableStore


def _df(spark, rows):
    return spark.createDataFrame(rows, "year int, k string, v long")


def test_write_read_and_versions(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert store.latest("t") is None
    store.write("t", _df(spark, [(2006, "a", 1), (2007, "b", 2)]), partition_by="year", batch="b1")
    store.write("t", _df(spark, [(2008, "c", 3)]), partition_by="year", batch="b2")
    commit = store.latest("t")
    assert commit.version == 2 and commit.n_rows == 1
    assert [tuple(r) for r in store.read("t").collect()] == [(2008, "c", 3)]
    assert store.batches("t") == {"b2"}  # the second write replaced what the first one held
    assert store.read("t").columns == ["year", "k", "v"]


def test_failed_write_keeps_previous_version(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", _df(spark, [(2006, "a", 1)]))
    failing = _df(spark, [(2006, "a", 0)]).withColumn("v", (F.lit(1) / F.col("v")).cast("long"))
    with pytest.raises(Exception):
        store.write("t", failing)
    assert store.latest("t").version == 1
    assert [tuple(r) for r in store.read("t").collect()] == [(2006, "a", 1)]


def test_replace_parts_keeps_untouched_partitions(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", _df(spark, [(2006, "a", 1), (2007, "b", 2), (2008, "c", 3)]), partition_by="year")
    before = store.latest("t").parts()
    store.replace_parts("t", _df(spark, [(2007, "b", 20), (2009, "d", 4)]), "year", [2007, 2009], batch="x")
    after = store.latest("t").parts()
    assert after["2006"] == before["2006"] and after["2008"] == before["2008"]
    assert after["2007"] != before["2007"]
    got = sorted(tuple(r) for r in store.read("t").collect())
    assert got == [(2006, "a", 1), (2007, "b", 20), (2008, "c", 3), (2009, "d", 4)]
    # A touched partition without new rows disappears.
    store.replace_parts("t", _df(spark, []), "year", [2006])
    assert sorted(r.year for r in store.read("t").collect()) == [2007, 2008, 2009]


def test_replacing_parts_computes_the_new_rows_once(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", _df(spark, [(2006, "a", 1), (2007, "b", 2)]), partition_by="year")
    computed = spark.sparkContext.accumulator(0)

    def counted(v):
        computed.add(1)
        return v

    # A repeated row, and a row whose key and value are NULL.
    rows = [(2007, "b", 20), (2007, "b", 20), (2008, None, None)]
    new = _df(spark, rows).withColumn("v", F.udf(counted, "long")("v"))
    store.replace_parts("t", new, "year", [2007, 2008])
    assert computed.value == len(rows)
    got = [tuple(r) for r in store.read("t").collect()]
    assert sorted(got, key=str) == sorted([(2006, "a", 1), *rows], key=str)


def test_empty_table_keeps_its_schema(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", _df(spark, []), partition_by="year")
    df = store.read("t")
    assert df.count() == 0 and df.columns == ["year", "k", "v"]


def test_driver_rows_keep_schema_values_and_nulls(spark):
    from datetime import datetime, timezone
    from decimal import Decimal

    from pyspark.sql import types as T

    from basketlens.sources.rows import rows_frame

    schema = T.StructType(
        [
            T.StructField("label", T.StringType(), False),
            T.StructField("n", T.LongType(), False),
            T.StructField("share", T.DecimalType(18, 2), True),
            T.StructField("at", T.TimestampType(), True),
        ]
    )
    at = datetime(2018, 12, 31, 23, 30, tzinfo=timezone.utc)
    rows = [("Žďár", 3, Decimal("1.25"), at), ("", 0, None, None)]
    df = rows_frame(spark, rows, schema)
    assert df.schema == schema
    got = df.collect()
    assert [tuple(r)[:3] for r in got] == [("Žďár", 3, Decimal("1.25")), ("", 0, None)]
    assert got[1].at is None
    assert df.select(F.year("at")).first()[0] == 2018
    assert rows_frame(spark, [], schema).count() == 0
