"""Streaming maintenance of yearly means, de-duplication, rejects and stage tables.

Sources are folders of Parquet files read with declared schemas (optionally
limited by a file-name glob and a number of files per micro-batch).

* Yearly means: the filtered observations are aggregated into exact sums
  and counts per group in Spark's state store. There is no watermark: the
  number of groups is bounded by codebook size times years, so state stays
  small and a late row still updates its group. Each micro-batch's updated
  groups are merged into a store table (only the touched year partitions
  are rewritten); the merge is tagged with the epoch, so a replayed epoch
  after a restart is skipped. Codebooks only tell which rows count: each
  micro-batch broadcasts their codes as they are, without a shuffle.
* De-duplication, rejects and the macro table append to Spark's file sink,
  whose commit log makes the output exactly-once across restarts.
* The fact table is rebuilt for the touched years from the group state
  after each micro-batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.numeric import exact_sum, mean_from_parts, round_half_up
from basketlens.operators.joins import maybe_broadcast
from basketlens.plans import diagnostics, primary, secondary
from basketlens.plans.incremental import PRIMARY_TABLE, primary_from_state
from basketlens.session import path_join
from basketlens.settings import PrimaryParams, SecondaryParams
from basketlens.sources.schemas import RAW_SCHEMAS
from basketlens.sources.store import TableStore


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A raw table as a stream of Parquet files, with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


class MergeByKey:
    """``foreachBatch`` sink: replace the rows of updated keys in a store table.

    The table is partitioned by ``year``; only years present in the
    micro-batch are rewritten. The commit carries ``<run>-<epoch>`` so a
    replayed epoch is not merged twice.
    """

    def __init__(self, store: TableStore, table: str, keys: Sequence[str], run: str, after=None):
        self.store = store
        self.table = table
        self.keys = list(keys)
        self.run = run
        self.after = after

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        tag = f"{self.run}-{epoch_id}"
        batch = batch.persist()
        try:
            # A few years at most, so one task puts them together.
            years = sorted(r.year for r in batch.select("year").distinct().coalesce(1).collect())
            # A first batch without rows still makes the (empty) table, so that it can be read.
            wanted = bool(years) or not self.store.exists(self.table)
            if wanted and not self.store.holds(self.table, tag):
                if self.store.exists(self.table):
                    merged = self._merged(self.store.read(self.table).where(F.col("year").isin(*years)), batch)
                else:
                    merged = batch
                self.store.replace_parts(self.table, merged, "year", years, batch=tag)
            if self.after is not None and wanted:
                self.after(years, tag)
        finally:
            batch.unpersist()

    def _merged(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """Stored rows, with those of the batch in place of rows with the same keys.

        The plan names the batch only once: Spark does not find a second mention in
        its cache, and would restore and save the whole state of the stream again.
        """
        values = [c for c in batch.columns if c not in self.keys]
        rows = stored.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_new").alias("_row"))
        return newest.select(*self.keys, "_row.*")


def _run_name(checkpoint: str) -> str:
    return "stream-" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


def _start(df: DataFrame, sink: MergeByKey, checkpoint: str, mode: str = "update") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# -- yearly means --------------------------------------------------------------

PRICE_GROUPS = "stream_price_groups"
WAGE_GROUPS = "stream_wage_groups"


def price_group_stream(price: DataFrame, categories: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """Running exact sum and count per (food, year) of accepted price rows."""
    known = maybe_broadcast(categories.select(F.col("code").alias("food_code")))
    rows = primary.price_rows(price, params).join(known, "food_code", "left_semi")
    return rows.groupBy("food_code", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), exact_sum("value").alias("value_sum")
    )


def wage_group_stream(payroll: DataFrame, branches: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """Running exact sum and count per (year, branch) of accepted payroll rows."""
    known = maybe_broadcast(branches.select(F.col("code").alias("branch_code")))
    rows = primary.wage_rows(payroll, params).join(known, "branch_code", "left_semi")
    return rows.groupBy("year", "branch_code").agg(
        F.count(F.lit(1)).alias("n_rows"), exact_sum("value").alias("value_sum")
    )


def maintain_price_means(
    price: DataFrame, categories: DataFrame, store: TableStore, checkpoint: str,
    params: PrimaryParams = PrimaryParams(),
) -> DataFrame:
    """Run the price stream to its end; return supported yearly mean prices."""
    sink = MergeByKey(store, PRICE_GROUPS, ["food_code", "year"], _run_name(checkpoint))
    run_to_end(_start(price_group_stream(price, categories, params), sink, checkpoint))
    groups = store.read(PRICE_GROUPS).where(F.col("n_rows") >= params.min_price_rows)
    return groups.select(
        "food_code",
        F.col("year").cast("int"),
        F.col("n_rows").cast("long"),
        round_half_up(mean_from_parts("value_sum", "n_rows"), 2).alias("price"),
    )


def maintain_wage_means(
    payroll: DataFrame, branches: DataFrame, store: TableStore, checkpoint: str,
    params: PrimaryParams = PrimaryParams(),
) -> DataFrame:
    """Run the payroll stream to its end; return supported yearly mean wages."""
    sink = MergeByKey(store, WAGE_GROUPS, ["year", "branch_code"], _run_name(checkpoint))
    run_to_end(_start(wage_group_stream(payroll, branches, params), sink, checkpoint))
    groups = store.read(WAGE_GROUPS).where(F.col("n_rows") >= params.min_wage_rows)
    return groups.select(
        F.col("year").cast("int"),
        "branch_code",
        F.col("n_rows").cast("long"),
        round_half_up(mean_from_parts("value_sum", "n_rows"), 2).alias("avg_wage"),
    )


# -- de-duplication and rejects -----------------------------------------------

def dedup_price_stream(price: DataFrame, sink_dir: str, checkpoint: str) -> DataFrame:
    """Append every price id once to a Parquet sink; return the sink contents.

    Copies of an id are whole-row copies, so keeping the first arrival is
    exact. The state store remembers every id seen (bounded by the ids,
    spread over the shuffle partitions of the state).
    """
    query = (
        price.dropDuplicates(["id"])
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return price.sparkSession.read.schema(RAW_SCHEMAS["price"]).parquet(sink_dir)


def split_price_stream(
    price: DataFrame, categories: DataFrame, accepted_dir: str, rejected_dir: str, checkpoint_root: str,
    params: PrimaryParams = PrimaryParams(),
) -> tuple[DataFrame, DataFrame]:
    """Route price rows to an accepted and a quarantine sink (with reason)."""
    accepted, rejected = diagnostics.split_price_rows(price, categories, params)
    queries = []
    for df, out, name in ((accepted, accepted_dir, "accepted"), (rejected, rejected_dir, "rejected")):
        queries.append(
            df.writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", path_join(checkpoint_root, name))
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    for q in queries:
        run_to_end(q)
    spark = price.sparkSession
    rejected_schema = T.StructType(RAW_SCHEMAS["price"].fields + [T.StructField("reason", T.StringType(), True)])
    return (
        spark.read.schema(RAW_SCHEMAS["price"]).parquet(accepted_dir),
        spark.read.schema(rejected_schema).parquet(rejected_dir),
    )


# -- stage tables --------------------------------------------------------------

STAGE_GROUPS = "stream_stage_groups"


def stage_group_stream(
    payroll: DataFrame, price: DataFrame, branches: DataFrame, categories: DataFrame,
    params: PrimaryParams = PrimaryParams(),
) -> DataFrame:
    """Both streams as one running aggregate keyed by (side, code, year)."""
    known_branch = maybe_broadcast(branches.select(F.col("code").alias("branch_code")))
    known_food = maybe_broadcast(categories.select(F.col("code").alias("food_code")))
    wages = primary.wage_rows(payroll, params).join(known_branch, "branch_code", "left_semi").select(
        F.lit("WAGE").alias("side"), F.col("branch_code").alias("code"), "year",
        F.col("value").cast("decimal(22,12)").alias("value"),
    )
    prices = primary.price_rows(price, params).join(known_food, "food_code", "left_semi").select(
        F.lit("PRICE").alias("side"), F.col("food_code").cast("string").alias("code"), "year",
        F.col("value").cast("decimal(22,12)").alias("value"),
    )
    return wages.unionByName(prices).groupBy("side", "code", "year").agg(
        F.count(F.lit(1)).alias("n_rows"), exact_sum("value").alias("value_sum")
    )


def maintain_primary(
    payroll: DataFrame,
    price: DataFrame,
    branches: DataFrame,
    units: DataFrame,
    categories: DataFrame,
    store: TableStore,
    checkpoint: str,
    params: PrimaryParams = PrimaryParams(),
) -> DataFrame:
    """Keep the fact table current from payroll and price streams; return it."""

    def rebuild(years: list[int], tag: str) -> None:
        if store.holds(PRIMARY_TABLE, tag):
            return
        state = store.read(STAGE_GROUPS).where(F.col("year").isin(*years))
        wage_state = state.where(F.col("side") == "WAGE").select(
            "year", F.col("code").alias("branch_code"), F.lit(params.unit).cast("long").alias("unit_code"),
            "n_rows", "value_sum",
        )
        price_state = state.where(F.col("side") == "PRICE").select(
            F.col("code").cast("long").alias("food_code"), "year", "n_rows", "value_sum"
        )
        rows = primary_from_state(wage_state, price_state, branches, units, categories, params)
        store.replace_parts(PRIMARY_TABLE, rows, "year", years, batch=tag)

    sink = MergeByKey(store, STAGE_GROUPS, ["side", "code", "year"], _run_name(checkpoint), after=rebuild)
    run_to_end(_start(stage_group_stream(payroll, price, branches, categories, params), sink, checkpoint))
    return store.read(PRIMARY_TABLE)


def maintain_secondary(
    economies: DataFrame, countries: DataFrame, sink_dir: str, checkpoint: str,
    params: SecondaryParams = SecondaryParams(),
) -> DataFrame:
    """Keep the macro table current from an economies stream; return it.

    Identical result rows are kept once by streaming de-duplication over all
    columns; the state holds one entry per distinct country-year figure set.
    """
    european = maybe_broadcast(secondary.european_countries(countries, params))
    rows = secondary.join_countries(secondary.period_economies(economies, params), european)
    out = secondary.finish_secondary(rows.dropDuplicates())
    query = (
        out.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return economies.sparkSession.read.schema(out.schema).parquet(sink_dir).select(*secondary.SECONDARY_COLUMNS)
