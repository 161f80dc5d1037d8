"""Building the stage tables and folding new batches into them.

Fact table: its means are rounded, so a touched year could not be worked out
again from the table alone. Every version therefore holds two more datasets,
the exact sum and count of the filtered observations per wage group (year,
trimmed branch code) and per price group (food, year). A build scans each raw
table once into these sums and derives the fact rows from them. Folding a batch
aggregates only the batch, adds it to the sums of the years it touches and
derives exactly those years anew; other years keep their files. Sums are exact,
so the result equals a build over old plus new rows.

Fact rows and sums of a version become visible in one commit that names the
batch: a stop before it leaves the old version, a repeat after it finds the batch
and does nothing, and a later whole build forgets all batches before it.
Without an explicit id, a batch is identified by a fingerprint of its row ids.

Macro table: merging a batch of economy figures builds the macro rows of
the batch, unions them with the stored rows of the same years and keeps
identical rows once, exactly like a full rebuild; only those years are
rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numeric import exact_sum, mean_from_parts, round_half_up
from basketlens.operators.joins import join_dimension
from basketlens.plans import primary, secondary
from basketlens.settings import PrimaryParams, SecondaryParams
from basketlens.sources.store import Commit, TableStore

PRIMARY_TABLE = "build_primary"
SECONDARY_TABLE = "build_secondary"
# Datasets that belong to a version of the fact table, beside its rows.
WAGE_SUMS = "wage_sums"
PRICE_SUMS = "price_sums"
WAGE_KEYS = ["year", "branch_code", "unit_code"]
PRICE_KEYS = ["food_code", "year"]
# Keys that order rows within a year when stage tables are written.
PRIMARY_CLUSTER = ("food_code", "industry_name")
SECONDARY_CLUSTER = ("country",)


def wage_partials(payroll: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """Exact sum and count per wage group of the filtered payroll rows."""
    return primary.wage_rows(payroll, params).groupBy(*WAGE_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), exact_sum("value").alias("value_sum")
    )


def price_partials(price: DataFrame, params: PrimaryParams = PrimaryParams()) -> DataFrame:
    """Exact sum and count per price group of the filtered price rows."""
    return primary.price_rows(price, params).groupBy(*PRICE_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"), exact_sum("value").alias("value_sum")
    )


def add_partials(state: DataFrame, partials: DataFrame, keys: list[str]) -> DataFrame:
    """Group-wise sum of two partial-aggregate tables."""
    return state.unionByName(partials).groupBy(*keys).agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.sum("value_sum").cast("decimal(32,12)").alias("value_sum")
    )


def primary_from_state(
    wage_state: DataFrame,
    price_state: DataFrame,
    branches: DataFrame,
    units: DataFrame,
    categories: DataFrame,
    params: PrimaryParams = PrimaryParams(),
) -> DataFrame:
    """Fact-table rows computed from group sums and counts."""
    w = wage_state.where(F.col("n_rows") >= params.min_wage_rows)
    w = join_dimension(w, branches.select(F.col("code").alias("branch_code"), F.col("name").alias("industry_name")), "branch_code")
    w = join_dimension(w, units.select(F.col("code").alias("unit_code"), F.col("name").alias("wage_unit")), "unit_code")
    wages = w.select(
        "year", "industry_name", "wage_unit",
        round_half_up(mean_from_parts("value_sum", "n_rows"), 2).alias("avg_wage"),
    )
    foods = categories.select(F.col("code").alias("food_code"), F.col("name").alias("food_name"), "price_unit")
    p = join_dimension(price_state.where(F.col("n_rows") >= params.min_price_rows), foods, "food_code")
    prices = p.select(
        "year", "food_code", "food_name", "price_unit",
        round_half_up(mean_from_parts("value_sum", "n_rows"), 2).alias("price"),
    )
    return primary.pair_wages_and_prices(wages, prices, primary.wage_bound(branches, params))


def batch_fingerprint(*batches: DataFrame) -> str:
    """Identity of a batch from its row ids (order-independent)."""
    return "batch-" + "_".join(_fingerprint(df, ["id"]) for df in batches)


def _years(*frames: DataFrame) -> list[int]:
    years: set[int] = set()
    for df in frames:
        years.update(r.year for r in df.select("year").distinct().collect())
    return sorted(years)


class PrimaryMaintainer:
    """Builds the fact table and keeps it current as payroll and price batches arrive."""

    def __init__(
        self,
        store: TableStore,
        branches: DataFrame,
        units: DataFrame,
        categories: DataFrame,
        params: PrimaryParams = PrimaryParams(),
        table: str = PRIMARY_TABLE,
    ):
        self.store = store
        self.branches = branches
        self.units = units
        self.categories = categories
        self.params = params
        self.name = table

    def build(self, payroll: DataFrame, price: DataFrame, inputs: Mapping[str, str] | None = None) -> Commit:
        """Replace everything stored by a build over all given rows; batches folded before are forgotten."""
        return self._commit(wage_partials(payroll, self.params), price_partials(price, self.params), inputs=inputs)

    def fold(self, payroll_batch: DataFrame, price_batch: DataFrame, batch_id: str | None = None) -> str:
        """Fold a batch into the stored table, once; returns the batch id."""
        batch = batch_id or batch_fingerprint(payroll_batch, price_batch)
        if self.store.holds(self.name, batch):
            return batch
        wages, prices = wage_partials(payroll_batch, self.params), price_partials(price_batch, self.params)
        touched = _years(wages, prices)
        of_touched_years = F.col("year").isin(*touched) if touched else F.lit(False)
        merged = [
            add_partials(self.store.read(self.name, dataset).where(of_touched_years), new, keys)
            for dataset, new, keys in ((WAGE_SUMS, wages, WAGE_KEYS), (PRICE_SUMS, prices, PRICE_KEYS))
        ]
        self._commit(*merged, batch=batch, touched=touched)
        return batch

    def _commit(self, wages: DataFrame, prices: DataFrame, **commit) -> Commit:
        """Write group sums, derive the fact rows from what was written, and commit all three at once."""
        sums = [
            self.store.stage(self.name, df, "year", dataset=dataset)
            for dataset, df in ((WAGE_SUMS, wages), (PRICE_SUMS, prices))
        ]
        written = [self.store.read_staged(self.name, s) for s in sums]
        rows = primary_from_state(*written, self.branches, self.units, self.categories, self.params)
        return self.store.commit(self.name, [self.store.stage(self.name, rows, "year", PRIMARY_CLUSTER), *sums], **commit)

    def table(self) -> DataFrame:
        return self.store.read(self.name)


class SecondaryMaintainer:
    """Builds the macro table and merges new or revised economy figures into it."""

    def __init__(self, store: TableStore, countries: DataFrame, params: SecondaryParams = SecondaryParams()):
        self.store = store
        self.countries = countries
        self.params = params

    def build(self, economies: DataFrame, inputs: Mapping[str, str] | None = None) -> Commit:
        """Replace everything stored by a build over all given rows."""
        rows = secondary.build_secondary(self.countries, economies, self.params)
        return self.store.write(SECONDARY_TABLE, rows, "year", cluster_by=SECONDARY_CLUSTER, inputs=inputs)

    def upsert(self, economies_batch: DataFrame, batch_id: str | None = None) -> str:
        """Merge a batch, once; identical rows stay single, revised figures add a row."""
        batch = batch_id or _economies_fingerprint(economies_batch)
        if self.store.holds(SECONDARY_TABLE, batch):
            return batch
        new_rows = secondary.build_secondary(self.countries, economies_batch, self.params)
        touched = _years(new_rows)
        if touched:
            stored = self.store.read(SECONDARY_TABLE).where(F.col("year").isin(*touched))
            merged = stored.unionByName(new_rows).distinct()
        else:
            merged = new_rows
        self.store.replace_parts(SECONDARY_TABLE, merged, "year", touched, batch=batch)
        return batch

    def table(self) -> DataFrame:
        return self.store.read(SECONDARY_TABLE)


def _economies_fingerprint(df: DataFrame) -> str:
    return "economies-" + _fingerprint(df, df.columns)


def _fingerprint(df: DataFrame, columns: list[str]) -> str:
    """Count, xor and modular sum of row hashes: equal multisets give equal text."""
    # A hash skips NULLs, so where they stand is hashed along.
    h = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(h).alias("x"),
        F.sum(F.pmod(h, F.lit(2_147_483_647))).alias("s"),
    ).first()
    return f"{row.n}-{row.x}-{row.s}"
