"""Stored stage and result tables, and which of them are out of date.

Every stored table carries fingerprints of the raw tables behind it, those it
reads through a stage table included. A table is current as long as the raw
files look the same (path, length, time of change; contents are not read).
Reports read current stage tables instead of the raw ones; a refresh rebuilds
exactly the tables that are out of date, in dependency order, and leaves the
files of the others alone.

Every table is written as a new version of the table store, so a stop leaves
each table readable, complete and with the inputs it was really built from;
the next refresh goes on with the tables that are still out of date.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketlens.plans import results
from basketlens.plans.incremental import PRIMARY_TABLE, SECONDARY_TABLE, PrimaryMaintainer, SecondaryMaintainer
from basketlens.settings import PrimaryParams
from basketlens.sources.raw import RawTables, require_valid_schemas
from basketlens.sources.rows import rows_frame
from basketlens.sources.store import TableStore

# Raw tables behind each stage table.
STAGE_INPUTS = {
    PRIMARY_TABLE: ("payroll", "payroll_branch", "payroll_unit", "price", "price_category"),
    SECONDARY_TABLE: ("countries", "economies"),
}
BOTH_STAGES = tuple(STAGE_INPUTS)


class ResultTable(NamedTuple):
    """How a result table follows from which stage tables."""

    compute: Callable[[StoredTables], DataFrame]
    stages: tuple[str, ...] = (PRIMARY_TABLE,)


RESULTS: dict[str, ResultTable] = {
    "wage_change_by_industry": ResultTable(lambda t: results.wage_change(t.primary())),
    "purchasing_power_change": ResultTable(lambda t: results.power_change(t.primary())),
    "food_inflation_ranking": ResultTable(lambda t: results.food_inflation(t.primary())),
    "price_wage_growth_gap": ResultTable(lambda t: results.price_wage_growth_gap(t.primary())),
    "gdp_wage_price_growth": ResultTable(
        lambda t: results.gdp_wage_price_growth(t.primary(), t.secondary()), BOTH_STAGES
    ),
    "gdp_comovement_summary": ResultTable(lambda t: results.gdp_comovement(t.primary(), t.secondary()), BOTH_STAGES),
}


def primary_table_name(params: PrimaryParams) -> str:
    """Name of the stored fact table for a span of years and minimum group sizes."""
    if params == PrimaryParams():
        return PRIMARY_TABLE
    return f"{PRIMARY_TABLE}_{params.first_year}_{params.last_year}_{params.min_wage_rows}_{params.min_price_rows}"


class StoredTables:
    """The stored tables of one raw folder.

    ``primary``, ``secondary`` and ``result`` return the stored table and build it
    first where it is missing or out of date. The raw files are listed once per
    object, so all tables read through one object see the same state of them.
    """

    def __init__(self, raw: RawTables, store: TableStore):
        self.raw = raw
        self.store = store
        self._fingerprints: dict[str, str] = {}

    def _inputs(self, stage: str) -> dict[str, str]:
        """Present fingerprints of the raw tables behind a stage table."""
        names = STAGE_INPUTS[stage]
        missing = [name for name in names if name not in self._fingerprints]
        if missing:
            self._fingerprints.update(self.raw.fingerprints(missing))
        return {name: self._fingerprints.get(name, "none") for name in names}

    def _stage_inputs(self, stages: tuple[str, ...]) -> dict[str, str]:
        """What stands behind the stored stage tables, batches folded into them included."""
        return {key: value for stage in stages for key, value in self.store.latest(stage).inputs.items()}

    def is_current(self, name: str) -> bool:
        """Whether a stored table is what a build from the present raw tables, and batches since, would give."""
        latest = self.store.latest(name)
        if latest is None:
            return False
        if name not in RESULTS:
            stage = name if name in STAGE_INPUTS else PRIMARY_TABLE
            return self._inputs(stage).items() <= latest.inputs.items()
        stages = RESULTS[name].stages
        return all(self.is_current(stage) for stage in stages) and latest.inputs == self._stage_inputs(stages)

    def _ensure(self, name: str, build: Callable[[], None]) -> DataFrame:
        if not self.is_current(name):
            build()
        return self.store.read(name)

    # -- stage tables ---------------------------------------------------------
    def maintainer(self, params: PrimaryParams = PrimaryParams(), table: str = PRIMARY_TABLE) -> PrimaryMaintainer:
        raw = self.raw
        return PrimaryMaintainer(
            self.store, raw.payroll_branch(), raw.payroll_unit(), raw.price_category(), params, table
        )

    def build_primary(self, params: PrimaryParams = PrimaryParams()) -> None:
        """Build the fact table from the raw tables, whatever is stored."""
        table = primary_table_name(params)
        require_valid_schemas(self.raw.spark, self.raw, list(STAGE_INPUTS[PRIMARY_TABLE]))
        self.maintainer(params, table).build(self.raw.payroll(), self.raw.price(), self._inputs(PRIMARY_TABLE))

    def build_secondary(self) -> None:
        """Build the macro table from the raw tables, whatever is stored."""
        require_valid_schemas(self.raw.spark, self.raw, list(STAGE_INPUTS[SECONDARY_TABLE]))
        maintainer = SecondaryMaintainer(self.store, self.raw.countries())
        maintainer.build(self.raw.economies(), self._inputs(SECONDARY_TABLE))

    def primary(self, params: PrimaryParams = PrimaryParams()) -> DataFrame:
        return self._ensure(primary_table_name(params), lambda: self.build_primary(params))

    def secondary(self) -> DataFrame:
        return self._ensure(SECONDARY_TABLE, self.build_secondary)

    # -- result tables --------------------------------------------------------
    def build_result(self, name: str) -> None:
        """Compute a result table from the stage tables, whatever is stored."""
        rows = RESULTS[name].compute(self)
        self.store.write(name, rows, inputs=self._stage_inputs(RESULTS[name].stages))

    def result(self, name: str) -> DataFrame:
        return self._ensure(name, lambda: self.build_result(name))


def _run_concurrently(steps: list[Callable[[], None]], parallel: int) -> None:
    """Run independent steps, up to ``parallel`` at a time; re-raise the first failure.

    Each step submits its own Spark jobs; the cluster runs them side by side.
    Steps that do not fail still finish, so a restart has less to redo.
    """
    if parallel <= 1 or len(steps) <= 1:
        for step in steps:
            step()
        return
    with ThreadPoolExecutor(max_workers=min(parallel, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
    for future in futures:
        future.result()


def refresh_stale(raw: RawTables, store: TableStore, parallel: int = len(RESULTS)) -> DataFrame:
    """Rebuild the tables that are out of date; one row (table_name, rebuilt, n_rows) per table.

    The stage tables are built side by side, then the result tables, which
    depend only on them (up to ``parallel`` at a time; 1 builds one table after
    another).
    """
    tables = StoredTables(raw, store)
    stages = {PRIMARY_TABLE: tables.build_primary, SECONDARY_TABLE: tables.build_secondary}
    derived = {name: partial(tables.build_result, name) for name in RESULTS}
    names = [*stages, *derived]
    stale = [name for name in names if not tables.is_current(name)]
    if stale:
        require_valid_schemas(raw.spark, raw, [table for inputs in STAGE_INPUTS.values() for table in inputs])
    for group in (stages, derived):
        _run_concurrently([build for name, build in group.items() if name in stale], parallel)
    rows = [(name, name in stale, store.latest(name).n_rows) for name in names]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("rebuilt", T.BooleanType(), False),
            T.StructField("n_rows", T.LongType(), False),
        ]
    )
    return rows_frame(raw.spark, rows, schema)
