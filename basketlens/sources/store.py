"""Versioned tables on shared storage with atomic replacement.

A table is a folder that holds one or more datasets: its rows, and what else
belongs to the same version (the fact table keeps the group sums behind its
means). Data of every write goes to a fresh ``run=<id>`` sub-folder (optionally
partitioned, e.g. by ``year``), so a write never overwrites or deletes files a
reader may be using. A write becomes visible only when its commit rows are
appended to the table's ``_versions`` log, one small Parquet file written by a
single task after the data jobs have succeeded. Readers take the newest version
in the log and read exactly the folders it lists:

* a stopped or failed write leaves no commit, so the previous version stays
  the readable, complete table; all datasets of a version appear together;
* a commit with ``touched`` partitions writes only those and lists the
  untouched ones of the previous version again;
* each commit carries an optional ``batch`` tag and the fingerprints of the
  raw tables behind it (``inputs``), so the log also says which batches a
  version contains and whether its inputs have changed since.

Older run folders stay on storage (they are the table's history); removing
them is left to the storage's retention policy. One writer per table at a
time is assumed; of two whole writes that end at once, readers see exactly
one. A store object reads a table's log once and keeps it current with its own
commits; ``refresh`` re-reads the log to see commits made elsewhere.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from basketlens.session import path_join
from basketlens.sources.rows import rows_frame

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("commit_id", T.StringType(), False),
        # Version of the last commit that replaced the whole table.
        T.StructField("whole_version", T.LongType(), False),
        T.StructField("dataset", T.StringType(), False),
        T.StructField("part", T.StringType(), True),
        T.StructField("path", T.StringType(), False),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("batch", T.StringType(), True),
        T.StructField("inputs", T.StringType(), True),
        T.StructField("schema_json", T.StringType(), False),
        T.StructField("partition_by", T.StringType(), True),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)

# The dataset that ``read`` returns unless another one is named.
ROWS = "rows"
# The dataset that holds a table as delimited text.
TEXT = "csv"
# Quotes inside quoted text are doubled; blanks at the ends belong to the text;
# nothing between separators is NULL, and two quotes are empty text.
TEXT_FORMAT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
}
# What the parser puts in place of nothing. It must differ from empty text, which would be taken for NULL too.
TEXT_READ = TEXT_FORMAT | {"nullValue": "\u0000"}


@dataclass(frozen=True)
class Staged:
    """Files of one dataset that are written, but not yet part of any version."""

    dataset: str
    folder: str
    schema: T.StructType
    partition_by: str | None
    parts: tuple[tuple[str | None, str, int], ...]  # (part, path, number of rows)


@dataclass(frozen=True)
class Commit:
    """One version of a table, from its rows in the log."""

    version: int
    whole_version: int
    rows: list[Row]

    def of(self, dataset: str = ROWS) -> list[Row]:
        return [r for r in self.rows if r.dataset == dataset]

    @property
    def datasets(self) -> set[str]:
        return {r.dataset for r in self.rows}

    @property
    def n_rows(self) -> int:
        return sum(r.n_rows for r in self.of())

    @property
    def partition_by(self) -> str | None:
        return self.of()[0].partition_by

    @property
    def batch(self) -> str | None:
        return self.rows[0].batch

    @property
    def inputs(self) -> dict[str, str]:
        """Fingerprints of the raw tables and later batches behind this version, as far as recorded."""
        return json.loads(self.rows[0].inputs or "{}")

    def parts(self, dataset: str = ROWS) -> dict[str | None, str]:
        return {r.part: r.path for r in self.of(dataset)}


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Newest versions as read from the log or written by this store object.
        self._latest: dict[str, Commit | None] = {}

    # -- layout -----------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return path_join(self.root, name)

    def _dataset_dir(self, name: str, dataset: str) -> str:
        return path_join(self.table_dir(name), dataset)

    # -- log of versions ----------------------------------------------------
    def _log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(path_join(self.table_dir(name), "_versions"))
        except AnalysisException:
            return None

    def _load(self, name: str) -> Commit | None:
        log = self._log(name)
        newest = None if log is None else log.agg(F.max(F.struct("version", "commit_id")).alias("top")).first().top
        if newest is None:
            return None
        rows = log.where((F.col("version") == newest.version) & (F.col("commit_id") == newest.commit_id)).collect()
        return Commit(newest.version, rows[0].whole_version, rows)

    def refresh(self, name: str | None = None) -> None:
        """Forget what was read from the log (of one table, or of all)."""
        if name is None:
            self._latest.clear()
        else:
            self._latest.pop(name, None)

    def latest(self, name: str) -> Commit | None:
        """The newest committed version, or None for a table never written."""
        if name not in self._latest:
            self._latest[name] = self._load(name)
        return self._latest[name]

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def _held(self, name: str) -> DataFrame | None:
        """Log rows since the table was last written as a whole."""
        latest = self.latest(name)
        return None if latest is None else self._log(name).where(F.col("version") >= latest.whole_version)

    def holds(self, name: str, batch: str) -> bool:
        """Whether the table contains a batch; the log is filtered, never gathered."""
        latest = self.latest(name)
        if latest is None or latest.batch == batch:
            return latest is not None
        return not self._held(name).where(F.col("batch") == batch).isEmpty()

    def batches(self, name: str) -> set[str]:
        """Tags of all batches since the last whole write, to look at; jobs ask ``holds``."""
        held = self._held(name)
        return set() if held is None else {r.batch for r in held.select("batch").distinct().collect() if r.batch}

    # -- reading ----------------------------------------------------------
    def read(self, name: str, dataset: str = ROWS) -> DataFrame:
        """Current version of a table, or of another dataset that belongs to it."""
        commit = self.latest(name)
        if commit is None or dataset not in commit.datasets:
            raise FileNotFoundError(f"table {name!r} has no committed {dataset!r} under {self.root}")
        rows = commit.of(dataset)
        schema = T.StructType.fromJson(json.loads(rows[0].schema_json))
        return self._read_paths(self._dataset_dir(name, dataset), schema, [r.path for r in rows if r.n_rows > 0])

    def read_staged(self, name: str, staged: Staged) -> DataFrame:
        """Rows of a dataset that is written and not yet committed."""
        return self._read_paths(self._dataset_dir(name, staged.dataset), staged.schema, [p for _, p, n in staged.parts if n > 0])

    def write_text(self, name: str, df: DataFrame, order: Sequence[Column]) -> Commit:
        """Replace a table of text by the rows of ``df`` in order, as one UTF-8 file with a header.

        One task sorts and writes the rows: meant for what people read, not for large tables.
        """
        folder = path_join(self._dataset_dir(name, TEXT), f"run={uuid.uuid4().hex}")
        df.repartition(1).sortWithinPartitions(*order).write.mode("errorifexists").options(**TEXT_FORMAT).csv(folder)
        n_rows = self.spark.read.schema(df.schema).options(**TEXT_READ).csv(folder).count()
        return self.commit(name, [Staged(TEXT, folder, df.schema, None, ((None, folder, n_rows),))])

    def read_text(self, name: str) -> DataFrame:
        """Current version of a table that ``write_text`` wrote."""
        row = self.latest(name).of(TEXT)[0]
        schema = T.StructType.fromJson(json.loads(row.schema_json))
        return self.spark.read.schema(schema).options(**TEXT_READ).csv(row.path)

    def _read_paths(self, base: str, schema: T.StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.option("basePath", base).option("mergeSchema", "false").parquet(*paths)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    # -- writing ----------------------------------------------------------
    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        cluster_by: tuple[str, ...] = (),
        dataset: str = ROWS,
        sampled: bool = True,
    ) -> Staged:
        """Write ``df`` to a fresh folder; readers don't see it before ``commit``.

        A partitioned write is first range-partitioned on the partition column
        and ``cluster_by``: each task then holds a contiguous slice and writes
        one file into one or two partition folders, instead of one small file
        into every folder, and a large partition value still spreads over
        several tasks when ``cluster_by`` splits it.

        Spark finds the ranges from a sample, for which it computes ``df`` once
        more. Without ``sampled`` rows go to tasks by a hash of the partition
        column instead, and adaptive execution splits large tasks and joins small ones.
        """
        folder = path_join(self._dataset_dir(name, dataset), f"run={uuid.uuid4().hex}")
        if partition_by and not sampled:
            df = df.hint("rebalance", F.col(partition_by))
        elif partition_by:
            df = df.repartitionByRange(F.col(partition_by), *[F.col(c) for c in cluster_by])
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(folder)
        written = self.spark.read.schema(df.schema).parquet(folder)
        if partition_by:
            counts = written.groupBy(partition_by).count().collect()
            parts = [(str(r[0]), path_join(folder, f"{partition_by}={r[0]}"), int(r["count"])) for r in counts]
        else:
            parts = [(None, folder, int(written.count()))]
        return Staged(dataset, folder, df.schema, partition_by, tuple(parts))

    def commit(
        self,
        name: str,
        staged: Sequence[Staged],
        batch: str | None = None,
        inputs: Mapping[str, str] | None = None,
        touched: Sequence | None = None,
    ) -> Commit:
        """Make staged datasets the table's newest version, all at once.

        Without ``touched`` they are the whole table. With it, they hold the new
        content of exactly these partitions; all other partitions and datasets
        stay as they are, and the batch is added to the recorded inputs.
        """
        previous = self.latest(name)
        whole = touched is None or previous is None
        version = 1 if previous is None else previous.version + 1
        if inputs is None and not whole:
            inputs = previous.inputs
            if batch:
                key = f"{name} batches"
                inputs[key] = hashlib.sha1(f"{inputs.get(key)} {batch}".encode()).hexdigest()
        keys = {str(t) for t in touched or ()}
        commit_id, now = uuid.uuid4().hex, datetime.now(timezone.utc)
        inputs_json = json.dumps(dict(inputs), sort_keys=True) if inputs else None
        rows: list[tuple] = []

        def add(dataset, part, path, n_rows, schema_json, partition_by) -> None:
            base = version if whole else previous.whole_version
            rows.append((version, commit_id, base, dataset, part, path, n_rows, batch, inputs_json, schema_json, partition_by, now))

        for s in staged:
            parts = list(s.parts)
            if not whole:
                before = previous.of(s.dataset)
                if before and before[0].partition_by != s.partition_by:
                    raise ValueError(f"{s.dataset!r} of table {name!r} is partitioned by {before[0].partition_by!r}")
                parts = [p for p in parts if p[0] in keys]
                parts += [(r.part, r.path, r.n_rows) for r in before if r.part is not None and r.part not in keys]
            for part, path, n_rows in parts or [(None, s.folder, 0)]:
                add(s.dataset, part, path, n_rows, s.schema.json(), s.partition_by)
        if not whole:
            for r in previous.rows:
                if r.dataset not in {s.dataset for s in staged}:
                    add(r.dataset, r.part, r.path, r.n_rows, r.schema_json, r.partition_by)
        rows_frame(self.spark, rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            path_join(self.table_dir(name), "_versions")
        )
        commit = Commit(version, rows[0][2], [Row(**dict(zip(COMMIT_SCHEMA.fieldNames(), r))) for r in rows])
        self._latest[name] = commit
        return commit

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        batch: str | None = None,
        cluster_by: tuple[str, ...] = (),
        inputs: Mapping[str, str] | None = None,
    ) -> Commit:
        """Replace the whole table with ``df``; atomic for readers."""
        return self.commit(name, [self.stage(name, df, partition_by, cluster_by)], batch, inputs)

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        touched: Sequence,
        batch: str | None = None,
        cluster_by: tuple[str, ...] = (),
    ) -> Commit:
        """Replace only the ``touched`` partitions; ``df`` holds exactly their new content.

        ``df`` is computed once, unless ``cluster_by`` asks for ranges.
        """
        staged = self.stage(name, df, partition_by, cluster_by, sampled=bool(cluster_by))
        return self.commit(name, [staged], batch, touched=touched)
