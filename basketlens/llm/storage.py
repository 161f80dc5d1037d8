"""Written intermediate tables that survive the loss of executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import ensure_checkpoint_dir, path_join

# Rows of a few numbers each that one executor can surely hold as a hash table.
BROADCAST_ROWS = 1_000_000


def write_and_reread(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it as read from there.

    Later steps then start from files that every executor can read, and joins
    are planned by the size of those files.
    """
    return _written(df, _fresh_folder(df.sparkSession, name))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Give a function like ``write_and_reread`` whose tables are removed at the end of the block.

    Whatever the block returns must not read them any more.
    """
    folder = _fresh_folder(spark, "scratch")
    try:
        yield lambda df, name: _written(df, path_join(folder, f"{name}-{uuid.uuid4().hex}"))
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _fresh_folder(spark: SparkSession, name: str) -> str:
    return path_join(ensure_checkpoint_dir(spark), "llm", f"{name}-{uuid.uuid4().hex}")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(written: DataFrame, max_rows: int = BROADCAST_ROWS, array: str | None = None) -> DataFrame:
    """Broadcast a written table of narrow rows up to ``max_rows``; beyond, let it be shuffled.

    With ``array``, the elements of that column count instead of the rows.
    """
    n_rows = written.agg(F.sum(F.size(array))).first()[0] or 0 if array else written.count()
    return F.broadcast(written) if n_rows <= max_rows else written
