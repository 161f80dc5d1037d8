"""Spark session helpers.

Jobs never change global session settings; they read what the session
provides. ``build_session`` is a convenience for command-line runs and
tests: it enables adaptive execution, fixes the session time zone to UTC,
keeps the web UI off, and names a checkpoint folder only when none is set.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "basketlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session configured for the batch and stream jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Streaming state of de-duplication grows with the number of ids;
        # RocksDB keeps it on local disk of the executors, not on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the session names for checkpoints, or None.

    The configured ``spark.checkpoint.dir`` is preferred: it stays the same
    across sessions, while the context's own checkpoint folder is a fresh
    sub-folder per context.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir() or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, naming one only when unset.

    On a cluster the folder must be shared storage named by the cluster
    (``spark.checkpoint.dir``); a missing setting there is an error. In local
    mode, where every task runs on this machine, a fresh temporary folder is
    acceptable when no fallback is given.
    """
    current = checkpoint_root(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if fallback is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and written tables"
            )
        fallback = tempfile.mkdtemp(prefix="basketlens-")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which the jobs write their tables.

    ``spark.basketlens.warehouse`` wins when set; otherwise a ``warehouse`` folder
    inside the session's checkpoint folder is used.
    """
    explicit = spark.conf.get("spark.basketlens.warehouse", None)
    if explicit:
        return explicit.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/basketlens-warehouse"


def path_join(*parts: str) -> str:
    """Join path parts with '/', keeping URI schemes intact."""
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out = out + "/" + part.strip("/")
    return out


def local_path(path: str) -> str | None:
    """Filesystem path for ``file:`` URIs and plain paths, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
