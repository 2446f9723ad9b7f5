"""Spark session settings and the shared folder for written tables.

The jobs rely on UTC session time (timestamps have no zone), ANSI mode (the
parsers never need to throw), and adaptive execution, which coalesces small
shuffle partitions and splits skewed join partitions at run time. The walk-in
placeholder patient and a few large states make skew a real concern here.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Streaming state (every appointment ID seen) lives in RocksDB on local
    # disk with changelog checkpoints, so it can grow beyond executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "clinicflow",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with ``SESSION_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        spark.conf.set(key, SESSION_CONF[key])
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Change session settings for the jobs that run inside."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables: ``spark.checkpoint.dir``.

    Written tables, exports and streaming checkpoints live below it so that
    every executor sees them and they survive the loss of any one machine. A
    session on one machine that names no folder gets a temporary one, once;
    on a cluster a missing setting is an error, because a local folder there
    is visible to one machine only.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="clinicflow-"))
    return context.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make RDD checkpoints land in ``shared_dir`` when the context has none yet."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def default_warehouse(spark: SparkSession, source_dir: str) -> str:
    """Warehouse folder for the layer tables built from ``source_dir``.

    One folder per source keeps refreshes of different exports apart.
    """
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/clinicflow-warehouse/{tag}"
