"""Shared pieces of the streaming jobs: reading an export feed and idempotent batch output.

A feed is a folder into which raw exports arrive as files. Each micro-batch
writes its output to ``<root>/batch_id=<n>`` with Spark's overwrite, so a
batch that is replayed after a failure (Spark replays a batch whose commit
was not recorded in the checkpoint) replaces its own earlier, possibly
partial, output instead of adding to it. Readers take the whole ``<root>``
folder, where ``batch_id`` appears as a partition column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the export files arriving under ``path`` (sub-folders included), oldest first.

    Without ``schema`` the schema is taken from the files already present.
    """
    if schema is None:
        schema = spark.read.format(fmt).option("recursiveFileLookup", "true").load(path).schema
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the output of micro-batch ``batch_id`` under ``root``."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batch outputs under ``root``, with their ``batch_id``."""
    return spark.read.parquet(root)


def run_until_caught_up(query) -> None:
    """Block until a query started with an ``availableNow`` trigger has finished."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
