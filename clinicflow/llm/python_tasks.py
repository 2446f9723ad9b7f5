"""Python tasks over text tables: modules on the executors, and batches of bounded size."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import clinicflow

#: Texts differ a thousandfold in length, so batches are cut by bytes and not only by rows.
BATCH_BYTES = 8 << 20

_SHIPPED: set[str] = set()


def ship_modules(spark: SparkSession) -> None:
    """Send the library's modules to executors that may not have it, once per application."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = Path(clinicflow.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="clinicflow-")) / "clinicflow-modules.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(root.rglob("*.py")):
            out.write(module, module.relative_to(root.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` for rows with texts: sets the session's bytes per batch and ships the modules."""
    spark = rows.sparkSession
    ship_modules(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)
