"""Silver appointments kept current by merging each new export batch by appointment ID.

Each micro-batch is cleaned as the silver model cleans it, reduced to one
copy per trimmed appointment ID (the latest load within the batch), and
written as the batch's change set. The current table is merge-on-read: the
latest load of every ID across all change sets, restricted to known
patients. A later copy whose patient is unknown therefore removes the
appointment, exactly as the batch model drops a surviving orphan copy.
``store_appointments`` writes that table as ``silver.stg_appointments``.

Writing only the batch keeps each trigger's cost proportional to the new
rows, whatever the size of the table; the merge is a distributed
deduplication when the table is read, and ``compact_changes`` folds the
change sets into a snapshot so that reads do not grow with the history.
Each batch's rows carry their load time: the feed's ``_ingested_at`` column
when present, else the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clinicflow.operators.dedup import dedup_latest
from clinicflow.operators.joins import drop_orphans
from clinicflow.operators.key_filter import missing_keys, repeated_keys, split_rows
from clinicflow.plans.silver import STG_APPOINTMENTS_COLUMNS, clean_appointments
from clinicflow.sources.files import exists, list_entries
from clinicflow.sources.layers import Warehouse
from clinicflow.streaming.common import read_batches, read_feed, write_batch


def start_appointments_merge_stream(
    spark: SparkSession,
    source: str,
    checkpoint_dir: str,
    changes_dir: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging the appointment feed at ``source`` into the change sets at ``changes_dir``."""
    raw = read_feed(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    if "_ingested_at" not in raw.columns:
        raw = raw.withColumn("_ingested_at", F.col("_metadata.file_modification_time"))
    cleaned = clean_appointments(raw)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = dedup_latest(batch, ["appointment_id"], [F.col("_ingested_at").desc()])
        write_batch(latest, changes_dir, batch_id)

    writer = cleaned.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _latest_copies(rows: DataFrame) -> DataFrame:
    return dedup_latest(
        rows, ["appointment_id"], [F.col("_ingested_at").desc(), F.col("batch_id").desc()]
    )


def latest_snapshot(spark: SparkSession, snapshot_dir: str | None) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot under ``snapshot_dir`` and the last batch it covers.

    A snapshot whose write did not finish has no ``_SUCCESS`` file and does not count.
    """
    if not snapshot_dir:
        return None, -1
    covered = [
        int(name.split("=", 1)[1])
        for name, path, is_dir in list_entries(spark, snapshot_dir)
        if is_dir and name.startswith("upto=") and exists(spark, f"{path}/_SUCCESS")
    ]
    if not covered:
        return None, -1
    upto = max(covered)
    return spark.read.parquet(f"{snapshot_dir.rstrip('/')}/upto={upto}"), upto


def _stored_copies(spark: SparkSession, changes_dir: str, snapshot_dir: str | None) -> DataFrame:
    """All copies in the newest snapshot and the later change sets."""
    snapshot, upto = latest_snapshot(spark, snapshot_dir)
    changes = read_batches(spark, changes_dir).filter(F.col("batch_id") > upto)
    return changes if snapshot is None else snapshot.unionByName(changes)


def merged_changes(
    spark: SparkSession, changes_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """The latest load of every appointment ID: newest snapshot plus later change sets."""
    rows = _stored_copies(spark, changes_dir, snapshot_dir)
    copies, single = split_rows(rows, (F.col("appointment_id"), repeated_keys(rows, F.col("appointment_id"))))
    return _latest_copies(copies).unionByName(single)


def compact_changes(spark: SparkSession, changes_dir: str, snapshot_dir: str) -> int:
    """Fold every change set into a new snapshot ``<snapshot_dir>/upto=<last batch>``.

    Reads after compaction merge only the snapshot and newer change sets, so
    their cost stops growing with the number of batches. Returns the last
    batch covered. Earlier snapshots and change sets are left in place.
    """
    upto = read_batches(spark, changes_dir).agg(F.max("batch_id")).first()[0]
    _, covered = latest_snapshot(spark, snapshot_dir)
    if upto <= covered:
        return covered
    merged = merged_changes(spark, changes_dir, snapshot_dir)
    merged.withColumn("batch_id", F.lit(upto).cast("int")).write.mode("overwrite").parquet(
        f"{snapshot_dir.rstrip('/')}/upto={upto}"
    )
    return upto


def current_appointments(
    spark: SparkSession,
    changes_dir: str,
    patients: DataFrame,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Silver appointments as of the last merged batch: latest load per ID, known patients only."""
    rows = _stored_copies(spark, changes_dir, snapshot_dir)
    key, patient = F.col("appointment_id"), F.col("patient_id")
    unclear, clear = split_rows(
        rows, (key, repeated_keys(rows, key)), (patient, missing_keys(rows, patient, patients, "patient_id"))
    )
    known = drop_orphans(_latest_copies(unclear), patients, "patient_id")
    return known.unionByName(clear.select(known.columns)).select(*STG_APPOINTMENTS_COLUMNS)


def store_appointments(
    spark: SparkSession,
    changes_dir: str,
    patients: DataFrame,
    warehouse: Warehouse,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Replace the stored ``silver.stg_appointments`` with the merged table and return it.

    Run it after the stream has caught up. The change sets keep appointments of
    patients who are not known yet, so these appear once the patient does.
    """
    merged = current_appointments(spark, changes_dir, patients, snapshot_dir)
    return warehouse.save(merged, "silver", "stg_appointments")
