"""Streaming jobs equal their batch models over the same rows, across restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from clinicflow.plans import gold, silver
from clinicflow.sources.layers import Warehouse
from clinicflow.streaming.common import run_until_caught_up
from clinicflow.streaming.incremental import (
    compact_changes,
    current_appointments,
    start_appointments_merge_stream,
    store_appointments,
)
from clinicflow.streaming.monthly import (
    monthly_appointments_from_partials,
    start_monthly_appointments_stream,
)
from tests.helpers import appointments, patients

BATCHES = [
    [("A1", "P1", "2024-03-05 09:00:00", "completed", "10"), ("A2", "P2", "2024-03-06 09:00:00", "no_show", "20")],
    [(" A1 ", "P1", "2024-03-05 09:00:00", "completed", "10"), ("A3", "P1", "2024-01-02 09:00:00", "cancelled", "5")],
    [("A4", "P9", "2024-03-07 09:00:00", "completed", "7"), ("A5", None, None, None, None)],
]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def nan_safe(df):
    return Counter(tuple("NaN" if v != v else v for v in r) for r in df.collect())


def write_batch_files(spark, feed, batches, start=0):
    for i, batch in enumerate(batches, start):
        appointments(spark, batch).coalesce(1).write.parquet(os.path.join(feed, f"batch-{i:03d}"))


def test_monthly_stream_matches_batch_and_restarts(spark, scratch):
    feed, ckpt, out = (os.path.join(scratch, p) for p in ("feed", "ckpt", "out"))
    known = silver.patient_keys(patients(spark, ["P1", "P2"]))
    write_batch_files(spark, feed, BATCHES[:2])
    schema = appointments(spark, []).schema
    run_until_caught_up(start_monthly_appointments_stream(spark, feed, known, ckpt, out, schema=schema))
    write_batch_files(spark, feed, BATCHES[2:], start=2)
    run_until_caught_up(start_monthly_appointments_stream(spark, feed, known, ckpt, out, schema=schema))
    streamed = monthly_appointments_from_partials(spark, out)
    everything = appointments(spark, [r for b in BATCHES for r in b])
    expected = gold.agg_monthly_appointments(silver.stg_appointments(everything, known))
    assert rows(streamed) == rows(expected)
    jan = [r for r in streamed.collect() if r.month == dt.date(2024, 1, 1)]
    assert jan and jan[0].cancelled == 1


def test_incremental_merge_latest_load_wins(spark, scratch):
    feed, ckpt, changes = (os.path.join(scratch, p) for p in ("feed", "ckpt", "changes"))
    known = silver.patient_keys(patients(spark, ["P1", "P2"]))
    loads = [
        [("A1", "P1", "2024-01-01 10:00:00", "completed", "10"), ("A2", "P2", "2024-01-02 10:00:00", "completed", "10")],
        [("A1", "P404", "2024-01-01 10:00:00", "completed", "10"), ("A2", "P2", "2024-01-02 10:00:00", "cancelled", "10")],
    ]
    for i, batch in enumerate(loads):
        stamp = F.lit(dt.datetime(2025, 1, 1 + i)).cast("timestamp")
        appointments(spark, batch).withColumn("_ingested_at", stamp).coalesce(1).write.parquet(
            os.path.join(feed, f"load-{i}")
        )
    schema = spark.read.parquet(os.path.join(feed, "load-0")).schema
    run_until_caught_up(start_appointments_merge_stream(spark, feed, ckpt, changes, schema=schema, max_files_per_trigger=1))
    out = {r.appointment_id: r.status for r in current_appointments(spark, changes, known).collect()}
    assert out == {"A2": "cancelled"}
    run_until_caught_up(start_appointments_merge_stream(spark, feed, ckpt, changes, schema=schema))
    assert current_appointments(spark, changes, known).count() == 1
    snapshots = os.path.join(scratch, "snapshots")
    os.makedirs(os.path.join(snapshots, "upto=1"))  # left by a compaction that stopped midway
    assert current_appointments(spark, changes, known, snapshots).count() == 1
    assert compact_changes(spark, changes, snapshots) == 1
    assert compact_changes(spark, changes, snapshots) == 1
    third = [("A3", "P1", "2024-01-03 10:00:00", "no_show", "10"), ("A2", "P2", "2024-01-02 10:00:00", "completed", "12")]
    stamp = F.lit(dt.datetime(2025, 1, 3)).cast("timestamp")
    appointments(spark, third).withColumn("_ingested_at", stamp).coalesce(1).write.parquet(
        os.path.join(feed, "load-2")
    )
    run_until_caught_up(start_appointments_merge_stream(spark, feed, ckpt, changes, schema=schema))
    after = {r.appointment_id: r.status for r in current_appointments(spark, changes, known, snapshots).collect()}
    assert after == {"A2": "completed", "A3": "no_show"}
    assert after == {r.appointment_id: r.status for r in current_appointments(spark, changes, known).collect()}


def test_stored_appointments_hold_known_patients_only_and_late_ones_once_known(spark, scratch):
    feed, ckpt, changes = (os.path.join(scratch, p) for p in ("feed", "ckpt", "changes"))
    warehouse = Warehouse(spark, os.path.join(scratch, "wh"), catalog=False)
    stored = lambda: {r.appointment_id for r in warehouse.table("silver", "stg_appointments").collect()}
    write_batch_files(spark, feed, BATCHES)
    schema = appointments(spark, []).schema
    for known, expected in ((["P1"], {"A1", "A3"}), (["P1"], {"A1", "A3"}), (["P1", "P9"], {"A1", "A3", "A4"})):
        run_until_caught_up(start_appointments_merge_stream(spark, feed, ckpt, changes, schema=schema))
        store_appointments(spark, changes, silver.patient_keys(patients(spark, known)), warehouse)
        assert stored() == expected
