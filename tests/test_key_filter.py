"""Rows that need no comparison are told apart without a shuffle of whole rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinicflow.operators.key_filter import missing_keys, repeated_keys, split_rows
from clinicflow.plans import silver

APPOINTMENT = "appointment_id string, patient_id string, provider_name string, appointment_type string, scheduled_at string, status string, duration_minutes string, price_usd string"


def test_rows_with_repeated_or_unknown_keys_are_never_taken_for_clear_ones(spark):
    rows = spark.range(4000).select(
        F.when(F.col("id") % 1000 == 7, None).otherwise(F.col("id") % 3990).cast("string").alias("k"), (F.col("id") % 50).cast("string").alias("p")
    )
    parents = spark.range(1, 50).select(F.col("id").cast("string").alias("p"))
    unclear, clear = split_rows(rows, (F.col("k"), repeated_keys(rows, F.col("k"))), (F.col("p"), missing_keys(rows, F.col("p"), parents, "p")))
    assert unclear.count() + clear.count() == 4000
    assert clear.filter("k is null or p = '0' or cast(k as int) < 7").count() == 0
    assert clear.count() > 3800


def test_only_exceptional_appointments_are_shuffled_whole(spark, scratch):
    columns = [F.format_string("A%05d", "id"), F.format_string("P%03d", F.col("id") % 100), *[F.lit("made up")] * 6]
    names = [c.split()[0] for c in APPOINTMENT.split(", ")]
    spark.range(20_000).select(*[c.alias(n) for c, n in zip(columns, names)]).write.parquet(f"{scratch}/raw")
    raw = spark.read.parquet(f"{scratch}/raw")
    raw = raw.union(raw.filter("appointment_id < 'A00010'"))
    patients = spark.range(1, 100).select(F.format_string("P%03d", "id").alias("patient_id"))
    found = silver.stg_appointments(raw, patients)
    assert found.count() == found.select("appointment_id").distinct().count() == 19_800
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "LeftOuter" in plan
