"""Builders of small raw exports for tests (all columns text, as exported)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.sources.raw import RAW_COLUMNS


def raw_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A raw export ``name`` whose unspecified columns are NULL."""
    cols = RAW_COLUMNS[name]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    schema = ", ".join(f"{c} string" for c in cols)
    return spark.createDataFrame(data, schema)


def patients(spark: SparkSession, ids: list[str], **extra) -> DataFrame:
    rows = [{"patient_id": i, "date_of_birth": "1990-01-01", "gender": "f", **extra} for i in ids]
    return raw_table(spark, "patients", rows)


def appointments(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (appointment_id, patient_id, scheduled_at, status, price_usd)."""
    keys = ("appointment_id", "patient_id", "scheduled_at", "status", "price_usd")
    return raw_table(spark, "appointments", [dict(zip(keys, r)) for r in rows])


def single_column(spark: SparkSession, values: list, name: str = "v") -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} string")
