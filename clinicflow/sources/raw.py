"""Readers for the four raw clinic exports.

The exports arrive as text: every column a string, NULL for an empty field.
They may be stored as Parquet (one ``<name>.parquet`` file or folder) or as
headed CSV; both read lazily so later filters and projections reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("patients", "appointments", "lab_results", "lab_reference_ranges")

# Columns of each raw export, in file order.
RAW_COLUMNS = {
    "patients": (
        "patient_id", "first_name", "last_name", "gender",
        "date_of_birth", "state", "email", "signup_at",
    ),
    "appointments": (
        "appointment_id", "patient_id", "provider_name", "appointment_type",
        "scheduled_at", "status", "duration_minutes", "price_usd",
    ),
    "lab_results": (
        "result_id", "patient_id", "test_name", "result_value", "unit", "collected_at",
    ),
    "lab_reference_ranges": ("test_name", "unit", "normal_low", "normal_high"),
}

# Load time used when a caller gives none: midnight UTC on the first day after
# the exports' coverage (visits and draws run to 2025-12-31).
DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)


def read_export(
    spark: SparkSession,
    source_dir: str,
    name: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one raw export ``<source_dir>/<name>.<fmt>`` with every column as text.

    ``fmt`` is ``"parquet"`` or ``"csv"`` (headed, as the clinic systems write it).
    """
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        from clinicflow.sources.csv import read_csv_text

        df = read_csv_text(spark, path)
    else:
        df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def load_time_column(load_time: dt.datetime | str | Column | None) -> Column:
    """The ``_ingested_at`` value: a fixed load time (naive times are UTC), or now when ``None``.

    A fixed time becomes an absolute instant (microseconds since the epoch),
    so it does not depend on the session time zone.
    """
    if load_time is None:
        return F.current_timestamp()
    if isinstance(load_time, Column):
        return load_time
    if isinstance(load_time, str):
        load_time = dt.datetime.fromisoformat(load_time)
    if load_time.tzinfo is None:
        load_time = load_time.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (load_time - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def with_load_time(df: DataFrame, load_time: dt.datetime | str | Column | None) -> DataFrame:
    """Stamp every row with one ``_ingested_at`` load time unless it already has one."""
    if "_ingested_at" in df.columns:
        return df
    return df.withColumn("_ingested_at", load_time_column(load_time))
