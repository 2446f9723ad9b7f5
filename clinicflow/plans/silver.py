"""Silver models: typed, cleaned, deduplicated clinic tables.

Each model is a pure function from raw (or bronze) DataFrames to a
DataFrame; nothing runs until a caller writes or collects the result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.parse import (
    parse_double,
    parse_mixed_dates,
    parse_price,
    parse_timestamp,
    positive_or_null,
)
from clinicflow.functions.text import (
    capitalize_first,
    clean_trim,
    normalize_email,
    normalize_state,
    standardize_gender,
    standardize_status,
)
from clinicflow.operators.dedup import dedup_latest
from clinicflow.operators.joins import drop_orphans, heavy_keys, lookup_join
from clinicflow.operators.key_filter import missing_keys, repeated_keys, split_rows
from clinicflow.sources.raw import DEFAULT_LOAD_TIME, with_load_time

STG_PATIENTS_COLUMNS = (
    "patient_id", "first_name", "last_name", "gender", "date_of_birth",
    "state", "email", "signup_at", "_ingested_at",
)
STG_APPOINTMENTS_COLUMNS = (
    "appointment_id", "patient_id", "provider_name", "appointment_type", "scheduled_at",
    "status", "duration_minutes", "price_usd", "_ingested_at",
)
STG_LAB_RESULTS_COLUMNS = (
    "result_id", "patient_id", "test_name", "result_value", "unit",
    "collected_at", "normal_low", "normal_high", "result_flag",
)
RESULT_FLAGS = ("low", "normal", "high")
GENDERS = ("male", "female", "unknown")
STATUSES = ("completed", "cancelled", "no_show")

LoadTime = dt.datetime | str | None


def clean_patients(raw: DataFrame, load_time: LoadTime = DEFAULT_LOAD_TIME, keep: Sequence[str] = ()) -> DataFrame:
    """Row-wise cleaning of raw patients, before deduplication; columns in ``keep`` pass through as they are."""
    raw = with_load_time(raw, load_time)
    return raw.select(
        *keep,
        clean_trim("patient_id").alias("patient_id"),
        capitalize_first("first_name").alias("first_name"),
        capitalize_first("last_name").alias("last_name"),
        standardize_gender("gender").alias("gender"),
        parse_mixed_dates("date_of_birth").alias("date_of_birth"),
        normalize_state("state").alias("state"),
        normalize_email("email").alias("email"),
        parse_timestamp("signup_at").alias("signup_at"),
        F.col("_ingested_at"),
    )


def stg_patients(raw: DataFrame, load_time: LoadTime = DEFAULT_LOAD_TIME) -> DataFrame:
    """One cleaned row per trimmed patient_id, the most recently loaded copy winning."""
    key = clean_trim("patient_id")
    copies, single = split_rows(raw, (key, repeated_keys(raw, key)))
    latest = dedup_latest(clean_patients(copies, load_time), ["patient_id"], [F.col("_ingested_at").desc()])
    return latest.unionByName(clean_patients(single, load_time))


def patient_keys(raw: DataFrame) -> DataFrame:
    """Distinct trimmed patient IDs: the keys of ``stg_patients``, without building it.

    Only the ID column is read and deduplicated, which is all the orphan
    filter of the appointments needs.
    """
    return raw.select(clean_trim("patient_id").alias("patient_id")).distinct()


def clean_appointments(raw: DataFrame, load_time: LoadTime = DEFAULT_LOAD_TIME, keep: Sequence[str] = ()) -> DataFrame:
    """Row-wise cleaning of raw appointments, before deduplication; columns in ``keep`` pass through as they are."""
    raw = with_load_time(raw, load_time)
    return raw.select(
        *keep,
        clean_trim("appointment_id").alias("appointment_id"),
        clean_trim("patient_id").alias("patient_id"),
        clean_trim("provider_name").alias("provider_name"),
        clean_trim("appointment_type").alias("appointment_type"),
        parse_timestamp("scheduled_at").alias("scheduled_at"),
        standardize_status("status").alias("status"),
        positive_or_null("duration_minutes").alias("duration_minutes"),
        parse_price("price_usd").alias("price_usd"),
        F.col("_ingested_at"),
    )


def unique_appointments(raw: DataFrame, load_time: LoadTime = DEFAULT_LOAD_TIME) -> DataFrame:
    """One cleaned row per trimmed appointment_id, whoever its patient is."""
    key = clean_trim("appointment_id")
    copies, single = split_rows(raw, (key, repeated_keys(raw, key)))
    return _latest_appointments(copies, load_time).unionByName(clean_appointments(single, load_time))


def _latest_appointments(raw: DataFrame, load_time: LoadTime) -> DataFrame:
    return dedup_latest(clean_appointments(raw, load_time), ["appointment_id"], [F.col("_ingested_at").desc()])


def heavy_patients(raw: DataFrame) -> list[str]:
    """Patients with a large share of all raw rows, such as a placeholder account for walk-in guests."""
    return heavy_keys(raw, clean_trim("patient_id"))


def stg_appointments(
    raw: DataFrame, patients: DataFrame, load_time: LoadTime = DEFAULT_LOAD_TIME, heavy: Sequence[str] = ()
) -> DataFrame:
    """One cleaned row per trimmed appointment_id, for known patients only.

    ``patients`` holds the known ``patient_id`` values (``stg_patients`` or
    ``patient_keys``); ``heavy`` names the ``heavy_patients``. Deduplication comes first and the orphan filter second, so when the
    surviving copy points at an unknown patient the appointment is dropped. Rows with an
    ID of their own and a known patient need neither and are only cleaned.
    """
    key, patient = clean_trim("appointment_id"), clean_trim("patient_id")
    unclear, clear = split_rows(
        raw, (key, repeated_keys(raw, key)), (patient, missing_keys(raw, patient, patients, "patient_id"))
    )
    known = drop_orphans(_latest_appointments(unclear, load_time), patients, "patient_id", heavy)
    return known.unionByName(clean_appointments(clear, load_time)).select(*STG_APPOINTMENTS_COLUMNS)


def lab_ranges(raw_ranges: DataFrame) -> DataFrame:
    """Normal ranges keyed by their test_name as stored (not trimmed), bounds as doubles."""
    return raw_ranges.select(
        F.col("test_name"),
        parse_double("normal_low").alias("normal_low"),
        parse_double("normal_high").alias("normal_high"),
    )


def clean_lab_results(raw: DataFrame) -> DataFrame:
    """Row-wise cleaning of raw lab results; rows whose value does not parse are dropped."""
    return raw.select(
        clean_trim("result_id").alias("result_id"),
        clean_trim("patient_id").alias("patient_id"),
        clean_trim("test_name").alias("test_name"),
        parse_double("result_value").alias("result_value"),
        clean_trim("unit").alias("unit"),
        parse_timestamp("collected_at").alias("collected_at"),
    ).filter(F.col("result_value").isNotNull())


def flag_against_range(value: str, low: str, high: str):
    """'low' below the lower bound, else 'high' above the upper bound, else 'normal'.

    Bounds are inclusive and a NULL bound never flags; NaN is above every number.
    """
    v = F.col(value)
    return (
        F.when(v < F.col(low), F.lit("low"))
        .when(v > F.col(high), F.lit("high"))
        .otherwise(F.lit("normal"))
    )


def stg_lab_results(raw: DataFrame, raw_ranges: DataFrame) -> DataFrame:
    """Numeric lab results with their test's normal range and a low/normal/high flag.

    Results are neither deduplicated nor checked for known patients. The range
    table is tiny and fixed, so Spark broadcasts it.
    """
    cleaned = clean_lab_results(raw)
    joined = lookup_join(cleaned, lab_ranges(raw_ranges), "test_name", how="left")
    return joined.select(
        *STG_LAB_RESULTS_COLUMNS[:-1],
        flag_against_range("result_value", "normal_low", "normal_high").alias("result_flag"),
    )
