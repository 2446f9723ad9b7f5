"""Value profiles: how each distinct raw spelling is cleaned, and how often it occurs.

A profile groups the raw column first (a partial, map-side count per task,
then one shuffle of distinct values only) and applies the cleaning rule to
each distinct value, so the rule runs once per spelling rather than once per
row. This is the audit a data team reads before trusting a cleaning rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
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
from clinicflow.operators.joins import lookup_join
from clinicflow.plans.silver import lab_ranges


def value_profile(
    df: DataFrame, column: str, rule: Callable[[Column], Column], out: str
) -> DataFrame:
    """(raw_value, ``out``, n_rows): each distinct raw value (NULL included) and its cleaned form."""
    counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("raw_value", rule(F.col("raw_value")).alias(out), "n_rows")


def standardize_gender_profile(patients: DataFrame) -> DataFrame:
    return value_profile(patients, "gender", standardize_gender, "gender")


def parse_mixed_dates_profile(patients: DataFrame) -> DataFrame:
    return value_profile(patients, "date_of_birth", parse_mixed_dates, "date_of_birth")


def normalize_state_profile(patients: DataFrame) -> DataFrame:
    return value_profile(patients, "state", normalize_state, "state")


def normalize_email_profile(patients: DataFrame) -> DataFrame:
    return value_profile(patients, "email", normalize_email, "email")


def standardize_status_profile(appointments: DataFrame) -> DataFrame:
    return value_profile(appointments, "status", standardize_status, "status")


def positive_or_null_profile(appointments: DataFrame) -> DataFrame:
    return value_profile(appointments, "duration_minutes", positive_or_null, "duration_minutes")


def parse_price_profile(appointments: DataFrame) -> DataFrame:
    return value_profile(appointments, "price_usd", parse_price, "price_usd")


def parse_lab_value_profile(lab_results: DataFrame) -> DataFrame:
    return value_profile(lab_results, "result_value", parse_double, "result_value")


def capitalize_name_profile(patients: DataFrame) -> DataFrame:
    """(column_name, raw_value, cleaned, n_rows) over first and last names."""
    parts = []
    for column in ("first_name", "last_name"):
        parts.append(
            value_profile(patients, column, capitalize_first, "cleaned").select(
                F.lit(column).alias("column_name"), "raw_value", "cleaned", "n_rows"
            )
        )
    return parts[0].unionByName(parts[1])


def parse_schedule_time_rows(appointments: DataFrame) -> DataFrame:
    """Every raw appointment row with its raw time text and the parsed timestamp."""
    return appointments.select(
        "appointment_id",
        F.col("scheduled_at").alias("raw_value"),
        parse_timestamp("scheduled_at").alias("scheduled_at"),
    )


def lab_range_lookup(lab_results: DataFrame, raw_ranges: DataFrame) -> DataFrame:
    """Which normal range each trimmed lab test name picks up (exact name match, unit ignored)."""
    names = lab_results.groupBy(clean_trim("test_name").alias("test_name")).agg(
        F.count(F.lit(1)).alias("results")
    )
    ranges = lab_ranges(raw_ranges).withColumn("_matched", F.lit(True))
    joined = lookup_join(names, ranges, "test_name", how="left")
    return joined.select(
        "test_name",
        "results",
        "normal_low",
        "normal_high",
        F.coalesce(F.col("_matched"), F.lit(False)).alias("matched"),
    )
