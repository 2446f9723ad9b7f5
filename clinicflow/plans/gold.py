"""Gold models: the patient dimension and the two monthly aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import age_band, age_years, month_start
from clinicflow.functions.numeric import (
    count_where,
    exact_mean_parts,
    exact_mean_rounded,
    rate_pct,
    sum_where,
)
from clinicflow.operators.joins import join_rollup_zero_fill

# Reporting date for ages when none is given: the first day after the
# exports' coverage, so reruns of the same exports give the same ages.
DEFAULT_AS_OF = dt.date(2026, 1, 1)

REVENUE_TYPE = "decimal(38,2)"

DIM_PATIENTS_COLUMNS = (
    "patient_id", "first_name", "last_name", "gender", "state", "age", "age_group",
    "signup_at", "total_appointments", "completed_appointments",
    "first_appointment_at", "last_appointment_at", "lifetime_revenue_usd",
)
MONTHLY_COLUMNS = (
    "month", "total_appointments", "completed", "cancelled", "no_shows",
    "no_show_rate_pct", "revenue_usd", "active_patients",
)
LAB_MONTHLY_COLUMNS = (
    "test_name", "unit", "month", "total_results", "avg_value",
    "low_results", "high_results", "abnormal_rate_pct",
)


def appointment_totals(appointments: DataFrame) -> DataFrame:
    """Per patient: bookings of any status, completed ones, first and last time, revenue.

    Aggregating before the join shrinks each patient to one row, and the
    partial (map-side) aggregation also absorbs a patient with a huge share
    of all bookings.
    """
    completed = F.col("status") == "completed"
    return appointments.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_appointments"),
        count_where(completed).alias("completed_appointments"),
        F.min("scheduled_at").alias("first_appointment_at"),
        F.max("scheduled_at").alias("last_appointment_at"),
        sum_where("price_usd", completed).cast(REVENUE_TYPE).alias("lifetime_revenue_usd"),
    )


def dim_patients(
    patients: DataFrame,
    appointments: DataFrame,
    as_of: dt.date | str | None = DEFAULT_AS_OF,
) -> DataFrame:
    """Every silver patient with age, age band and appointment activity.

    ``as_of`` fixes the date ages are counted to (calendar years, birthdays
    ignored); ``None`` uses the current date. ``appointments`` may still hold
    unknown patients: they are summed up first and then find no patient.
    """
    people = patients.select(
        "patient_id", "first_name", "last_name", "gender", "state",
        age_years("date_of_birth", as_of).alias("age"),
        "signup_at",
    )
    joined = join_rollup_zero_fill(
        people,
        appointment_totals(appointments),
        "patient_id",
        {
            "total_appointments": F.lit(0).cast("long"),
            "completed_appointments": F.lit(0).cast("long"),
            "lifetime_revenue_usd": F.lit(0).cast(REVENUE_TYPE),
        },
    )
    return joined.withColumn("age_group", age_band("age")).select(*DIM_PATIENTS_COLUMNS)


def patients_per_month(appointments: DataFrame) -> DataFrame:
    """Distinct non-NULL patients per calendar month of scheduled_at: ``month``, ``active_patients``.

    A patient's months are gathered as the bits of a number, 64 months each, so about
    one row per patient is shuffled and not one per patient and month.
    """
    number = F.year("scheduled_at") * 12 + F.month("scheduled_at") - 1
    visits = appointments.filter("patient_id is not null").select("patient_id", number.alias("_n"))
    months = visits.groupBy("patient_id", F.floor(F.col("_n") / 64).alias("_block")).agg(
        F.expr("bit_or(shiftleft(1L, pmod(_n, 64)))").alias("_bits")
    )
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("_bits", i) == 1)
    found = months.select("_block", F.explode_outer(places).alias("_place"))
    counted = found.groupBy((F.col("_block") * 64 + F.col("_place")).cast("int").alias("_n")).agg(F.count("*").alias("active_patients"))
    return counted.select(F.expr("make_date(floor(_n / 12), pmod(_n, 12) + 1, 1)").alias("month"), "active_patients")


def agg_monthly_appointments(appointments: DataFrame) -> DataFrame:
    """Per calendar month of scheduled_at: volume per status, no-show rate, revenue, patients.

    A NULL status counts in the total only; a NULL time makes a NULL month.
    Sorted by month, NULL last.
    """
    status = F.col("status")
    active = patients_per_month(appointments).withColumnRenamed("month", "_month")
    return (
        appointments.groupBy(month_start("scheduled_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_appointments"),
            count_where(status == "completed").alias("completed"),
            count_where(status == "cancelled").alias("cancelled"),
            count_where(status == "no_show").alias("no_shows"),
            F.coalesce(sum_where("price_usd", status == "completed"), F.lit(0))
            .cast(REVENUE_TYPE)
            .alias("revenue_usd"),
        )
        .join(active, F.col("month").eqNullSafe(F.col("_month")), "left")
        .withColumn("active_patients", F.coalesce("active_patients", F.lit(0).cast("long")))
        .withColumn("no_show_rate_pct", rate_pct(F.col("no_shows"), F.col("total_appointments")))
        .select(*MONTHLY_COLUMNS)
        .orderBy(F.col("month").asc_nulls_last())
    )


def agg_lab_results_by_test(lab_results: DataFrame) -> DataFrame:
    """Per test, unit and month: count, rounded mean, low and high counts, abnormal share.

    NULL units and months are groups of their own. The mean is rounded from an
    exact decimal sum, so a tie rounds the same way however the rows were
    partitioned. Sorted by test, then month.
    """
    flag = F.col("result_flag")
    return (
        lab_results.groupBy(
            "test_name", "unit", month_start("collected_at").alias("month")
        )
        .agg(
            F.count(F.lit(1)).alias("total_results"),
            *[agg.alias(name) for name, agg in exact_mean_parts("result_value").items()],
            count_where(flag == "low").alias("low_results"),
            count_where(flag == "high").alias("high_results"),
            count_where(flag != "normal").alias("_abnormal"),
        )
        .withColumn("avg_value", exact_mean_rounded(2))
        .withColumn("abnormal_rate_pct", rate_pct(F.col("_abnormal"), F.col("total_results")))
        .select(*LAB_MONTHLY_COLUMNS)
        .orderBy(F.col("test_name").asc_nulls_last(), F.col("month").asc_nulls_last())
    )
