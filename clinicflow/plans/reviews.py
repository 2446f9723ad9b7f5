"""Reviews for clinical and practice staff: follow-up of results, usual lab ranges, capacity use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.numeric import rate_pct, sum_where
from clinicflow.functions.parse import parse_mixed_dates, positive_or_null
from clinicflow.functions.text import clean_trim

# Shares of a test's ascending results that bound its usual range, with the median.
INTERVAL_SHARES = (0.025, 0.5, 0.975)


def abnormal_result_follow_up(lab_results: DataFrame, appointments: DataFrame) -> DataFrame:
    """Each low or high lab result with the patient's first completed visit after it.

    A visit at exactly ``collected_at`` is no follow-up. Results without a
    patient, a time or a later visit have NULL follow-up columns.

    The search runs in two steps, so that an account shared by very many
    visitors never meets in one task with all its rows: first among the visits
    of the same patient and day, then among the first visits of the patient's
    later days, which are at most one row per calendar day.
    """
    results = lab_results.filter(F.col("result_flag") != "normal").select(
        "result_id", "patient_id", "test_name", "result_flag", "collected_at"
    )
    searchable = F.col("patient_id").isNotNull() & F.col("collected_at").isNotNull()
    visits = appointments.filter(
        (F.col("status") == "completed") & F.col("scheduled_at").isNotNull()
    ).select("patient_id", F.col("scheduled_at").alias("at"), F.col("scheduled_at").alias("visit_at"))
    moments = (
        results.filter(searchable)
        .withColumn("at", F.col("collected_at"))
        .unionByName(visits, allowMissingColumns=True)
        .withColumn("day", F.to_date("at"))
    )

    later_days = Window.partitionBy("patient_id").orderBy(F.col("day").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = (
        moments.groupBy("patient_id", "day")
        .agg(F.min("visit_at").alias("first_visit_at"))
        .select("patient_id", "day", F.min("first_visit_at").over(later_days).alias("later_day_at"))
    )
    # Latest first; at equal times results come before visits, so that only later visits precede them.
    later_that_day = (
        Window.partitionBy("patient_id", "day")
        .orderBy(F.col("at").desc(), F.col("visit_at").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    followed = (
        moments.withColumn("same_day_at", F.min("visit_at").over(later_that_day))
        .filter(F.col("visit_at").isNull())
        .join(days, ["patient_id", "day"], "left")
        .select(*results.columns, F.coalesce("same_day_at", "later_day_at").alias("follow_up_at"))
    )
    unsearchable = results.filter(~searchable).withColumn(
        "follow_up_at", F.lit(None).cast("timestamp_ntz")
    )
    return followed.unionByName(unsearchable).withColumn(
        "days_to_follow_up",
        F.date_diff(F.to_date("follow_up_at"), F.to_date("collected_at")).cast("long"),
    )


def lab_reference_intervals(lab_results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per test and unit: the bounds of the middle 95 % of results, their median and the stored range.

    NaN and infinite results are left out. The three estimates are results
    that occur, with a rank error of at most ``1 / accuracy`` of the group, from
    mergeable summaries whose size doesn't grow with the number of results.
    """
    value = F.col("result_value")
    return (
        lab_results.filter(F.abs(value) < F.lit(float("inf")))
        .groupBy("test_name", "unit")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.percentile_approx(value, list(INTERVAL_SHARES), accuracy).alias("_at"),
            F.max("normal_low").alias("normal_low"),
            F.max("normal_high").alias("normal_high"),
        )
        .select(
            "test_name",
            "unit",
            "results",
            F.col("_at")[0].alias("low_estimate"),
            F.col("_at")[1].alias("median_value"),
            F.col("_at")[2].alias("high_estimate"),
            "normal_low",
            "normal_high",
        )
    )


def provider_utilisation(appointments: DataFrame, raw_providers: DataFrame) -> DataFrame:
    """Booked and completed minutes per provider and week (from Monday) against weekly capacity.

    ``raw_providers`` has the text columns ``provider_name``,
    ``weekly_capacity_minutes`` and ``start_date``. Capacity is NULL for unknown
    providers, unreadable figures and weeks that end before the start date; the
    starting week counts in full. Of provider rows whose names differ only in
    padding, the one with the largest capacity counts.
    """
    minutes = appointments.groupBy(
        "provider_name", F.trunc(F.col("scheduled_at").cast("date"), "week").alias("week")
    ).agg(
        F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("long").alias("booked_minutes"),
        F.coalesce(sum_where("duration_minutes", F.col("status") == "completed"), F.lit(0))
        .cast("long")
        .alias("completed_minutes"),
    )
    capacity = (
        raw_providers.select(
            clean_trim("provider_name").alias("provider_name"),
            F.struct(
                positive_or_null("weekly_capacity_minutes").cast("long").alias("minutes"),
                parse_mixed_dates("start_date").alias("start"),
            ).alias("terms"),
        )
        .groupBy("provider_name")
        .agg(F.max("terms").alias("terms"))
    )
    in_service = F.date_add("week", 6) >= F.col("terms.start")
    return (
        minutes.join(capacity, "provider_name", "left")
        .withColumn("capacity_minutes", F.when(in_service, F.col("terms.minutes")))
        .select(
            "provider_name",
            "week",
            "booked_minutes",
            "completed_minutes",
            "capacity_minutes",
            rate_pct(F.col("booked_minutes"), F.col("capacity_minutes")).alias("booked_pct"),
            rate_pct(F.col("completed_minutes"), F.col("capacity_minutes")).alias("completed_pct"),
        )
    )
