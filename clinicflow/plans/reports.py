"""Business reports over the silver and gold tables.

Every report is a Spark aggregation that returns a DataFrame; callers decide
whether to collect. Reports that sort do so themselves, since stored tables
carry no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import month_name_year, month_start
from clinicflow.functions.numeric import (
    count_where,
    rate_pct,
    round_half_away,
    round_half_even,
    share_pct_half_even,
)
from clinicflow.operators.joins import missing_parent
from clinicflow.operators.ranking import top_k_per_group, with_previous



def month_order():
    """Ascending month with the NULL month last."""
    return F.col("month").asc_nulls_last()


def provider_no_show_rate(appointments: DataFrame) -> DataFrame:
    """No-show rate per provider (NULL provider is one group), highest first."""
    return (
        appointments.groupBy("provider_name")
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            count_where(F.col("status") == "no_show").alias("_no_shows"),
        )
        .select(
            "provider_name",
            "appointments",
            rate_pct(F.col("_no_shows"), F.col("appointments")).alias("no_show_rate_pct"),
        )
        .orderBy(F.col("no_show_rate_pct").desc_nulls_last())
    )


def revenue_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month revenue change against the previous monthly row.

    Gaps between months are spanned; growth is NULL when the previous revenue
    is missing or 0. The window has no partition: its input is one row per
    month, bounded by the calendar, not by the data volume.
    """
    with_prev = with_previous(
        monthly.select("month", "revenue_usd"), "revenue_usd", [month_order()], "prev_month_revenue"
    )
    change = (F.col("revenue_usd") - F.col("prev_month_revenue")) * F.lit(100)
    growth = F.try_divide(
        change.cast("double"), F.nullif(F.col("prev_month_revenue"), F.lit(0)).cast("double")
    )
    return with_prev.select(
        "month",
        "revenue_usd",
        "prev_month_revenue",
        round_half_away(growth, 1).alias("growth_pct"),
    ).orderBy(month_order())


def top_patients_by_state(dim: DataFrame, k: int = 3) -> DataFrame:
    """Patients ranked at most ``k`` by lifetime revenue within their state, ties kept."""
    ranked = top_k_per_group(
        dim.select("state", "patient_id", "lifetime_revenue_usd"),
        ["state"],
        [F.col("lifetime_revenue_usd").desc_nulls_last()],
        k,
        rank_col="rank_in_state",
    )
    return ranked.orderBy(F.col("state").asc_nulls_last(), "rank_in_state")


def abnormal_by_test_and_age(lab_results: DataFrame, dim: DataFrame) -> DataFrame:
    """Abnormal share per test and age band, for results of known patients only.

    Results are first reduced to one row per (patient, test), so the join
    with the patient dimension moves counts instead of raw results and a
    patient with very many results cannot skew it.
    """
    per_patient = (
        lab_results.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "test_name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            count_where(F.col("result_flag") != "normal").alias("_abnormal"),
        )
    )
    joined = per_patient.join(dim.select("patient_id", "age_group"), "patient_id", "inner")
    return (
        joined.groupBy("test_name", "age_group")
        .agg(F.sum("_n").alias("results"), F.sum("_abnormal").alias("_abnormal"))
        .select(
            "test_name",
            "age_group",
            F.col("results").cast("long").alias("results"),
            rate_pct(F.col("_abnormal"), F.col("results")).alias("abnormal_rate_pct"),
        )
        .orderBy(F.col("test_name").asc_nulls_last(), F.col("age_group").asc_nulls_last())
    )


def abnormal_by_test(lab_results: DataFrame) -> DataFrame:
    """Abnormal share per test over all time (unknown patients included), highest first."""
    return (
        lab_results.groupBy("test_name")
        .agg(
            F.count(F.lit(1)).alias("results"),
            count_where(F.col("result_flag") != "normal").alias("_abnormal"),
        )
        .select(
            "test_name",
            "results",
            rate_pct(F.col("_abnormal"), F.col("results")).alias("abnormal_rate_pct"),
        )
        .orderBy(F.col("abnormal_rate_pct").desc_nulls_last())
    )


def _row_count(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias(column),
    )


def cleaning_audit(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Rows removed between raw and silver per table, with their share of the raw rows.

    ``pairs`` holds (table_name, raw, silver). Each count is a one-row
    aggregate; they are stacked and summed per table, with no join.
    """
    parts = []
    for rank, (name, raw, silver) in enumerate(pairs):
        parts.append(
            _row_count(raw, name, "bronze_rows")
            .withColumn("silver_rows", F.lit(0).cast("long"))
            .withColumn("_rank", F.lit(rank))
        )
        parts.append(
            _row_count(silver, name, "silver_rows")
            .withColumn("bronze_rows", F.lit(0).cast("long"))
            .withColumn("_rank", F.lit(rank))
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    totals = stacked.groupBy("table_name", "_rank").agg(
        F.sum("bronze_rows").cast("long").alias("bronze_rows"),
        F.sum("silver_rows").cast("long").alias("silver_rows"),
    )
    return (
        totals.withColumn("removed", F.col("bronze_rows") - F.col("silver_rows"))
        .withColumn("removed_pct", share_pct_half_even(F.col("removed"), F.col("bronze_rows")))
        .orderBy("_rank")
        .select("table_name", "bronze_rows", "silver_rows", "removed", "removed_pct")
    )


def monthly_head(monthly: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest months of the monthly table (NULL month last), in month order."""
    return monthly.orderBy(month_order()).limit(n)


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Appointments and revenue (as double) per month, the series behind the trend charts."""
    return monthly.select(
        "month", "total_appointments", F.col("revenue_usd").cast("double").alias("revenue_usd")
    ).orderBy(month_order())


def total_revenue(monthly: DataFrame) -> DataFrame:
    """Sum of monthly revenue rounded to whole dollars, halves to even (exact decimal sum)."""
    return monthly.agg(
        F.bround(F.sum("revenue_usd"), 0).cast("long").alias("total_revenue_usd")
    )


def best_month(monthly: DataFrame) -> DataFrame:
    """Month of highest revenue as 'Month YYYY'; the earliest wins a tie; NULL when none.

    A single aggregate (``max_by`` on revenue, then earliest month) always
    returns exactly one row, even for an empty table.
    """
    dated = monthly.filter(F.col("month").isNotNull())
    key = F.struct(F.col("revenue_usd"), F.negative(F.unix_date(F.col("month"))))
    return dated.agg(F.max_by(F.col("month"), key).alias("_best")).select(
        month_name_year("_best").alias("best_month")
    )


def overall_no_show_rate(monthly: DataFrame) -> DataFrame:
    """All no-shows over all appointments, from the monthly totals, halves to even."""
    return monthly.agg(
        share_pct_half_even(F.sum("no_shows"), F.sum("total_appointments")).alias(
            "no_show_rate_pct"
        )
    )


def age_group_profile(dim: DataFrame) -> DataFrame:
    """Per age band: patients, mean appointments and mean lifetime revenue (halves to even).

    Revenue is averaged as its exact decimal sum over the count, then
    converted to double. Patients without visits count with 0.
    """
    return (
        dim.groupBy("age_group")
        .agg(
            F.count("patient_id").alias("patients"),
            F.avg(F.col("total_appointments").cast("double")).alias("_avg_appts"),
            F.sum("lifetime_revenue_usd").alias("_revenue"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .select(
            "age_group",
            "patients",
            round_half_even("_avg_appts", 1).alias("avg_appointments"),
            round_half_even(
                F.try_divide(F.col("_revenue").cast("double"), F.col("_rows").cast("double")), 1
            ).alias("avg_revenue"),
        )
        .orderBy(F.col("age_group").asc_nulls_last())
    )


def patient_age_bands(dim_or_patients: DataFrame) -> DataFrame:
    """Silver patients per age and age band (NULL age is one row)."""
    return (
        dim_or_patients.groupBy("age", "age_group")
        .agg(F.count(F.lit(1)).alias("patients"))
        .orderBy(F.col("age").asc_nulls_last())
    )


def appointment_removals(raw: DataFrame, clean_ids: DataFrame, silver: DataFrame) -> DataFrame:
    """Raw appointment rows removed as repeats and as appointments of unknown patients.

    ``clean_ids`` holds the trimmed appointment_id of every raw row. Distinct
    IDs are counted with NULL as one value. Three one-row aggregates are
    summed into one row and unpivoted; no join is needed.
    """
    ids = F.col("appointment_id")
    raw_part = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.lit(0).cast("long").alias("distinct_ids"),
        F.lit(0).cast("long").alias("silver_rows"),
    )
    id_part = clean_ids.agg(
        F.lit(0).cast("long").alias("raw_rows"),
        (F.count_distinct(ids) + F.max(F.when(ids.isNull(), 1).otherwise(0))).cast("long").alias(
            "distinct_ids"
        ),
        F.lit(0).cast("long").alias("silver_rows"),
    )
    silver_part = silver.agg(
        F.lit(0).cast("long").alias("raw_rows"),
        F.lit(0).cast("long").alias("distinct_ids"),
        F.count(F.lit(1)).alias("silver_rows"),
    )
    totals = raw_part.unionByName(id_part).unionByName(silver_part).agg(
        F.sum("raw_rows").alias("r"),
        F.coalesce(F.sum("distinct_ids"), F.lit(0)).alias("d"),
        F.sum("silver_rows").alias("s"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("duplicate").alias("reason"), (F.col("r") - F.col("d")).cast("long").alias("n_rows")),
                F.struct(F.lit("orphan").alias("reason"), (F.col("d") - F.col("s")).cast("long").alias("n_rows")),
            )
        ).alias("_row")
    ).select("_row.reason", "_row.n_rows")


def lab_results_unknown_patient(lab_results: DataFrame, patients: DataFrame) -> DataFrame:
    """Silver lab results whose patient_id is NULL or not a silver patient."""
    return missing_parent(
        lab_results.select("result_id", "patient_id"), "patient_id", patients, "patient_id",
        include_null=True,
    )


def approx_active_patients(appointments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per month (HyperLogLog++), NULL month included.

    ``rsd`` is the target relative standard deviation; 0.01 keeps estimates
    well within 5% while each month's sketch stays a few kilobytes,
    independent of the number of patients.
    """
    return (
        appointments.groupBy(month_start("scheduled_at").alias("month"))
        .agg(F.approx_count_distinct("patient_id", rsd).cast("long").alias("active_patients_approx"))
        .orderBy(month_order())
    )


def appointment_type_mix(appointments: DataFrame) -> DataFrame:
    """Per appointment type and month: bookings, completed, no-shows, no-show rate, revenue.

    Revenue is the completed bookings' prices (0 when none). Sorted by type,
    then month, NULLs last.
    """
    status = F.col("status")
    return (
        appointments.groupBy("appointment_type", month_start("scheduled_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            count_where(status == "completed").alias("completed"),
            count_where(status == "no_show").alias("no_shows"),
            F.coalesce(F.sum(F.when(status == "completed", F.col("price_usd"))), F.lit(0))
            .cast("decimal(38,2)")
            .alias("revenue_usd"),
        )
        .withColumn("no_show_rate_pct", rate_pct(F.col("no_shows"), F.col("appointments")))
        .select(
            "appointment_type", "month", "appointments", "completed", "no_shows",
            "no_show_rate_pct", "revenue_usd",
        )
        .orderBy(F.col("appointment_type").asc_nulls_last(), month_order())
    )


def provider_monthly_minutes(appointments: DataFrame) -> DataFrame:
    """Per provider and month: bookings, completed visits, their minutes and mean length.

    Minutes sum the valid durations of completed visits (0 when none); the
    mean is over completed visits with a duration, 1 decimal, ties away from
    zero, NULL when there is none.
    """
    completed = F.col("status") == "completed"
    minutes = F.when(completed, F.col("duration_minutes"))
    return (
        appointments.groupBy("provider_name", month_start("scheduled_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            count_where(completed).alias("completed"),
            F.coalesce(F.sum(minutes), F.lit(0)).cast("long").alias("completed_minutes"),
            F.count(minutes).alias("_timed"),
        )
        .withColumn(
            "avg_completed_minutes",
            round_half_away(
                F.try_divide(F.col("completed_minutes").cast("double"), F.col("_timed").cast("double")), 1
            ),
        )
        .drop("_timed")
        .orderBy(F.col("provider_name").asc_nulls_last(), month_order())
    )


def patient_lab_summary(lab_results: DataFrame, dim: DataFrame) -> DataFrame:
    """Per known patient with lab results: age band, results, abnormal results and share, last draw.

    Results are reduced to one row per patient before the join, so both
    sides of the join hold one row per patient.
    """
    per_patient = (
        lab_results.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("results"),
            count_where(F.col("result_flag") != "normal").alias("abnormal_results"),
            F.max("collected_at").alias("last_collected_at"),
        )
    )
    return (
        per_patient.join(dim.select("patient_id", "age_group"), "patient_id", "inner")
        .withColumn("abnormal_rate_pct", rate_pct(F.col("abnormal_results"), F.col("results")))
        .select(
            "patient_id", "age_group", "results", "abnormal_results",
            "abnormal_rate_pct", "last_collected_at",
        )
    )


def no_show_by_weekday_hour(appointments: DataFrame) -> DataFrame:
    """No-show rate per ISO weekday (1 = Monday) and hour of the visit, to plan reminders.

    A visit without a time falls in the NULL weekday and hour. Sorted by
    weekday, then hour.
    """
    at = F.col("scheduled_at")
    return (
        appointments.groupBy(
            (F.weekday(at) + 1).alias("weekday"),
            F.date_format(at, "EEEE").alias("weekday_name"),
            F.hour(at).alias("hour"),
        )
        .agg(
            F.count(F.lit(1)).alias("appointments"),
            count_where(F.col("status") == "no_show").alias("no_shows"),
        )
        .withColumn("no_show_rate_pct", rate_pct(F.col("no_shows"), F.col("appointments")))
        .orderBy(F.col("weekday").asc_nulls_last(), F.col("hour").asc_nulls_last())
    )


def patient_retention_cohorts(patients: DataFrame, appointments: DataFrame) -> DataFrame:
    """Patients of each signup month who booked in each month relative to signup.

    ``months_since_signup`` counts calendar months from the signup month to
    the visit month (negative when a visit precedes the recorded signup).
    ``active_patients`` books at least one appointment of any status in that
    month; ``retention_pct`` is their share of the cohort. Patients without a
    signup time form the NULL cohort. Visits are reduced to distinct
    (patient, month) pairs before the join, so a patient with many visits
    adds at most one row per month.
    """
    cohorts = patients.select("patient_id", month_start("signup_at").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_patients"))
    visits = appointments.select("patient_id", month_start("scheduled_at").alias("month")).distinct()
    active = (
        visits.join(cohorts, "patient_id", "inner")
        .withColumn(
            "months_since_signup",
            (
                (F.year("month") - F.year("cohort_month")) * 12
                + F.month("month") - F.month("cohort_month")
            ).cast("int"),
        )
        .groupBy("cohort_month", "months_since_signup")
        .agg(F.count(F.lit(1)).alias("active_patients"))
    )
    joined = active.join(
        sizes.withColumnRenamed("cohort_month", "_cohort"),
        active["cohort_month"].eqNullSafe(F.col("_cohort")),
        "inner",
    )
    return (
        joined.select(
            "cohort_month",
            "months_since_signup",
            "cohort_patients",
            "active_patients",
            rate_pct(F.col("active_patients"), F.col("cohort_patients")).alias("retention_pct"),
        )
        .orderBy(F.col("cohort_month").asc_nulls_last(), F.col("months_since_signup").asc_nulls_last())
    )
