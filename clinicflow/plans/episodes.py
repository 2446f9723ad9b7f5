"""Episodes of care: a patient's visits and lab draws that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.numeric import count_where, sum_where
from clinicflow.operators.joins import drop_orphans
from clinicflow.plans.gold import REVENUE_TYPE


def care_episodes(appointments: DataFrame, lab_results: DataFrame, patients: DataFrame, gap_days: int = 30) -> DataFrame:
    """Completed visits and lab results of known patients, grouped into episodes.

    A new episode starts when more than ``gap_days`` times 24 hours lie between an
    event and the patient's previous one. Events without a time don't count.

    Events of one day always belong together, so they are summed up by patient and
    day first. An account that very many visitors share then has one row per day.
    """
    visits = appointments.filter(F.col("status") == "completed").select(
        "patient_id", F.col("scheduled_at").alias("at"), "price_usd", F.lit(True).alias("is_visit")
    )
    draws = lab_results.select("patient_id", F.col("collected_at").alias("at"), "result_flag", F.lit(False).alias("is_visit"))
    day = F.to_date("at") if gap_days else F.col("at")
    days = (
        visits.unionByName(draws, allowMissingColumns=True)
        .filter(F.col("at").isNotNull())
        .groupBy("patient_id", day.alias("day"))
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            count_where(F.col("is_visit")).alias("visits"),
            count_where(~F.col("is_visit")).alias("lab_results"),
            count_where(F.col("result_flag") != "normal").alias("abnormal_results"),
            sum_where("price_usd", F.col("is_visit")).cast(REVENUE_TYPE).alias("revenue_usd"),
        )
    )
    in_order = Window.partitionBy("patient_id").orderBy("day")
    latest_joining = F.lag("last_at").over(in_order) + F.make_dt_interval(days=F.lit(gap_days))
    starts = F.when(F.col("first_at") <= latest_joining, 0).otherwise(1)
    return (
        drop_orphans(days, patients, "patient_id")
        .withColumn("starts", starts)
        .withColumn("episode", F.sum("starts").over(in_order))
        .groupBy("patient_id", "episode")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            *[F.sum(name).alias(name) for name in ("visits", "lab_results", "abnormal_results")],
            F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue_usd"),
        )
    )
