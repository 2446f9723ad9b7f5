"""Views for schedulers: clinicians booked twice at a time, and bookings likely to be missed."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bookings from this time on are scored, earlier ones learned from, when a caller names no other time.
DEFAULT_SPLIT = dt.datetime(2025, 10, 1)

RISK_FEATURES = ("provider_name", "appointment_type", "weekday", "hour")


def double_bookings(appointments: DataFrame) -> DataFrame:
    """Visits during which their clinician has other visits, with the number of these (``overlaps``).

    Cancelled visits and those without clinician, time or length don't count.
    Visits back to back don't overlap.

    Colliding pairs are never listed. A visit overlaps all visits that start before
    it ends, except those that have ended when it starts, so two running counts per
    clinician are enough. They run within each hour and, over the hours' totals, from
    hour to hour, so that no task has to sort all visits of one clinician.
    """
    visit = ["appointment_id", "provider_name", "scheduled_at", "duration_minutes"]
    booked = appointments.filter(
        F.col("provider_name").isNotNull()
        & F.col("scheduled_at").isNotNull()
        & F.col("duration_minutes").isNotNull()
        & ~F.col("status").eqNullSafe("cancelled")
    ).select(*visit)
    ends_at = F.col("scheduled_at") + F.make_dt_interval(mins=F.col("duration_minutes"))
    moments = booked.select(
        *visit,
        F.inline(
            F.array(
                F.struct(F.col("scheduled_at").alias("at"), F.lit(1).alias("starts")),
                F.struct(ends_at.alias("at"), F.lit(0).alias("starts")),
            )
        ),
    ).withColumn("hour", F.date_trunc("hour", "at").cast("timestamp_ntz"))

    started, ended = F.sum("starts"), F.sum(1 - F.col("starts"))
    earlier_hours = Window.partitionBy("provider_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        moments.groupBy("provider_name", "hour")
        .agg(started.alias("started"), ended.alias("ended"))
        .select(
            "provider_name",
            "hour",
            F.coalesce(F.sum("started").over(earlier_hours), F.lit(0)).alias("started_before"),
            F.coalesce(F.sum("ended").over(earlier_hours), F.lit(0)).alias("ended_before"),
        )
    )
    # At equal times ends come before starts, so that visits back to back don't meet.
    so_far = (
        Window.partitionBy("provider_name", "hour")
        .orderBy("at", "starts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = moments.withColumns({"started": started.over(so_far), "ended": ended.over(so_far)}).join(
        hours, ["provider_name", "hour"]
    )
    others = F.when(F.col("starts") == 0, F.col("started") + F.col("started_before")).otherwise(
        -F.col("ended") - F.col("ended_before")
    )
    return (
        counted.groupBy(*visit)
        .agg((F.sum(others) - 1).cast("long").alias("overlaps"))
        .filter("overlaps > 0")
    )


def no_show_risk(appointments: DataFrame, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Estimated probability that each booking from ``split`` on will be missed.

    A logistic regression on clinician, appointment type, weekday and hour learns from
    the earlier bookings with a status. It reads one weighted row per combination of
    these and outcome, so its passes don't grow with the number of bookings. Missing and
    unseen values are a category of their own. Without any earlier booking the risk is 0.5.
    """
    at = F.col("scheduled_at")
    described = appointments.withColumns(
        {"weekday": F.weekday(at).cast("string"), "hour": F.hour(at).cast("string")}
    )
    coming = described.filter(at >= F.lit(split).cast("timestamp_ntz"))
    learned = (
        described.filter((at < F.lit(split).cast("timestamp_ntz")) & F.col("status").isNotNull())
        .groupBy(*RISK_FEATURES, (F.col("status") == "no_show").cast("double").alias("missed"))
        .agg(F.count(F.lit(1)).cast("double").alias("bookings"))
        .persist()
    )
    result = ["appointment_id", "patient_id", "scheduled_at"]
    try:
        if learned.isEmpty():
            return coming.select(*result, F.lit(0.5).alias("no_show_risk"))
        numbers, flags = ([f"{name}_{kind}" for name in RISK_FEATURES] for kind in ("number", "flags"))
        steps = [
            StringIndexer(inputCols=list(RISK_FEATURES), outputCols=numbers, handleInvalid="keep"),
            OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False),
            VectorAssembler(inputCols=flags, outputCol="features"),
            LogisticRegression(labelCol="missed", weightCol="bookings", regParam=1e-4, maxIter=50),
        ]
        model = Pipeline(stages=steps).fit(learned)
    finally:
        learned.unpersist()
    return model.transform(coming).select(*result, vector_to_array("probability")[1].alias("no_show_risk"))
