"""Monthly appointment figures kept current while appointment exports stream in.

Plan per micro-batch:

1. clean the new raw rows exactly as the silver model does;
2. keep the first copy of each trimmed appointment ID seen by the stream
   (``dropDuplicates`` holds every ID seen so far in the state store, so a
   repeat in any later batch is dropped; there is no watermark because late
   visits must still count);
3. keep appointments of known patients (stream-static semi join);
4. write the batch's partial figures per month, plus its distinct
   (month, patient) pairs, to the batch's own output folder.

The current monthly table is a distributed aggregate over all batch outputs:
counts and revenue add up, and active patients are the distinct pairs. Late
rows land in their own, older month, because partials are keyed by the
visit's month rather than by arrival time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clinicflow.functions.dates import month_start
from clinicflow.functions.numeric import count_where, rate_pct, sum_where
from clinicflow.operators.joins import drop_orphans
from clinicflow.plans.gold import MONTHLY_COLUMNS, REVENUE_TYPE
from clinicflow.plans.silver import clean_appointments
from clinicflow.sources.raw import DEFAULT_LOAD_TIME
from clinicflow.streaming.common import read_batches, read_feed, write_batch

def monthly_partials(batch: DataFrame) -> DataFrame:
    """One micro-batch's figures per month, and its distinct (month, patient) pairs.

    Figure rows carry a NULL patient_id; pair rows carry NULL figures. Both
    kinds go into one output so a batch is written by one job.
    """
    status = F.col("status")
    month = month_start("scheduled_at").alias("month")
    figures = batch.groupBy(month).agg(
        F.count(F.lit(1)).alias("total"),
        count_where(status == "completed").alias("completed"),
        count_where(status == "cancelled").alias("cancelled"),
        count_where(status == "no_show").alias("no_shows"),
        sum_where("price_usd", status == "completed").cast(REVENUE_TYPE).alias("revenue"),
        F.lit(None).cast("string").alias("patient_id"),
    )
    pairs = batch.select(month, "patient_id").distinct().select(
        "month",
        *[F.lit(None).cast("long").alias(c) for c in ("total", "completed", "cancelled", "no_shows")],
        F.lit(None).cast(REVENUE_TYPE).alias("revenue"),
        "patient_id",
    )
    return figures.unionByName(pairs)


def start_monthly_appointments_stream(
    spark: SparkSession,
    source: str,
    patients: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    schema: StructType | None = None,
    load_time: dt.datetime | str | None = DEFAULT_LOAD_TIME,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from the appointment feed at ``source``.

    ``patients`` holds the known patient IDs (the silver patient table or its
    keys); it is re-read in every micro-batch, so pass a stored or
    checkpointed table rather than a long plan. The checkpoint holds
    the offsets and the set of appointment IDs seen, so a restarted query
    resumes after the last committed batch.
    """
    raw = read_feed(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    first_copies = clean_appointments(raw, load_time).dropDuplicates(["appointment_id"])
    known = drop_orphans(first_copies, patients, "patient_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(monthly_partials(batch), output_dir, batch_id)

    writer = known.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_appointments_from_partials(spark: SparkSession, output_dir: str) -> DataFrame:
    """The monthly appointment table over every batch written so far, in month order."""
    parts = read_batches(spark, output_dir)
    totals = parts.groupBy("month").agg(
        F.sum("total").cast("long").alias("total_appointments"),
        F.sum("completed").cast("long").alias("completed"),
        F.sum("cancelled").cast("long").alias("cancelled"),
        F.sum("no_shows").cast("long").alias("no_shows"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue_usd"),
        F.count_distinct("patient_id").alias("active_patients"),
    )
    return (
        totals.filter(F.col("total_appointments").isNotNull())
        .withColumn("no_show_rate_pct", rate_pct(F.col("no_shows"), F.col("total_appointments")))
        .select(*MONTHLY_COLUMNS)
        .orderBy(F.col("month").asc_nulls_last())
    )
