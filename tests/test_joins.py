"""Joins on a key that holds most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinicflow.operators.joins import drop_orphans, heavy_keys


def bookings(spark):
    """Made-up bookings: half belong to a walk-in account, some to patients that nobody knows."""
    ids = F.when(F.col("id") % 2 == 0, "walk-in").otherwise(F.concat(F.lit("P"), F.col("id") % 5000))
    return spark.range(0, 40_000, 1, 4).select("id", ids.alias("patient_id"))


def test_finds_only_keys_with_a_large_share(spark):
    rows = bookings(spark).unionByName(spark.createDataFrame([(1, None)] * 2000, "id long, patient_id string"))
    assert heavy_keys(rows, "patient_id") == ["walk-in"]
    assert heavy_keys(rows.limit(0), "patient_id") == []


def test_heavy_patient_is_spread_over_tasks(spark):
    child = bookings(spark)
    parent = child.filter("patient_id = 'walk-in' or id % 3 = 0").select("patient_id").distinct()
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plain, spread = (drop_orphans(child, parent, "patient_id", heavy) for heavy in ([], ["walk-in"]))
        assert spread.columns == plain.columns or set(spread.columns) == set(plain.columns)
        assert sorted(r.id for r in spread.collect()) == sorted(r.id for r in plain.collect())
        tasks = [
            df.filter("patient_id = 'walk-in'").groupBy(F.spark_partition_id()).count().collect() for df in (plain, spread)
        ]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks[0]) == 1
    assert len(tasks[1]) == 8 and max(r["count"] for r in tasks[1]) < 8_000
