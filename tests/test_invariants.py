"""Invariants over whole exports: partitioning does not change results, totals agree."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from clinicflow import jobs


def rows(df):
    return Counter(tuple("NaN" if v != v else v for v in r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    names = ("stg_patients", "stg_appointments", "dim_patients", "agg_lab_results_by_test")
    before = {n: rows(getattr(jobs.ClinicExports(spark, small_dir), n)) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {n: rows(getattr(jobs.ClinicExports(spark, small_dir), n)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_monthly_and_lifetime_revenue_agree(spark, small_dir):
    ex = jobs.ClinicExports(spark, small_dir)
    monthly = ex.agg_monthly_appointments.agg(F.sum("revenue_usd")).first()[0]
    lifetime = ex.dim_patients.agg(F.sum("lifetime_revenue_usd")).first()[0]
    assert monthly == lifetime
    totals = ex.agg_monthly_appointments.agg(F.sum("total_appointments")).first()[0]
    assert totals == ex.stg_appointments.count()


def test_all_declared_checks_pass_on_the_exports(spark, small_dir):
    report = jobs.quality_report(spark, small_dir).collect()
    assert len(report) == 21 and all(r.passed for r in report)


def test_silver_keys_are_unique(spark, small_dir):
    ex = jobs.ClinicExports(spark, small_dir)
    for df, key in ((ex.stg_patients, "patient_id"), (ex.stg_appointments, "appointment_id")):
        assert df.count() == df.select(key).distinct().count()
