"""Plan shape: no Python UDFs or Cartesian products, map-side limits for dedup and top-k."""

from __future__ import annotations

import pytest

from clinicflow import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "provider_no_show_rate", "revenue_growth", "top_patients_by_state",
        "abnormal_by_test_and_age", "cleaning_audit", "appointment_removals",
        "quality_report", "approx_active_patients", "lab_range_lookup",
    ],
)
def test_no_python_or_cartesian(spark, small_dir, name):
    fn = getattr(jobs, name)
    df = fn(spark, small_dir, fail_on_error=False) if name == "quality_report" else fn(spark, small_dir)
    text = plan_text(df)
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_dedup_and_top_k_limit_before_the_shuffle(spark, small_dir):
    ex = jobs.ClinicExports(spark, small_dir)
    for df in (ex.stg_patients, jobs.top_patients_by_state(spark, small_dir)):
        text = df._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in text


def test_scan_prunes_columns(spark, small_dir):
    df = jobs.standardize_status(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<status:string>" in text or "struct<status:string>" in text


def test_reference_ranges_are_broadcast(spark, small_dir):
    text = jobs.ClinicExports(spark, small_dir).stg_lab_results._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in text


def test_orphan_filter_reads_only_patient_ids(spark, small_dir):
    text = jobs.ClinicExports(spark, small_dir).stg_appointments._jdf.queryExecution().executedPlan().toString()
    assert "struct<patient_id:string>" in text
