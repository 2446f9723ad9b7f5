"""Full refresh from CSV exports: success, reruns, and the quality gate."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import refresh
from clinicflow.plans.checks import QualityGateError
from clinicflow.plans.report_pack import report_pack
from clinicflow.sources.csv import read_csv_text, write_csv
from clinicflow.sources.layers import Warehouse
from tests.helpers import appointments, patients, raw_table


def write_exports(spark, folder, bad_status=False):
    pats = patients(spark, ["P1", "P2", " P2 "])
    appts = appointments(
        spark,
        [
            ("A1", "P1", "2024-01-05 09:00:00", "completed", "10.0"),
            ("A1", "P1", "2024-01-05 09:00:00", "completed", "10.0"),
            ("A2", "P2", "2024-02-05 09:00:00", None if bad_status else "no show", "20"),
            ("A3", "P9", "2024-02-06 09:00:00", "completed", "20"),
        ],
    )
    labs = raw_table(
        spark, "lab_results",
        [{"result_id": "L1", "patient_id": "P1", "test_name": "TSH", "result_value": "5.0",
          "collected_at": "2024-01-01 00:00:00"},
         {"result_id": "L2", "patient_id": "P1", "test_name": "TSH", "result_value": "N/A"}],
    )
    ranges = raw_table(spark, "lab_reference_ranges", [{"test_name": "TSH", "normal_low": "0.4", "normal_high": "4.5"}])
    for name, df in (("patients", pats), ("appointments", appts), ("lab_results", labs), ("lab_reference_ranges", ranges)):
        write_csv(df, os.path.join(folder, f"{name}.csv"))


EXPECTED = [
    ("bronze", "appointments", 4), ("bronze", "lab_reference_ranges", 1),
    ("bronze", "lab_results", 2), ("bronze", "patients", 3),
    ("silver", "stg_appointments", 2), ("silver", "stg_lab_results", 1), ("silver", "stg_patients", 2),
    ("gold", "agg_lab_results_by_test", 1), ("gold", "agg_monthly_appointments", 2), ("gold", "dim_patients", 2),
]


def test_full_refresh_and_rerun(spark, scratch):
    raw = os.path.join(scratch, "raw")
    write_exports(spark, raw)
    wh = os.path.join(scratch, "wh")
    first = [tuple(r) for r in refresh.full_refresh(spark, raw, wh).collect()]
    assert first == EXPECTED
    second = [tuple(r) for r in refresh.full_refresh(spark, raw, wh).collect()]
    assert second == EXPECTED


def test_failed_check_stops_dependants(spark, scratch):
    raw = os.path.join(scratch, "raw")
    write_exports(spark, raw, bad_status=True)
    wh = os.path.join(scratch, "wh")
    with pytest.raises(QualityGateError, match=r"not_null\(stg_appointments.status\)"):
        refresh.full_refresh(spark, raw, wh)
    w = Warehouse(spark, wh)
    assert os.path.exists(w.path("silver", "stg_appointments"))
    assert os.path.exists(w.path("gold", "agg_lab_results_by_test"))
    assert not os.path.exists(w.path("gold", "dim_patients"))
    assert not os.path.exists(w.path("gold", "agg_monthly_appointments"))


def test_rerun_replaces_partial_tables(spark, scratch):
    raw = os.path.join(scratch, "raw")
    write_exports(spark, raw)
    wh = os.path.join(scratch, "wh")
    w = Warehouse(spark, wh)
    junk = spark.createDataFrame([("x",)], "patient_id string")
    junk.write.mode("append").parquet(w.path("gold", "dim_patients"))
    junk.write.mode("append").parquet(w.path("silver", "stg_patients"))
    assert [tuple(r) for r in refresh.full_refresh(spark, raw, wh).collect()] == EXPECTED


def test_refresh_keeps_quoted_line_breaks_with_another_delimiter(spark, scratch):
    raw, wh = os.path.join(scratch, "raw"), os.path.join(scratch, "wh")
    write_exports(spark, raw)
    for name in ("patients", "appointments", "lab_results", "lab_reference_ranges"):
        export = read_csv_text(spark, os.path.join(raw, f"{name}.csv"))
        if name == "lab_results":
            remark = F.when(F.col("result_id") == "L2", 'see "note";\nrepeat').otherwise(F.col("result_value"))
            export = export.withColumn("result_value", remark)
        write_csv(export, os.path.join(scratch, "raw2", f"{name}.csv"), delimiter=";")
    counts = refresh.full_refresh(spark, os.path.join(scratch, "raw2"), wh, delimiter=";", multi_line=True)
    assert [tuple(r) for r in counts.collect()] == EXPECTED
    values = {r.result_value for r in Warehouse(spark, wh).table("bronze", "lab_results").collect()}
    assert values == {"5.0", 'see "note";\nrepeat'}


def test_report_pack_reads_the_stored_tables(spark, scratch):
    raw, wh = os.path.join(scratch, "raw"), os.path.join(scratch, "wh")
    write_exports(spark, raw)
    refresh.full_refresh(spark, raw, wh)
    figures = {tuple(r)[:4]: r.value for r in report_pack(Warehouse(spark, wh)).collect()}
    assert figures["total_revenue", None, None, "total_revenue_usd"] == 10.0
    assert figures["cleaning_audit", "appointments", None, "removed"] == 2.0
    assert figures["monthly_trend", "2024-02-01", None, "total_appointments"] == 1.0
    assert figures["revenue_growth", "2024-01-01", None, "growth_pct"] is None
    assert len({report for report, *_ in figures}) == 10
