"""Models and reports over a few made-up exports whose results are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from clinicflow import jobs
from clinicflow.sources.raw import RAW_COLUMNS

PATIENTS = [
    ("P1", "ada", "lo", "F", "1990-05-01", "ca", "a@x.example", "2024-01-01 00:00:00"),
    ("P2", "bo", "li", "M", "1950-05-01", "CA", None, "2024-01-01 00:00:00"),
    ("P3", "cy", "mu", "x", "2000-05-01", "NY", None, "2024-01-01 00:00:00"),
]
APPOINTMENTS = [
    ("A1", "P1", "Dr. A", "Follow-up", "2024-01-05 09:00:00", "completed", "30", "100.0"),
    ("A2", "P2", "Dr. A", "Follow-up", "2024-01-06 09:00:00", "No Show", "30", "100.0"),
    ("A3", "P2", "Dr. B", "Follow-up", "2024-02-06 09:00:00", "COMPLETED", "30", "150.0"),
    ("A3", "P2", "Dr. B", "Follow-up", "2024-02-06 09:00:00", "COMPLETED", "30", "150.0"),
    ("A4", "P9", "Dr. B", "Follow-up", "2024-02-07 09:00:00", "completed", "30", "999.0"),
    ("A5", "P1", "Dr. A", "Follow-up", "2024-02-08 09:00:00", "Canceled", "30", "100.0"),
]
RESULTS = [
    ("L1", "P1", "TSH", "5.0", "mIU/L", "2024-01-05 10:00:00"),
    ("L2", "P2", "TSH", "1.0", "mIU/L", "2024-01-05 10:00:00"),
    ("L3", "P1", "TSH", "2.0", "mIU/L", "2024-01-05 10:00:00"),
    ("L4", "P8", "TSH", "0.2", "mIU/L", "2024-02-05 10:00:00"),
    ("L5", "P1", "TSH", "N/A", "mIU/L", "2024-02-05 10:00:00"),
]
RANGES = [("TSH", "mIU/L", "0.5", "4.0")]


def write_exports(spark, folder: str) -> None:
    tables = {"patients": PATIENTS, "appointments": APPOINTMENTS, "lab_results": RESULTS, "lab_reference_ranges": RANGES}
    for name, rows in tables.items():
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS[name])).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("exports"))
    write_exports(spark, folder)
    return folder


# A3 is exported twice and A4 belongs to nobody, so January has 100 and February 150 dollars.
EXPECTED = {
    "revenue_growth": [("2024-01-01", Decimal("100.00"), None, None), ("2024-02-01", Decimal("150.00"), Decimal("100.00"), 50.0)],
    "top_patients_by_state": [("CA", "P2", Decimal("150.00"), 1), ("CA", "P1", Decimal("100.00"), 2), ("NY", "P3", Decimal("0.00"), 1)],
    "abnormal_by_test_and_age": [("TSH", "30-44", 2, 50.0), ("TSH", "60+", 1, 0.0)],
    "abnormal_by_test": [("TSH", 4, 50.0)],
    "provider_no_show_rate": [("Dr. A", 3, 33.3), ("Dr. B", 1, 0.0)],
    "monthly_trend": [("2024-01-01", 2, 100.0), ("2024-02-01", 2, 150.0)],
    "age_group_profile": [("18-29", 1, 0.0, 0.0), ("30-44", 1, 2.0, 100.0), ("60+", 1, 2.0, 150.0)],
    "total_revenue": [(250,)],
    "best_month": [("February 2024",)],
    "overall_no_show_rate": [(25.0,)],
    "agg_monthly_appointments": [("2024-01-01", 2, 1, 0, 1, 50.0, Decimal("100.00"), 2), ("2024-02-01", 2, 1, 1, 0, 0.0, Decimal("150.00"), 2)],
    "stg_lab_results": [
        ("L1", "P1", "TSH", 5.0, "mIU/L", "2024-01-05 10:00:00", 0.5, 4.0, "high"),
        ("L2", "P2", "TSH", 1.0, "mIU/L", "2024-01-05 10:00:00", 0.5, 4.0, "normal"),
        ("L3", "P1", "TSH", 2.0, "mIU/L", "2024-01-05 10:00:00", 0.5, 4.0, "normal"),
        ("L4", "P8", "TSH", 0.2, "mIU/L", "2024-02-05 10:00:00", 0.5, 4.0, "low"),
    ],
    "agg_lab_results_by_test": [("TSH", "mIU/L", "2024-01-01", 3, 2.67, 0, 1, 33.3), ("TSH", "mIU/L", "2024-02-01", 1, 0.2, 1, 0, 100.0)],
    "lab_results_unknown_patient": [("L4", "P8")],
    "cleaning_audit": [("patients", 3, 3, 0, 0.0), ("appointments", 6, 4, 2, 33.3), ("lab_results", 5, 4, 1, 20.0)],
    "patient_lab_summary": [("P1", "30-44", 2, 1, 50.0, "2024-01-05 10:00:00"), ("P2", "60+", 1, 0, 0.0, "2024-01-05 10:00:00")],
}


UNORDERED = ("stg_lab_results", "patient_lab_summary")


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report_equals_the_hand_worked_rows(spark, exports, name):
    plain = lambda v: str(v) if hasattr(v, "year") else v
    rows = [tuple(map(plain, r)) for r in getattr(jobs, name)(spark, exports).collect()]
    assert (sorted(rows) if name in UNORDERED else rows) == EXPECTED[name]


def test_patient_totals(spark, exports):
    rows = {r.patient_id: r for r in jobs.dim_patients(spark, exports).collect()}
    totals = {i: (r.total_appointments, r.completed_appointments, r.lifetime_revenue_usd) for i, r in rows.items()}
    assert totals == {"P1": (2, 1, Decimal("100.00")), "P2": (2, 1, Decimal("150.00")), "P3": (0, 0, Decimal("0.00"))}
