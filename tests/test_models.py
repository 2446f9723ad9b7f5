"""Silver and gold models on small hand-built exports with worked answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clinicflow.plans import gold, reports, silver
from tests.helpers import appointments, patients, raw_table


@pytest.fixture()
def worked_case(spark):
    """Three patients and seven raw bookings: one repeat, one unknown patient."""
    pats = patients(spark, ["P1", "P2", "P3"])
    appts = appointments(
        spark,
        [
            ("A1", "P1", "2024-01-05 09:00:00", "Completed", "149.0"),
            ("A1", "P1", "2024-01-05 09:00:00", "Completed", "149.0"),
            ("A2", "P2", "2024-01-20 09:00:00", "No Show", "79.0"),
            ("A3", "P1", "2024-01-31 23:59:59", "Canceled", "59.0"),
            ("A4", "P2", "2024-02-01 00:00:00", "no_show", "79.0"),
            ("A5", "P1", "2024-04-10 09:00:00", "COMPLETED", "79.0"),
            ("A6", "P9", "2024-04-11 09:00:00", "completed", "79.0"),
        ],
    )
    stg_p = silver.stg_patients(pats)
    stg_a = silver.stg_appointments(appts, stg_p)
    return pats, appts, stg_p, stg_a


def test_monthly_figures(worked_case):
    _, _, _, stg_a = worked_case
    rows = gold.agg_monthly_appointments(stg_a).collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2024, 1, 1), 3, 1, 1, 1, 33.3, Decimal("149.00"), 2),
        (dt.date(2024, 2, 1), 1, 0, 0, 1, 100.0, Decimal("0.00"), 1),
        (dt.date(2024, 4, 1), 1, 1, 0, 0, 0.0, Decimal("79.00"), 1),
    ]


def test_patients_per_month_counts_each_patient_once_a_month(spark):
    visits = [
        ("P1", "2023-12-31 23:00:00"), ("P1", "2024-01-01 00:00:00"), ("P1", "2024-01-20 09:00:00"),
        ("P2", "2024-01-20 09:00:00"), ("P1", "2035-05-01 00:00:00"), ("P2", "1969-12-31 00:00:00"),
        ("P3", None), (None, "2024-01-20 09:00:00"),
    ]
    rows = spark.createDataFrame(visits, "patient_id string, at string").selectExpr("patient_id", "cast(at as timestamp_ntz) as scheduled_at")
    assert {r.month: r.active_patients for r in gold.patients_per_month(rows).collect()} == {
        dt.date(1969, 12, 1): 1, dt.date(2023, 12, 1): 1, dt.date(2024, 1, 1): 2, dt.date(2035, 5, 1): 1, None: 1,
    }


def test_revenue_growth_spans_gaps(worked_case):
    _, _, _, stg_a = worked_case
    rows = reports.revenue_growth(gold.agg_monthly_appointments(stg_a)).collect()
    assert [r.growth_pct for r in rows] == [None, -100.0, None]
    assert [r.prev_month_revenue for r in rows] == [None, Decimal("149.00"), Decimal("0.00")]


def test_dim_patients_zero_fill(worked_case):
    _, _, stg_p, stg_a = worked_case
    rows = {r.patient_id: r for r in gold.dim_patients(stg_p, stg_a, dt.date(2026, 1, 1)).collect()}
    assert (rows["P1"].total_appointments, rows["P1"].completed_appointments) == (3, 2)
    assert rows["P1"].lifetime_revenue_usd == Decimal("228.00")
    assert (rows["P2"].total_appointments, rows["P2"].lifetime_revenue_usd) == (2, Decimal("0.00"))
    p3 = rows["P3"]
    assert (p3.total_appointments, p3.completed_appointments, p3.lifetime_revenue_usd) == (
        0, 0, Decimal("0.00"),
    )
    assert p3.first_appointment_at is None and p3.last_appointment_at is None
    assert rows["P1"].age == 36 and rows["P1"].age_group == "30-44"


def test_notebook_figures(worked_case):
    pats, appts, stg_p, stg_a = worked_case
    monthly = gold.agg_monthly_appointments(stg_a)
    assert reports.total_revenue(monthly).first().total_revenue_usd == 228
    assert reports.best_month(monthly).first().best_month == "January 2024"
    assert reports.overall_no_show_rate(monthly).first().no_show_rate_pct == 40.0
    audit = {r.table_name: r for r in reports.cleaning_audit([("appointments", appts, stg_a)]).collect()}
    assert (audit["appointments"].removed, audit["appointments"].removed_pct) == (2, 28.6)


def test_dedup_keeps_latest_load_and_trims_keys(spark):
    first = raw_table(spark, "patients", [{"patient_id": "P1", "state": "ca"}])
    second = raw_table(spark, "patients", [{"patient_id": " P1 ", "state": "tx"}])
    early = silver.clean_patients(first, "2025-01-01 00:00:00")
    late = silver.clean_patients(second, "2025-02-01 00:00:00")
    out = silver.stg_patients(early.unionByName(late)).collect()
    assert [(r.patient_id, r.state) for r in out] == [("P1", "TX")]


def test_surviving_copy_with_unknown_patient_drops_the_appointment(spark):
    stg_p = silver.stg_patients(patients(spark, ["P1"]))
    early = silver.clean_appointments(
        appointments(spark, [("A1", "P1", "2024-01-01 10:00:00", "completed", "10")]),
        "2025-01-01 00:00:00",
    )
    late = silver.clean_appointments(
        appointments(spark, [("A1", "P404", "2024-01-01 10:00:00", "completed", "10")]),
        "2025-02-01 00:00:00",
    )
    assert silver.stg_appointments(early.unionByName(late), stg_p).count() == 0


def test_lab_flags_and_lookup(spark):
    ranges = raw_table(
        spark,
        "lab_reference_ranges",
        [
            {"test_name": "Vitamin D", "normal_low": "30", "normal_high": "100"},
            {"test_name": " Magnesium ", "normal_low": "1.7", "normal_high": "2.2"},
            {"test_name": "Cortisol", "normal_low": "5", "normal_high": None},
        ],
    )
    labs = raw_table(
        spark,
        "lab_results",
        [
            {"result_id": f"L{i}", "test_name": t, "result_value": v}
            for i, (t, v) in enumerate(
                [
                    ("Vitamin D", "29.9"), ("Vitamin D", "30"), ("Vitamin D", "100"),
                    ("Vitamin D", "100.1"), ("Lipase", "5"), ("Magnesium", "9"),
                    ("Cortisol", "999"), ("Vitamin D", "NaN"), ("Vitamin D", "N/A"),
                ]
            )
        ],
    )
    out = {r.result_id: r.result_flag for r in silver.stg_lab_results(labs, ranges).collect()}
    assert out == {
        "L0": "low", "L1": "normal", "L2": "normal", "L3": "high", "L4": "normal",
        "L5": "normal", "L6": "normal", "L7": "high",
    }


def test_top_patients_keep_ties(spark):
    dim = spark.createDataFrame(
        [("CA", f"P{i}", Decimal(v)) for i, v in enumerate(["9", "9", "5", "5", "1"])]
        + [(None, "PX", Decimal("3"))],
        "state string, patient_id string, lifetime_revenue_usd decimal(38,2)",
    )
    rows = reports.top_patients_by_state(dim).collect()
    assert [(r.state, r.rank_in_state) for r in rows] == [
        ("CA", 1), ("CA", 1), ("CA", 3), ("CA", 3), (None, 1),
    ]


def test_best_month_tie_and_empty(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2024, 3, 1), Decimal("5")), (dt.date(2024, 1, 1), Decimal("5")), (None, Decimal("9"))],
        "month date, revenue_usd decimal(38,2)",
    )
    assert reports.best_month(monthly).first().best_month == "January 2024"
    empty = monthly.filter("false")
    assert [tuple(r) for r in reports.best_month(empty).collect()] == [(None,)]
