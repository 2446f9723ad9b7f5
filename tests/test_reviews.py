"""Follow-up of abnormal results, usual lab ranges and capacity use, over rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from clinicflow.plans import reviews


def at(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def test_next_completed_visit_after_each_abnormal_result(spark):
    results = [
        ("L1", "P1", "high", "2024-03-01 10:00:00"),  # a visit at that moment and one later that day
        ("L2", "P1", "low", "2024-03-01 12:30:00"),  # only on a later day, across a gap
        ("L3", "P1", "high", "2024-05-01 00:00:00"),  # after the last visit
        ("L4", "P1", "normal", "2024-03-01 09:00:00"),
        ("L5", None, "high", "2024-03-01 09:00:00"),
        ("L6", "P1", "high", None),
        ("L7", "P2", "low", "2024-03-01 09:00:00"),  # its patient's one visit was cancelled
        ("L8", "P1", "high", "2024-02-28 09:00:00"),
    ]
    visits = [
        ("P1", "completed", "2024-03-01 10:00:00"), ("P1", "completed", "2024-03-01 12:00:00"),
        ("P1", "completed", "2024-03-01 12:00:00"), ("P1", "completed", "2024-04-01 08:00:00"),
        ("P1", "no_show", "2024-03-02 08:00:00"), ("P2", "cancelled", "2024-03-02 08:00:00"),
        (None, "completed", "2024-03-02 08:00:00"), ("P1", "completed", None),
    ]
    labs = spark.createDataFrame(
        [(i, p, "TSH", f, at(t)) for i, p, f, t in results],
        "result_id string, patient_id string, test_name string, result_flag string, collected_at timestamp_ntz",
    )
    appointments = spark.createDataFrame(
        [(p, s, at(t)) for p, s, t in visits], "patient_id string, status string, scheduled_at timestamp_ntz"
    )
    found = reviews.abnormal_result_follow_up(labs, appointments).collect()
    assert {r.result_id: (r.follow_up_at, r.days_to_follow_up) for r in found} == {
        "L1": (at("2024-03-01 12:00:00"), 0),
        "L2": (at("2024-04-01 08:00:00"), 31),
        "L3": (None, None),
        "L5": (None, None),
        "L6": (None, None),
        "L7": (None, None),
        "L8": (at("2024-03-01 10:00:00"), 2),
    }
    assert len(found) == 7
    assert reviews.abnormal_result_follow_up(labs.limit(0), appointments).count() == 0


def test_usual_range_of_a_test(spark):
    values = [*map(float, range(1, 1001)), float("nan"), float("inf"), float("-inf")]
    rows = [("TSH", "mIU/L", v, 0.5, 4.0) for v in values] + [("T4", None, 7.0, None, None)]
    labs = spark.createDataFrame(
        rows, "test_name string, unit string, result_value double, normal_low double, normal_high double"
    )
    found = {r.test_name: tuple(r)[1:] for r in reviews.lab_reference_intervals(labs).collect()}
    assert found["T4"] == (None, 1, 7.0, 7.0, 7.0, None, None)
    unit, n, low, median, high, *stored = found["TSH"]
    assert (unit, n, stored) == ("mIU/L", 1000, [0.5, 4.0])
    assert abs(low - 25) <= 2 and abs(median - 500) <= 2 and abs(high - 975) <= 2


def test_minutes_against_capacity(spark):
    rows = [
        ("Dr. A", "2024-01-03 09:00:00", "completed", 30), ("Dr. A", "2024-01-07 09:00:00", "no_show", 60),
        ("Dr. A", "2024-01-08 09:00:00", "completed", None), ("Dr. A", None, "completed", 10),
        ("Dr. B", "2024-01-03 09:00:00", "completed", 30), (None, "2024-01-03 09:00:00", "completed", 5),
        ("Dr. A", "2023-12-31 09:00:00", "completed", 20),
    ]
    appointments = spark.createDataFrame(
        [(p, at(t), s, m) for p, t, s, m in rows],
        "provider_name string, scheduled_at timestamp_ntz, status string, duration_minutes int",
    )
    providers = spark.createDataFrame(
        [(" Dr. A ", "80", "07/01/2024"), ("Dr. B", "n/a", "2020-01-01")],
        "provider_name string, weekly_capacity_minutes string, start_date string",
    )
    found = reviews.provider_utilisation(appointments, providers).collect()
    week = dt.date(2024, 1, 1)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {
        ("Dr. A", week): (90, 30, 80, 112.5, 37.5),
        ("Dr. A", dt.date(2024, 1, 8)): (0, 0, 80, 0.0, 0.0),
        ("Dr. A", None): (10, 10, None, None, None),
        ("Dr. A", dt.date(2023, 12, 25)): (20, 20, None, None, None),
        ("Dr. B", week): (30, 30, None, None, None),
        (None, week): (5, 5, None, None, None),
    }
