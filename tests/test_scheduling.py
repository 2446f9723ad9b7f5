"""Double bookings against all pairs of visits, and the risk that a booking is missed."""

from __future__ import annotations

import datetime as dt
import random

from clinicflow.plans.scheduling import DEFAULT_SPLIT, double_bookings, no_show_risk

VISIT = "appointment_id string, provider_name string, scheduled_at timestamp_ntz, duration_minutes int, status string"
BOOKING = "appointment_id string, patient_id string, provider_name string, appointment_type string, scheduled_at timestamp_ntz, status string"


def test_overlaps_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(5)
    midnight = dt.datetime(2024, 3, 1)
    visits = [
        (
            f"A{i}",
            pick.choice(["Dr. A", "Dr. A", "dr. a", "Dr. B", None]),
            pick.choice([midnight + dt.timedelta(minutes=15 * pick.randrange(-40, 40)), None] + [midnight] * 2),
            pick.choice([15, 30, 45, 1500, None]),
            pick.choice(["completed", "cancelled", "no_show", None]),
        )
        for i in range(150)
    ]
    booked = [v for v in visits if None not in v[:4] and v[4] != "cancelled"]
    expected = {}
    for a in booked:
        ends = a[2] + dt.timedelta(minutes=a[3])
        n = sum(b[1] == a[1] and b[2] < ends and a[2] < b[2] + dt.timedelta(minutes=b[3]) for b in booked) - 1
        if n:
            expected[a[0]] = (*a[1:4], n)
    found = double_bookings(spark.createDataFrame(visits, VISIT)).collect()
    assert len(found) == len(expected) > 20
    assert {r[0]: tuple(r)[1:] for r in found} == expected


def test_visits_back_to_back_do_not_overlap(spark):
    nine = dt.datetime(2024, 3, 1, 9)
    visits = [("A1", "Dr. A", nine, 60, None), ("A2", "Dr. A", nine + dt.timedelta(hours=1), 30, None)]
    assert double_bookings(spark.createDataFrame(visits, VISIT)).count() == 0


def test_risk_follows_a_provider_whose_bookings_are_all_missed(spark):
    day = dt.timedelta(days=1)
    past = [
        (f"A{i}", "P1", "Dr. Late" if i % 5 == 0 else f"Dr. {i % 5}", "Review", DEFAULT_SPLIT - day * (1 + i % 50), "no_show" if i % 5 == 0 else "completed")
        for i in range(500)
    ]
    coming = [
        ("B1", "P1", "Dr. Late", "Review", DEFAULT_SPLIT, "completed"),
        ("B2", "P2", "Dr. 1", "Review", DEFAULT_SPLIT + day, "no_show"),
        ("B3", None, None, None, DEFAULT_SPLIT + day, None),
        ("B4", "P3", "Dr. New", "New", DEFAULT_SPLIT + day, "cancelled"),
        ("B5", "P3", "Dr. New", "New", None, "no_show"),
    ]
    found = {r.appointment_id: r.no_show_risk for r in no_show_risk(spark.createDataFrame(past + coming, BOOKING)).collect()}
    assert found.keys() == {"B1", "B2", "B3", "B4"}
    assert found["B1"] > 0.5 > found["B2"]
    assert all(0 <= risk <= 1 for risk in found.values())
    # Nothing to learn from, and only one outcome to learn from.
    assert {r.no_show_risk for r in no_show_risk(spark.createDataFrame(coming, BOOKING)).collect()} == {0.5}
    kept = [row for row in past if row[5] == "completed"]
    assert all(r.no_show_risk < 0.5 for r in no_show_risk(spark.createDataFrame(kept + coming, BOOKING)).collect())
