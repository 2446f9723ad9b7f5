"""Episodes of care against a plain walk through each patient's events."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from clinicflow.plans.episodes import care_episodes

VISITS = "patient_id string, scheduled_at timestamp_ntz, status string, price_usd decimal(38,2)"
DRAWS = "patient_id string, collected_at timestamp_ntz, result_flag string"


def walk(visits, draws, known, gap):
    events = [(p, at, "visit", price) for p, at, status, price in visits if status == "completed"]
    events += [(p, at, flag, None) for p, at, flag in draws]
    found, last = {}, {}
    for patient, at, kind, price in sorted((e for e in events if e[0] in known and e[1]), key=lambda e: (e[0], e[1])):
        number, before = last.get(patient, (0, dt.datetime.min))
        number += at - before > gap
        last[patient] = number, at
        row = found.setdefault((patient, number), [at, at, 0, 0, 0, Decimal(0)])
        row[1] = at
        row[2] += kind == "visit"
        row[3] += kind != "visit"
        row[4] += kind in ("low", "high")
        row[5] += price or 0
    return found


@pytest.mark.parametrize("gap_days", [0, 1, 30])
def test_episodes_equal_a_walk_through_the_events(spark, gap_days):
    pick = random.Random(3)

    def moment():
        return pick.choice([None, *[dt.datetime(2024, 1, 1) + dt.timedelta(hours=12 * pick.randrange(900)) for _ in range(9)]])

    people = ["P1", "P2", "P3", "P9", None]
    visits = [(pick.choice(people), moment(), pick.choice(["completed", "completed", "no_show", None]), pick.choice([None, Decimal("10.50")])) for _ in range(120)]
    draws = [(pick.choice(people), moment(), pick.choice(["low", "normal", "high"])) for _ in range(60)]
    # Exactly the allowed gap, and a second more.
    start = dt.datetime(2024, 1, 1, 9)
    edge = start + dt.timedelta(days=gap_days)
    visits += [("P4", start, "completed", None), ("P4", edge, "completed", None)]
    visits += [("P5", start, "completed", None), ("P5", edge + dt.timedelta(seconds=1), "completed", None)]
    known = ["P1", "P2", "P3", "P4", "P5", "P6"]
    rows = care_episodes(
        spark.createDataFrame(visits, VISITS),
        spark.createDataFrame(draws, DRAWS),
        spark.createDataFrame([(p,) for p in known], "patient_id string"),
        gap_days,
    ).collect()
    expected = walk(visits, draws, known, dt.timedelta(days=gap_days))
    assert {tuple(r)[:2]: list(r)[2:] for r in rows} == expected
    assert len(rows) == len(expected)
    assert ("P4", 2) not in expected and ("P5", 2) in expected
