"""Each kind of data-quality check fails on a bad table and passes on a good one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clinicflow.jobs import SMALL_TASKS, ClinicExports
from clinicflow.operators import quality
from clinicflow.plans import checks
from tests.helpers import single_column


def test_unique_and_not_null(spark):
    df = single_column(spark, ["a", "a", None, None, "b"])
    dupes = quality.check_unique(df, "t", "v").collect()
    assert [(r.value, r.n_records) for r in dupes] == [("a", 2)]
    assert quality.check_not_null(df, "t", "v").count() == 2


def test_accepted_values_and_relationships(spark):
    df = single_column(spark, ["male", "other", "other", None, "Male"])
    bad = {(r.value, r.n_records) for r in quality.check_accepted_values(df, "t", "v", ["male"]).collect()}
    assert bad == {("other", 2), ("Male", 1)}
    child = spark.createDataFrame([("A1", "P1"), ("A2", "P9"), ("A3", None)], "a string, p string")
    parent = spark.createDataFrame([("P1",)], "p string")
    orphans = quality.check_relationships(child, "p", parent, "p").collect()
    assert [r.a for r in orphans] == ["A2"]


def test_relationships_keep_every_row_of_a_missing_parent(spark):
    child = spark.range(1000).selectExpr("id", "if(id % 10 = 0, null, concat('P', id % 7)) as p")
    parent = spark.createDataFrame([("P1",), ("P1",), ("P2",), (None,), ("P5",), ("P6",)], "q string")
    found = sorted(r.id for r in quality.check_relationships(child, "p", parent, "q").collect())
    assert found == [i for i in range(1000) if i % 10 and i % 7 in (0, 3, 4)]


def test_revenue_and_rate_bounds(spark):
    monthly = spark.createDataFrame(
        [
            (dt.date(2024, 1, 1), Decimal("-0.01"), 0.0),
            (dt.date(2024, 2, 1), Decimal("0.00"), 100.0),
            (dt.date(2024, 3, 1), Decimal("5.00"), 100.1),
            (dt.date(2024, 4, 1), Decimal("5.00"), None),
        ],
        "month date, revenue_usd decimal(38,2), no_show_rate_pct double",
    )
    labs = spark.createDataFrame([(dt.date(2024, 1, 1), -1.0)], "month date, abnormal_rate_pct double")
    assert quality.check_non_negative(monthly, "revenue_usd").count() == 1
    tables = {checks.MONTHLY: monthly, checks.LAB_MONTHLY: labs}
    rates = sorted(r.rate for r in checks.rate_bound_violations(tables, [checks.MONTHLY, checks.LAB_MONTHLY]).collect())
    assert rates == [-1.0, 100.1]


def test_declared_checks_count_and_gate(spark):
    assert len(checks.DECLARED_CHECKS) == 21
    good = single_column(spark, ["x"], "patient_id")
    bad = single_column(spark, ["x", "x", None], "patient_id")
    check = checks.Check("t", "unique", "patient_id")
    assert checks.enforce([check], {"t": good}) == []
    failed = checks.enforce([check, checks.Check("t", "not_null", "patient_id")], {"t": bad})
    assert [n for _, n in failed] == [1, 1]
    with pytest.raises(checks.QualityGateError, match="unique"):
        raise checks.QualityGateError(failed)


def test_checks_of_built_tables_run_in_small_tasks(spark, small_dir):
    before = {name: spark.conf.get(name) for name in SMALL_TASKS}
    seen = []

    def check(tables):
        seen.append({name: spark.conf.get(name) for name in SMALL_TASKS})
        return checks.unique_violations(tables)

    assert ClinicExports(spark, small_dir).checked(check).count() == 0
    assert seen == [SMALL_TASKS] and before != SMALL_TASKS
    assert {name: spark.conf.get(name) for name in SMALL_TASKS} == before
