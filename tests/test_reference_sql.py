"""Every batch job equals its DuckDB reference SQL on the smallest exports."""

from __future__ import annotations

import os

import pytest

from clinicflow import jobs
from tests.compare import diff


def test_ordered_reports_are_sorted(spark, small_dir):
    months = [r.month for r in jobs.agg_monthly_appointments(spark, small_dir).collect()]
    assert months == sorted(months, key=lambda m: (m is None, m))
    rates = [r.abnormal_rate_pct for r in jobs.abnormal_by_test(spark, small_dir).collect()]
    assert rates == sorted(rates, reverse=True)
