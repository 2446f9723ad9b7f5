"""Held-out accuracy of the approximate monthly patient counts."""

from __future__ import annotations

import os

from clinicflow import jobs


def test_estimates_within_five_percent(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    exact = {r.month: r.active_patients for r in jobs.agg_monthly_appointments(spark, sf).collect()}
    approx = {r.month: r.active_patients_approx for r in jobs.approx_active_patients(spark, sf).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, (month, approx[month], n)
