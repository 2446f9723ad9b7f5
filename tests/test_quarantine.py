"""Every raw row ends in its silver table or in quarantine."""

from __future__ import annotations

from collections import Counter

from clinicflow import jobs
from clinicflow.plans.quarantine import quarantine
from clinicflow.sources.layers import Warehouse
from clinicflow.sources.raw import read_export
from tests.helpers import appointments, patients, raw_table


def test_reasons_and_original_columns(spark, scratch):
    people = patients(spark, ["P1", " P1 ", "P2", "P2", "P2"], state=" ny")
    bookings = appointments(
        spark,
        [("A1", "P1", "t", "Canceled", "$5"), ("A1 ", "P1", "t", "Canceled", "$5"), ("A2", " P9 ", None, None, None), ("A2", " P9 ", None, None, None), ("A3", None, None, None, None)],
    )
    labs = raw_table(spark, "lab_results", [{"result_id": f" L{i}", "result_value": v} for i, v in enumerate(["1.5", " N/A", None, "NaN"])])
    warehouse = Warehouse(spark, scratch, catalog=False)
    got = Counter(tuple(r) for r in quarantine(warehouse, people, bookings, labs).collect())
    assert got == Counter(
        {
            ("patients", "P1", "duplicate", None): 1,
            ("patients", "P2", "duplicate", None): 2,
            ("appointments", "A1", "duplicate", None): 1,
            ("appointments", "A2", "duplicate", None): 1,
            ("appointments", "A2", "orphan", "P9"): 1,
            ("appointments", "A3", "orphan", None): 1,
            ("lab_results", "L1", "not_numeric", " N/A"): 1,
            ("lab_results", "L2", "not_numeric", None): 1,
        }
    )
    kept = warehouse.table("quarantine", "patients")
    assert kept.columns[: len(people.columns)] == people.columns and kept.filter("state = ' ny'").count() == 3


def test_counts_equal_the_cleaning_audit(spark, small_dir, scratch):
    raw = [read_export(spark, small_dir, n) for n in ("patients", "appointments", "lab_results")]
    counts = {r.table_name: r["count"] for r in quarantine(Warehouse(spark, scratch, catalog=False), *raw).groupBy("table_name").count().collect()}
    assert counts == {r.table_name: r.removed for r in jobs.cleaning_audit(spark, small_dir).collect()}


def test_heavy_id_leaves_one_copy(spark, scratch):
    people = spark.range(3000).selectExpr("'P1' as patient_id", "cast(id % 7 as string) as first_name").unionByName(patients(spark, ["P2"]), allowMissingColumns=True)
    labs = raw_table(spark, "lab_results", [])
    got = quarantine(Warehouse(spark, scratch, catalog=False), people, appointments(spark, []), labs)
    assert got.count() == 2999
