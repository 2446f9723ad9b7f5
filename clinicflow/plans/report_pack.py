"""All business reports at once, from the tables that one refresh has stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from clinicflow.plans import reports
from clinicflow.sources.layers import Warehouse


def stored_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The business reports by name, read from the stored layers and never from raw exports."""
    patients, appointments, labs = (
        warehouse.table("silver", f"stg_{name}") for name in ("patients", "appointments", "lab_results")
    )
    dim = warehouse.table("gold", "dim_patients")
    monthly = warehouse.table("gold", "agg_monthly_appointments")
    cleaned = {"patients": patients, "appointments": appointments, "lab_results": labs}
    return {
        "provider_no_show_rate": reports.provider_no_show_rate(appointments),
        "revenue_growth": reports.revenue_growth(monthly),
        "top_patients_by_state": reports.top_patients_by_state(dim),
        "abnormal_by_test_and_age": reports.abnormal_by_test_and_age(labs, dim),
        "cleaning_audit": reports.cleaning_audit(
            [(name, warehouse.table("bronze", name), silver) for name, silver in cleaned.items()]
        ),
        "monthly_trend": reports.monthly_trend(monthly),
        "total_revenue": reports.total_revenue(monthly),
        "overall_no_show_rate": reports.overall_no_show_rate(monthly),
        "age_group_profile": reports.age_group_profile(dim),
        "abnormal_by_test": reports.abnormal_by_test(labs),
    }


def as_figures(name: str, report: DataFrame) -> DataFrame:
    """One row per row and numeric column of ``report``; its text and date columns are the labels.

    A report has at most two such columns; missing ones give NULL labels.
    """
    fields = report.schema.fields
    labels = [f.name for f in fields if isinstance(f.dataType, (StringType, DateType))]
    texts = [F.col(c).cast("string") for c in labels] + [F.lit(None).cast("string")] * (2 - len(labels))
    measures = F.array(
        *[
            F.struct(F.lit(f.name).alias("measure"), F.col(f.name).cast("double").alias("value"))
            for f in fields
            if f.name not in labels
        ]
    )
    return report.select(
        F.lit(name).alias("report"),
        texts[0].alias("label_1"),
        texts[1].alias("label_2"),
        F.inline(measures),
    )


def report_pack(warehouse: Warehouse) -> DataFrame:
    """Every figure of the business reports: ``report``, ``label_1``, ``label_2``, ``measure``, ``value``."""
    figures = [as_figures(name, report) for name, report in stored_reports(warehouse).items()]
    return reduce(DataFrame.unionByName, figures)
