"""The declared data-quality checks of the silver and gold tables.

Twenty-one checks guard the models: uniqueness and presence of keys, accepted
category values, appointments pointing at known patients, non-negative
revenue and rates within 0-100. Each check yields a DataFrame of violations;
the report counts them, and a refresh stops when any count is not zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import AGE_GROUPS
from clinicflow.functions.numeric import count_where
from clinicflow.operators.quality import (
    check_accepted_values,
    check_between,
    check_non_negative,
    check_not_null,
    check_relationships,
    check_unique,
)
from clinicflow.plans.silver import GENDERS, RESULT_FLAGS, STATUSES


@dataclass(frozen=True)
class Check:
    """One declared check: which table and column, what kind, and its argument."""

    table: str | None
    kind: str
    column: str | None
    arg: object = None

    @property
    def depends_on(self) -> tuple[str, ...]:
        if self.kind == "relationships":
            return (self.table, self.arg[0])
        if self.kind == "rates_between_0_and_100":
            return tuple(self.arg)
        return (self.table,)

    @property
    def label(self) -> str:
        where = ".".join(p for p in (self.table, self.column) if p)
        return f"{self.kind}({where})" if where else self.kind


MONTHLY = "agg_monthly_appointments"
LAB_MONTHLY = "agg_lab_results_by_test"

DECLARED_CHECKS: tuple[Check, ...] = (
    Check("stg_patients", "unique", "patient_id"),
    Check("stg_patients", "not_null", "patient_id"),
    Check("stg_patients", "accepted_values", "gender", GENDERS),
    Check("stg_patients", "not_null", "date_of_birth"),
    Check("stg_appointments", "unique", "appointment_id"),
    Check("stg_appointments", "not_null", "appointment_id"),
    Check("stg_appointments", "not_null", "patient_id"),
    Check("stg_appointments", "relationships", "patient_id", ("stg_patients", "patient_id")),
    Check("stg_appointments", "not_null", "status"),
    Check("stg_appointments", "accepted_values", "status", STATUSES),
    Check("stg_lab_results", "unique", "result_id"),
    Check("stg_lab_results", "not_null", "result_id"),
    Check("stg_lab_results", "not_null", "result_value"),
    Check("stg_lab_results", "accepted_values", "result_flag", RESULT_FLAGS),
    Check("dim_patients", "unique", "patient_id"),
    Check("dim_patients", "not_null", "patient_id"),
    Check("dim_patients", "accepted_values", "age_group", AGE_GROUPS),
    Check(MONTHLY, "unique", "month"),
    Check(MONTHLY, "not_null", "month"),
    Check(MONTHLY, "no_negative_revenue", "revenue_usd"),
    Check(None, "rates_between_0_and_100", None, (MONTHLY, LAB_MONTHLY)),
)

RATE_COLUMNS = {MONTHLY: "no_show_rate_pct", LAB_MONTHLY: "abnormal_rate_pct"}


class QualityGateError(RuntimeError):
    """Raised when declared checks fail; carries the failed checks and their counts."""

    def __init__(self, failures: Sequence[tuple[Check, int]]) -> None:
        self.failures = list(failures)
        names = ", ".join(f"{c.label}: {n}" for c, n in self.failures)
        super().__init__(f"data-quality checks failed: {names}")


def rate_bound_violations(tables: Mapping[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """(month, rate) rows of the aggregates whose rate lies outside 0-100; NULL passes."""
    parts = [
        check_between(tables[name], RATE_COLUMNS[name], 0, 100, keep=["month"]).select(
            "month", F.col(RATE_COLUMNS[name]).alias("rate")
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violations(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The violating rows of ``check`` over ``tables`` (empty when it passes)."""
    if check.kind == "unique":
        return check_unique(tables[check.table], check.table, check.column)
    if check.kind == "not_null":
        return check_not_null(tables[check.table], check.table, check.column)
    if check.kind == "accepted_values":
        return check_accepted_values(tables[check.table], check.table, check.column, check.arg)
    if check.kind == "relationships":
        parent, parent_col = check.arg
        return check_relationships(tables[check.table], check.column, tables[parent], parent_col)
    if check.kind == "no_negative_revenue":
        return check_non_negative(tables[check.table], check.column)
    if check.kind == "rates_between_0_and_100":
        return rate_bound_violations(tables, check.arg)
    raise ValueError(f"unknown check kind {check.kind}")


def row_wise_failures(check: Check) -> Column | None:
    """The failures of ``check`` as an aggregate over its table; None for checks that need a join or groups."""
    if check.kind == "not_null":
        return count_where(F.col(check.column).isNull())
    if check.kind == "no_negative_revenue":
        return count_where(F.col(check.column) < 0)
    if check.kind == "accepted_values":
        value = F.col(check.column)
        return F.count_distinct(F.when(~value.isin(list(check.arg)), value))
    return None


def failure_counts(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, check_name, column_name, failures, passed), one row per check, in order.

    All row-wise checks of a table share one scan. The counts are one union, so
    a single job evaluates every check.
    """
    row_wise: dict[str, dict[int, Column]] = {}
    parts = []
    for i, check in enumerate(checks):
        failures = row_wise_failures(check)
        if failures is None:
            counted = violations(check, tables).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(counted.select(F.lit(i).alias("_order"), "failures"))
        else:
            row_wise.setdefault(check.table, {})[i] = failures
    for table, counts in row_wise.items():
        totals = tables[table].agg(*[failures.alias(f"_{i}") for i, failures in counts.items()])
        rows = [F.struct(F.lit(i).alias("_order"), F.col(f"_{i}").alias("failures")) for i in counts]
        parts.append(totals.select(F.inline(F.array(*rows))))
    named = F.array(
        *[
            F.struct(
                F.lit(c.table).cast("string").alias("table_name"),
                F.lit(c.kind).alias("check_name"),
                F.lit(c.column).cast("string").alias("column_name"),
            )
            for c in checks
        ]
    )
    return (
        _union(parts)
        .orderBy("_order")
        .withColumn("_check", F.get(named, F.col("_order")))
        .select("_check.*", "failures", (F.col("failures") == 0).alias("passed"))
    )


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All declared checks over ``tables`` with their failure counts."""
    return failure_counts(DECLARED_CHECKS, tables)


def enforce(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> list[tuple[Check, int]]:
    """Run ``checks`` and return the failing ones with their counts (small collect)."""
    if not checks:
        return []
    rows = failure_counts(checks, tables).collect()
    return [(c, r.failures) for c, r in zip(checks, rows) if r.failures]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([violations(c, tables) for c in DECLARED_CHECKS if c.kind == "unique"])


def not_null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([violations(c, tables) for c in DECLARED_CHECKS if c.kind == "not_null"])


def accepted_values_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union(
        [violations(c, tables) for c in DECLARED_CHECKS if c.kind == "accepted_values"]
    )


def relationship_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    check = next(c for c in DECLARED_CHECKS if c.kind == "relationships")
    return violations(check, tables).select("appointment_id", "patient_id")


def negative_revenue_months(tables: Mapping[str, DataFrame]) -> DataFrame:
    check = next(c for c in DECLARED_CHECKS if c.kind == "no_negative_revenue")
    return violations(check, tables)


def rate_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    check = next(c for c in DECLARED_CHECKS if c.kind == "rates_between_0_and_100")
    return violations(check, tables)
