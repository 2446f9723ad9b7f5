"""Data-quality checks as DataFrames of violations.

A check passes when its DataFrame is empty. Each one is a filter, a grouped
count or an anti join, so it runs distributed on tables of any size; only
the final failure counts are small enough to collect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.joins import missing_parent
from clinicflow.operators.key_filter import key_codes, split_rows


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row.

    Columns: table_name, column_name, value (as text; dates as yyyy-MM-dd),
    n_records.
    """
    return (
        df.select(F.col(column).alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy("_v")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("_v").cast("string").alias("value"),
            "n_records",
        )
    )


def check_not_null(df: DataFrame, table: str, column: str, row_id: str | None = None) -> DataFrame:
    """One row per row of ``df`` whose ``column`` is NULL.

    ``row_id`` names the column identifying the row (its first column by
    default); it is NULL when that column is the checked one.
    """
    row_id = row_id or df.columns[0]
    ident = F.lit(None).cast("string") if row_id == column else F.col(row_id).cast("string")
    return df.filter(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        ident.alias("row_id"),
    )


def check_accepted_values(
    df: DataFrame, table: str, column: str, values: Sequence[str]
) -> DataFrame:
    """Distinct non-NULL values of ``column`` outside ``values`` (exact match), with row counts."""
    return (
        df.select(F.col(column).alias("_v"))
        .filter(F.col("_v").isNotNull() & ~F.col("_v").isin(list(values)))
        .groupBy("_v")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("_v").cast("string").alias("value"),
            "n_records",
        )
    )


def check_relationships(
    child: DataFrame, child_col: str, parent: DataFrame, parent_col: str
) -> DataFrame:
    """Child rows whose non-NULL ``child_col`` equals no ``parent_col`` value.

    The distinct keys are compared first. Then only the child rows that may have one of
    the missing keys are shuffled.
    """
    keys = child.select(F.col(child_col).alias("_missing")).distinct()
    missing = missing_parent(keys, "_missing", parent, parent_col, include_null=False)
    possible, _ = split_rows(child, (F.col(child_col), key_codes(missing, F.col("_missing"))))
    return possible.join(missing, F.col(child_col) == F.col("_missing"), "left_semi")


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is below 0 (zero and NULL pass)."""
    return df.filter(F.col(column) < 0)


def check_between(
    df: DataFrame, column: str, low: float, high: float, keep: Sequence[str] = ()
) -> DataFrame:
    """Rows whose ``column`` lies outside ``[low, high]``; NULL passes."""
    return df.filter(~F.col(column).between(low, high)).select(*keep, column)
