"""CSV round trips, bronze ingestion and layered tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clinicflow.sources.csv import read_csv_text, write_csv
from clinicflow.sources.layers import Warehouse, layer_row_counts

# Made-up rows for the test: padding, quotes, commas, Unicode, long and NULL values.
ODD_ROWS = [
    ("P1", "  padded  ", 'say "hi"', "a,b", "　ideographic "),
    ("P2", "Zoë", "ß", None, "x" * 600),
    ("P2", "Zoë", "ß", None, "x" * 600),
    ("P3", "", "O'Connell", "  ", "tab\there"),
]
COLUMNS = "id string, a string, b string, c string, d string"


def blank_as_null(rows) -> Counter:
    """Rows as a multiset, an empty string counting as NULL (either may read back)."""
    return Counter(tuple(None if v == "" else v for v in r) for r in rows)


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, COLUMNS)
    path = os.path.join(scratch, "odd.csv")
    write_csv(df, path)
    back = read_csv_text(spark, path, multi_line=True)
    assert back.columns == df.columns
    assert blank_as_null(back.collect()) == blank_as_null(df.collect())


def test_csv_delimiter_and_quoted_line_breaks(spark, scratch):
    # Made-up remarks for the test: a quoted line break and a semicolon inside a value.
    rows = [("L1", "line one\nline two"), ("L2", "a;b"), ("L3", None)]
    df = spark.createDataFrame(rows, "id string, remark string")
    path = os.path.join(scratch, "remarks.csv")
    write_csv(df, path, delimiter=";")
    back = read_csv_text(spark, path, delimiter=";", multi_line=True)
    assert blank_as_null(back.collect()) == blank_as_null(df.collect())


def test_managed_table_of_the_same_name_is_not_replaced(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.ensure_layer("gold")
    spark.sql("DROP TABLE IF EXISTS gold.kept_managed")
    spark.range(3).write.saveAsTable("gold.kept_managed")
    with pytest.raises(RuntimeError, match="managed"):
        wh.save(spark.range(1), "gold", "kept_managed")
    assert spark.table("gold.kept_managed").count() == 3
    spark.sql("DROP TABLE gold.kept_managed")


def test_failed_write_leaves_the_old_table(spark, scratch):
    warehouse = Warehouse(spark, scratch, catalog=False)
    warehouse.save(spark.range(5), "silver", "numbers")
    with pytest.raises(Exception, match="no more"):
        warehouse.save(spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("no more")))), "silver", "numbers")
    assert warehouse.table("silver", "numbers").count() == 5
    doubled = warehouse.save(warehouse.table("silver", "numbers").union(spark.range(5)), "silver", "numbers")
    assert doubled.count() == 10 and warehouse.stored_tables("silver") == ["numbers"]


def test_tables_store_ids_as_differences(spark, scratch):
    ids = spark.range(0, 50_000, 1, 1).select(F.format_string("A%010d", "id").alias("appointment_id"))
    warehouse = Warehouse(spark, scratch, catalog=False)
    stored = warehouse.save(ids, "silver", "ids")
    assert stored.exceptAll(ids).isEmpty() and stored.count() == 50_000
    size = sum(entry.stat().st_size for entry in os.scandir(warehouse.path("silver", "ids")) if entry.name.endswith(".parquet"))
    assert size < 10_000
