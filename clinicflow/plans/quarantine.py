"""The raw rows that cleaning drops, as exported and with the reason, for staff to correct."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.parse import parse_double
from clinicflow.functions.text import clean_trim
from clinicflow.operators.dedup import latest_first, mark_latest
from clinicflow.operators.joins import spread_heavy_keys
from clinicflow.operators.key_filter import missing_keys, repeated_keys, split_rows
from clinicflow.plans import silver
from clinicflow.sources.layers import Warehouse

LAYER = "quarantine"
DUPLICATE, ORPHAN, NOT_NUMERIC = "duplicate", "orphan", "not_numeric"


def _packed(raw: DataFrame) -> DataFrame:
    """The raw row as one column beside its columns."""
    return raw.withColumn("_raw", F.struct(*[c for c in raw.columns if c != "_ingested_at"]))


def _dropped(rows: DataFrame, row_id: Column, reason: Column, offending: Column) -> DataFrame:
    """Rows with a reason, in raw columns, with what staff need to find the fault."""
    named = rows.select("_raw", row_id.alias("_row_id"), reason.alias("_reason"), offending.alias("_offending_value"))
    return named.filter("_reason is not null").select("_raw.*", "_row_id", "_reason", "_offending_value")


def dropped_patients(raw: DataFrame) -> DataFrame:
    """Every copy of a patient ID but the one that ``stg_patients`` keeps."""
    key = clean_trim("patient_id")
    copies, _ = split_rows(raw, (key, repeated_keys(raw, key)))
    cleaned = silver.clean_patients(_packed(copies), keep=["_raw"])
    order = latest_first([c for c in cleaned.columns if c != "_raw"], ["patient_id"], [F.col("_ingested_at").desc()])
    marked = mark_latest(cleaned, ["patient_id"], order)
    return _dropped(marked, F.col("patient_id"), F.when(~F.col("_latest"), DUPLICATE), F.lit(None).cast("string"))


def dropped_appointments(raw: DataFrame, patients: DataFrame) -> DataFrame:
    """Every copy of an appointment ID but the latest, and the latest if its patient is unknown."""
    key, patient = clean_trim("appointment_id"), clean_trim("patient_id")
    unclear, _ = split_rows(
        raw, (key, repeated_keys(raw, key)), (patient, missing_keys(raw, patient, patients, "patient_id"))
    )
    cleaned = silver.clean_appointments(_packed(unclear), keep=["_raw"])
    order = latest_first([c for c in cleaned.columns if c != "_raw"], ["appointment_id"], [F.col("_ingested_at").desc()])
    marked = mark_latest(cleaned, ["appointment_id"], order).select("_raw", "appointment_id", "patient_id", "_latest")
    known = patients.select("patient_id").distinct()
    marked, known, keys = spread_heavy_keys(marked, known, "patient_id", silver.heavy_patients(raw))
    routed = marked.join(known.withColumn("_known", F.lit(True)), keys, "left")
    reason = F.when(~F.col("_latest"), DUPLICATE).when(F.col("_known").isNull(), ORPHAN)
    return _dropped(routed, F.col("appointment_id"), reason, F.when(reason == ORPHAN, F.col("patient_id")))


def dropped_lab_results(raw: DataFrame) -> DataFrame:
    """Every lab result whose value is not a number."""
    reason = F.when(parse_double("result_value").isNull(), NOT_NUMERIC)
    return _dropped(_packed(raw), clean_trim("result_id"), reason, F.col("result_value"))


def quarantine(warehouse: Warehouse, patients: DataFrame, appointments: DataFrame, lab_results: DataFrame) -> DataFrame:
    """Store the dropped rows of the three raw tables as ``quarantine.<table>`` and list them.

    A stored row has all columns as exported, then ``_row_id`` (the cleaned ID),
    ``_reason`` and ``_offending_value``. The list has ``table_name``, ``row_id``,
    ``reason`` and ``offending_value``: NULL for a duplicate, the unknown patient ID for
    an orphan, the value as exported for a lab result that is not numeric. Every raw row
    is either in its silver table or here, repeated rows included.
    """
    dropped = {
        "patients": dropped_patients(patients),
        "appointments": dropped_appointments(appointments, silver.patient_keys(patients)),
        "lab_results": dropped_lab_results(lab_results),
    }
    listed = [
        warehouse.save(rows, LAYER, name).select(
            F.lit(name).alias("table_name"), F.col("_row_id").alias("row_id"), F.col("_reason").alias("reason"), F.col("_offending_value").alias("offending_value")
        )
        for name, rows in dropped.items()
    ]
    return reduce(DataFrame.unionByName, listed)
