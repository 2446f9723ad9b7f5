"""Lab results for research, without identities."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.dates import age_band, age_years
from clinicflow.operators.joins import spread_heavy_keys
from clinicflow.plans.gold import DEFAULT_AS_OF

TRAITS = ("gender", "age_group", "state")


def keyed_code(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under ``secret``, as hex: the same text always gets the same code."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def research_extract(
    lab_results: DataFrame,
    patients: DataFrame,
    secret: str,
    as_of: dt.date | str | None = DEFAULT_AS_OF,
    k: int = 11,
    heavy: Sequence[str] = (),
) -> DataFrame:
    """Lab results of known patients with coded patients and days since the patient's first result.

    Each combination of gender, age band and state in the extract is shared by at least
    ``k`` of its patients. Rarer combinations lose their state; patients whose combination
    is still too rare are left out. NULL is a value like any other. ``heavy`` names patients
    with a large share of the results, whose rows are dealt to many tasks.

    Whoever holds ``secret`` can find a patient's code. Spark shows it, in another form, in
    query plans and event logs, so these need the same protection as the secret itself.
    """
    people = patients.select("patient_id", "gender", "state", age_years("date_of_birth", as_of).alias("age")).select(
        "patient_id", "gender", age_band("age").alias("age_group"), "state"
    )
    subjects = lab_results.groupBy("patient_id").agg(F.to_date(F.min("collected_at")).alias("first_day")).join(people, "patient_id")
    shown = Window.partitionBy("_gender", "_age_group", "shown_state")
    groups = (
        subjects.groupBy(*[F.col(name).alias(f"_{name}") for name in TRAITS])
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("shown_state", F.when(F.col("n") >= k, F.col("_state")))
        .withColumn("sharing", F.sum("n").over(shown))
        .filter(F.col("sharing") >= k)
    )
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in TRAITS]
    released = subjects.join(groups, same).select(
        "patient_id",
        keyed_code(F.col("patient_id"), secret).alias("patient_code"),
        "gender",
        "age_group",
        F.col("shown_state").alias("state"),
        "first_day",
    )
    results, released, keys = spread_heavy_keys(lab_results, released, "patient_id", heavy)
    return results.join(released, keys).select(
        "patient_code", *TRAITS, "test_name", "unit", "result_value", "result_flag",
        F.date_diff(F.to_date("collected_at"), "first_day").cast("long").alias("day"),
    )
