"""One identity for each person who is registered under several patient IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.components import connected_components
from clinicflow.session import ensure_checkpoint_dir


def shared_traits(patients: DataFrame) -> DataFrame:
    """(``patient_id``, ``trait``): birth date with email, and birth date with full name, where known."""
    traits = [
        F.when(F.col("date_of_birth").isNotNull() & known, F.to_json(F.struct("date_of_birth", *columns)))
        for columns, known in (
            (["email"], F.col("email").isNotNull()),
            (["first_name", "last_name"], F.col("first_name").isNotNull() & F.col("last_name").isNotNull()),
        )
    ]
    return patients.select("patient_id", F.explode(F.array(*traits)).alias("trait")).filter("trait is not null")


def patient_master_index(patients: DataFrame) -> DataFrame:
    """Every silver patient with the person behind it: ``patient_id``, ``person_id``, ``records``.

    Records belong to one person when they share the birth date and either the email or
    both names, directly or through any chain of other records. ``person_id`` is the
    smallest patient ID of the person and ``records`` the number of their IDs. Of a trait
    that many records share, each is linked to the smallest one only, not to all others.
    """
    ensure_checkpoint_dir(patients.sparkSession)
    traits = shared_traits(patients).checkpoint()
    groups = traits.groupBy("trait").agg(F.min("patient_id").alias("b"), F.count("*").alias("n"))
    groups = groups.filter("n > 1").drop("n").checkpoint()
    persons = connected_components(traits.join(groups, "trait").select(F.col("patient_id").alias("a"), "b")).checkpoint()
    sizes = persons.groupBy("component").agg(F.count("*").alias("records")).checkpoint()
    merged = persons.join(sizes, "component").select(F.col("id").alias("patient_id"), F.col("component").alias("person_id"), "records")
    return patients.select("patient_id").join(merged, "patient_id", "left").select(
        "patient_id", F.coalesce("person_id", "patient_id").alias("person_id"), F.coalesce("records", F.lit(1).cast("long")).alias("records")
    )
