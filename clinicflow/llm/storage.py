"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clinicflow.session import settings, shared_dir

#: Deletes a query's shuffle files as soon as it ends, not when the driver collects garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """An unused path below the shared folder."""
    return f"{shared_dir(spark)}/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    The copy cuts the lineage: steps that use it several times compute it once,
    and a lost executor costs only its running tasks. The files stay until the
    folder's own retention removes them, since returned tables read them lazily.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    with settings(spark, {DROP_SHUFFLES: "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
