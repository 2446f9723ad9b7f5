"""Prepare a text corpus for training: filter, deduplicate, mix and tokenize all documents.

Each stage takes the documents that the one before it kept, as (spark, docs,
source_dir), and returns a DataFrame. All but the last return the columns of
``documents``. Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.llm import stages
from clinicflow.llm.storage import stored

STAGES = [
    ("quality rules", stages.keep_good_documents),
    ("exact duplicates", stages.drop_exact_duplicates),
    ("near duplicates", stages.drop_near_duplicates),
    ("source mix", stages.take_source_mix),
    ("tokens", stages.tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
