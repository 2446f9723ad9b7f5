"""The corpus pipeline's stages: each applies one operator's decisions to whole documents.

A stage takes (spark, docs, source_dir). ``docs`` has at least ``doc_id``,
``text`` and ``source``; all columns pass through unchanged, whatever the other
names are. Decisions return to the documents by a hash that includes the text, so
rows that share a doc_id but not their text are decided on their own. Empty
tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.bpe import tokenized_documents
from clinicflow.llm.exact_dedup import exact_duplicates, text_digest
from clinicflow.llm.mixing import mix_sources
from clinicflow.llm.ngram_join import ngram_jaccard_join
from clinicflow.llm.quality import quality_verdicts


def _packed(docs: DataFrame, key: Column) -> DataFrame:
    """Each document as one column beside its key, safe from clashing names."""
    return docs.select(key.alias("key"), F.struct("*").alias("doc"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rejected = quality_verdicts(docs).filter("not kept").select(F.col("text_key").alias("key"))
    return _packed(docs, F.xxhash64("source", "text")).join(rejected, "key", "left_anti").select("doc.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep, of equal texts, the document with the smallest doc_id; repeated rows become one."""
    digest = text_digest(F.col("text"))
    dropped = exact_duplicates(docs).filter("not kept").select(F.xxhash64("doc_id", "text_sha256").alias("key"))
    kept = _packed(docs, F.xxhash64("doc_id", digest)).join(dropped, "key", "left_anti")
    return kept.dropDuplicates(["key"]).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep, of each class of near duplicates, the document with the smallest doc_id."""
    dropped = ngram_jaccard_join(docs).filter("not doc_id <=> class_id").select(F.col("row_key").alias("key"))
    return _packed(docs, F.xxhash64("doc_id", "text")).join(dropped, "key", "left_anti").select("doc.*")


def take_source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each document as often as the mixture of sources does: never, once or twice."""
    taken = mix_sources(docs).filter("taken > 0").groupBy(F.col("row_key").alias("key")).agg(F.max(F.expr("taken div size")).alias("times"))
    repeated = _packed(docs, F.xxhash64("doc_id", "text")).join(taken, "key")
    return repeated.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode and decode every document that is left."""
    return tokenized_documents(docs)
