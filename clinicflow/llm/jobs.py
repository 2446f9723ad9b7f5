"""One function per corpus job: each reads its table from a folder and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.llm.bpe import tokenized_documents
from clinicflow.llm.collocations import mine_collocations
from clinicflow.llm.disclosure import find_disclosures
from clinicflow.llm.exact_dedup import exact_duplicates
from clinicflow.llm.fuzzy_lines import repeated_fuzzy_lines
from clinicflow.llm.mixing import mix_sources
from clinicflow.llm.ngram_join import ngram_jaccard_join
from clinicflow.llm.packing import packed_documents
from clinicflow.llm.quality import quality_verdicts
from clinicflow.llm.sharding import shard_documents
from clinicflow.llm.warc import archived_pages


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return ngram_jaccard_join(_table(spark, source_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the document that stands for its text, and whether it stays."""
    return exact_duplicates(_table(spark, source_dir, "documents"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its place in one of 40 shards of near-equal size."""
    return shard_documents(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its text statistics and whether it is good enough to keep."""
    return quality_verdicts(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the words that a mixture of weighted sources takes from it."""
    return mix_sources(_table(spark, source_dir, "documents"))


def tokenized_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of tokens and digests of its token ids and of the text that they decode to."""
    return tokenized_documents(_table(spark, source_dir, "documents"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page as its record in freshly written web archives says."""
    return archived_pages(_table(spark, source_dir, "pages"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its lines that stand, equal or similar, elsewhere in the corpus."""
    return repeated_fuzzy_lines(_table(spark, source_dir, "documents"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal data and the terms that give it away."""
    return find_disclosures(_table(spark, source_dir, "documents"))


def packed_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of at most 2048 tokens."""
    return packed_documents(_table(spark, source_dir, "documents"))


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return mine_collocations(_table(spark, source_dir, "documents"))
