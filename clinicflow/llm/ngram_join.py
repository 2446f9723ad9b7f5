"""Similarity join of documents on word n-grams: MinHash banding, then exact Jaccard."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.minhash import choose_bands, distinct_sets, link_sets, signatures
from clinicflow.llm.storage import stored
from clinicflow.llm.text_blocks import TextBlock


def _word_ngrams(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, bounds = block.ngrams(n)
    return hashes, bounds, np.arange(block.size)


def ngram_jaccard_join(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.999, max_hashes: int = 96
) -> DataFrame:
    """One row per document with its class of near duplicates and its number of links.

    Two documents are linked when the Jaccard similarity of their sets of
    ``n``-word runs is ``threshold`` or more. The bands are chosen so that a pair
    at the threshold becomes a candidate with probability ``recall``; every
    candidate is compared on its full sets.

    Returns ``doc_id``, ``class_id`` (smallest doc_id that is reached through
    links, the document's own without links), ``n_links`` (documents linked to
    this one, copies included), ``n_copies`` (documents with exactly the same
    runs, this one included) and ``row_key`` (``xxhash64`` of doc_id and text).

    A text of fewer than ``n`` words has one run, all its words. Null texts and
    texts without words have no runs and no links. Repeated rows count as
    documents of their own. A null doc_id takes part and sorts last. Other
    columns are ignored.
    """
    elements = partial(_word_ngrams, n=n)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    bands, rows = choose_bands(threshold, recall, max_hashes)
    signed = stored(signatures(texts, elements, bands, rows), "signatures")
    sets = stored(distinct_sets(signed), "sets")
    links = link_sets(sets, texts, F.col("text"), elements, threshold)
    classes = sets.join(links, "set_id", "left").select(
        "set_id", "copies", "first_doc", F.coalesce("class_set", "set_id").alias("class_set"), F.coalesce("n_linked", F.lit(0)).alias("n_linked")
    )
    first = classes.groupBy("class_set").agg(F.min("first_doc").alias("class_id"))
    return (
        signed.select("doc_id", "set_id", "row_key")
        .join(classes.join(first, "class_set"), "set_id", "left")
        .select(
            "doc_id",
            F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce(F.col("n_linked") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
            F.coalesce("copies", F.lit(1)).alias("n_copies"),
            "row_key",
        )
    )
