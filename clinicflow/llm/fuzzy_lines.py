"""Lines that repeat across the corpus with small changes: one line of each group stays."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.minhash import choose_bands, distinct_sets, link_sets, signatures
from clinicflow.llm.storage import stored
from clinicflow.llm.text_blocks import TextBlock, spans


def _line_shingles(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``size`` characters of each line, without the white space around the line.

    A shorter line that isn't blank has one element: the whole line.
    """
    line_starts, line_ends = block.lines
    words = block.words
    first, last = np.searchsorted(words[0], line_starts), np.searchsorted(words[0], line_ends)
    characters = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
    solid = last > first
    begin = np.zeros(len(line_starts), np.int64)
    length = begin.copy()
    begin[solid] = np.searchsorted(characters, words[0][first[solid]])
    length[solid] = np.searchsorted(characters, words[1][last[solid] - 1]) - begin[solid]
    counts = np.where(length >= size, length - size + 1, np.minimum(length, 1))
    at = spans(begin, counts)
    return (
        block.span_hashes(characters[at], characters[at + np.repeat(np.minimum(length, size), counts)]),
        np.concatenate(([0], np.cumsum(counts))),
        block.text_of(line_starts),
    )


def repeated_fuzzy_lines(docs: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.98, max_hashes: int = 50) -> DataFrame:
    """One row per document with its lines that stand, equal or similar, elsewhere too.

    Lines are similar when the Jaccard similarity of their sets of ``size``-character
    runs is ``threshold`` or more, and groups of lines joined by such links keep one
    line: the first one in the document with the smallest doc_id. Bands are
    chosen so that a pair at the threshold becomes a candidate with probability
    ``recall`` (closer pairs nearly always); candidates are compared on their full sets.

    Returns ``doc_id``, ``n_removed``, ``removed_lines`` (numbers from 0 of the lines to
    remove), ``kept_in`` (for each, the doc_id where its group's line stays) and
    ``row_key`` (``xxhash64`` of doc_id and text). Lines of fewer than ``size``
    characters are similar only to equal ones. Blank lines, null and empty texts
    have nothing to remove. Documents without
    doc_id come last; rows that repeat doc_id and text keep the same lines.
    Other columns are ignored.
    """
    elements = partial(_line_shingles, size=size)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    bands, rows = choose_bands(threshold, recall, max_hashes)
    signed = stored(signatures(texts, elements, bands, rows), "line-signatures")
    sets = stored(distinct_sets(signed), "line-sets")
    line = F.element_at(F.split("text", "\n"), F.col("item") + 1)
    links = stored(link_sets(sets, texts, line, elements, threshold), "line-links")
    places = sets.select("set_id", "copies", "place")
    linked = links.join(places, "set_id")
    classes = linked.groupBy("class_set").agg(F.min("place").alias("stays")).join(links.select("set_id", "class_set"), "class_set")
    repeated = places.join(classes, "set_id", "left").filter("copies > 1 or stays is not null")
    here = F.struct("row_key", "item")
    removed = (
        signed.select("row_key", "item", "set_id")
        .join(repeated.select("set_id", F.coalesce("stays", "place").alias("stays")), "set_id")
        .filter(here != F.struct("stays.row_key", "stays.item"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set(F.struct("item", "stays.first_doc"))).alias("removed"))
    )
    return (
        signed.filter("item = 0")
        .select("doc_id", "row_key")
        .join(removed, "row_key", "left")
        .withColumn("removed", F.coalesce("removed", F.array().cast("array<struct<item:int,first_doc:bigint>>")))
        .select(
            "doc_id",
            F.size("removed").cast("long").alias("n_removed"),
            F.col("removed.item").alias("removed_lines"),
            F.col("removed.first_doc").alias("kept_in"),
            "row_key",
        )
    )


def without_repeated_lines(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents, all columns, with the lines that ``repeated_fuzzy_lines`` found taken out of ``text``."""
    lines = found.filter("n_removed > 0").select(F.col("row_key").alias("key"), F.col("removed_lines").alias("gone")).distinct()
    packed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("doc")).join(lines, "key", "left")
    stays = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(stays, "\n"))
    return packed.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
