"""Document quality: statistics of each text, and lines that a host repeats across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.python_tasks import map_batches
from clinicflow.llm.storage import stored
from clinicflow.llm.text_blocks import IS_SPACE, TextBlock, mix, text_blocks

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Tasks that the rows of one frequent line are dealt to.
LINE_COPIES = 16

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
IN_WORD_CHAR = ~IS_SPACE & ((np.arange(256) & 0xC0) != 0x80)

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur again in the same text, and which of these aren't the first there."""
    keys = mix(hashes + mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:]] = same
    any_twice = again.copy()
    any_twice[order[:-1]] |= same
    return any_twice, again


def _measure(block: TextBlock) -> tuple[list[np.ndarray], pa.Array]:
    """The five measures of each text, and the hash and number of words of each of its lines."""
    starts = block.bounds[:-1]
    n_words = np.diff(block.word_bounds)
    hashes, bounds = block.ngrams(WINDOW)
    owner = np.repeat(np.arange(block.size), np.diff(bounds))
    twice, _ = _repeats(hashes, owner)
    first_word = block.word_bounds[owner] + np.arange(len(owner)) - bounds[owner]
    cover = np.zeros(len(block.words[0]) + WINDOW + 1, np.int64)
    np.add.at(cover, first_word[twice], 1)
    np.add.at(cover, first_word[twice] + WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(cover)[: len(block.words[0])] > 0)))

    line_starts, line_ends = block.lines
    line_text = block.text_of(line_starts)
    first, last = np.searchsorted(block.words[0], line_starts), np.searchsorted(block.words[0], line_ends)
    solid = last > first
    _, again = _repeats(block.span_hashes(line_starts[solid], line_ends[solid]), line_text[solid])
    trimmed = np.zeros(len(line_starts), np.uint64)
    trimmed[solid] = block.span_hashes(block.words[0][first[solid]], block.words[1][last[solid] - 1])
    lines = pa.ListArray.from_arrays(
        np.searchsorted(line_text, np.arange(block.size + 1)).astype(np.int32),
        pa.StructArray.from_arrays([pa.array(trimmed.view(np.int64)), pa.array((last - first).astype(np.int32))], names=["line", "words"]),
    )
    measures = [
        n_words,
        np.add.reduceat(IN_WORD_CHAR[block.data].astype(np.int64), starts),
        np.add.reduceat(IS_SYMBOL[block.data].astype(np.int64), starts),
        np.bincount(line_text[solid][again], minlength=block.size),
        np.diff(covered[block.word_bounds]),
    ]
    return measures, lines


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``host``, ``key`` (one per host and text), the measures and the lines of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                measures, lines = _measure(block)
                given = [batch.column(c).slice(block.first, block.size) for c in ("doc_id", "host", "key")]
                yield pa.RecordBatch.from_arrays([*given, *map(pa.array, measures), lines], names=["doc_id", "host", "key", *MEASURES, "lines"])

    schema = "doc_id long, host string, key long, " + ", ".join(f"{m} long" for m in MEASURES) + ", lines array<struct<line long, words int>>"
    return map_batches(docs.select("doc_id", "host", "text", F.xxhash64("host", "text").alias("key")), run, schema)


def repeated_lines(measured: DataFrame, share: float, min_documents: int) -> DataFrame:
    """Lines to remove from each text: ``key``, ``removed`` (line numbers from 0), ``removed_words``.

    Counts in how many different documents of its host each line stands; equal texts
    count once. A line is over the limit when that number is at least ``min_documents``
    and more than ``share`` of the host's documents. It is removed everywhere but in the
    host's first document with it (by doc_id), so of near copies one keeps its text.
    """
    unique = measured.groupBy("key").agg(F.first("host").alias("host"), F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines"))
    limits = unique.groupBy("host").agg(F.greatest(F.lit(min_documents - 1), F.count("*") * share).alias("limit"))
    lines = unique.select("key", "host", "doc_id", F.posexplode("lines").alias("number", "at")).select("key", "host", "doc_id", "number", "at.*").filter("words > 0")

    once = F.count_distinct("key").alias("documents")
    counts = lines.groupBy("host", "line").agg(once, F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first"))
    over = counts.join(limits, counts["host"].eqNullSafe(limits["host"])).filter("documents > limit")
    # A common line of a large host stands in many rows, so each over-limit line is copied and its rows dealt out.
    copies = F.explode(F.sequence(F.lit(0), F.lit(LINE_COPIES - 1)))
    over = over.select(counts["host"].alias("at_host"), F.col("line").alias("at_line"), F.col("first.key").alias("first_key"), copies.alias("copy"))
    same = lines["host"].eqNullSafe(over["at_host"]) & (lines["line"] == over["at_line"]) & (F.pmod(lines["key"], F.lit(LINE_COPIES)) == over["copy"])
    removed = lines.join(over, same).filter("key <> first_key")
    return removed.groupBy("key").agg(F.collect_list("number").alias("removed"), F.sum("words").alias("removed_words"))


def quality_verdicts(docs: DataFrame, host: str = "source", share: float = 0.01, min_documents: int = 10, min_left: float = 0.2) -> DataFrame:
    """One row per document with its measures and verdict.

    A document fails the base rules with fewer than 10 words, or when more than
    20 % of its words lie in 5-word runs that occur twice or more. It is depleted
    when less than ``min_left`` of its words are left without the lines that
    ``host`` repeats across its documents (see ``repeated_lines``). ``kept`` is
    false for both.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``removed_words``,
    ``removed_lines`` (line numbers from 0) and ``text_key`` (``xxhash64`` of host and text). A null text has no words; documents
    without a host form a host of their own; rows with null or repeated doc_ids
    are judged like others. Other columns are ignored.
    """
    docs = docs.withColumn("host", F.col(host))
    measured = stored(measure(docs), "measures")
    removed = repeated_lines(measured, share, min_documents)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    return (
        measured.drop("lines", "host")
        .join(removed, "key", "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .select(
            "doc_id",
            *MEASURES,
            failed.alias("base_failed"),
            (~failed & (left >= min_left * F.col("n_words"))).alias("kept"),
            "removed_words",
            F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
            F.col("key").alias("text_key"),
        )
    )


def without_host_lines(docs: DataFrame, verdicts: DataFrame, host: str = "source") -> DataFrame:
    """The documents, all columns, with the ``removed_lines`` of ``quality_verdicts`` taken out of ``text``."""
    lines = verdicts.filter("size(removed_lines) > 0").select(F.col("text_key").alias("key"), F.col("removed_lines").alias("gone")).dropDuplicates(["key"])
    packed = docs.select(F.xxhash64(host, "text").alias("key"), F.struct("*").alias("doc")).join(lines, "key", "left")
    stays = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(F.array_join(stays, "\n"))
    return packed.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
