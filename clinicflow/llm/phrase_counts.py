"""Counts of the phrases of ``k`` words in a corpus, for phrases whose shorter parts are frequent.

Every task keeps its counts in a HAT-trie: a shallow trie over word numbers whose
leaves are hash containers of phrases. A container that grows too large bursts into
containers one word deeper. When the task holds too many phrases, its largest
subtree leaves as a sorted run, and Spark merges the runs by the phrases' first words.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.python_tasks import map_batches
from clinicflow.llm.text_blocks import TextBlock, mix, text_blocks

BLOCK_BYTES = 2 << 20
FANOUT = 16
#: Different phrases in a container before it bursts, and in a whole task before it spills.
BURST_ROWS, SPILL_ROWS = 150_000, 2_500_000
RUN_ROWS = 100_000
#: The filter of frequent phrases takes 32 bits a phrase, and 16 MB at most; beyond that it lets more through.
MAX_FILTER_BITS = 27

SOLID, BLANK, PIECE_END = range(3)
_KINDS = np.full(256, SOLID, np.uint8)
_KINDS[[0x20, 0x09]] = BLANK
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = PIECE_END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_STEP = np.uint64(0x9FB21C651E98DF25)


class Container:
    """A node of the trie: a hash container of phrases, or the nodes that it has burst into."""

    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.children: list[Container] = []
        self.rows = self.merged = 0
        self.tables: list[pa.Table] = []

    def add(self, rows: pa.Table) -> None:
        """Add counts (column ``n``) of phrases (one column for each word's number, then the language's)."""
        if self.children:
            slot = rows.column(self.depth).to_numpy() % FANOUT
            order = np.argsort(slot, kind="stable")
            bounds = np.searchsorted(slot[order], np.arange(FANOUT + 1))
            rows = rows.take(pa.array(order))
            for child, first, last in zip(self.children, bounds[:-1].tolist(), bounds[1:].tolist()):
                if last > first:
                    child.add(rows.slice(first, last - first))
            return
        self.tables.append(rows)
        self.rows += rows.num_rows
        if self.rows > BURST_ROWS // 2 + 2 * self.merged:
            self._merge()
            if self.rows > BURST_ROWS and self.depth < len(rows.column_names) - 2:
                self.children = [Container(self.depth + 1) for _ in range(FANOUT)]
                self.add(self.tables.pop())
                self.rows = self.merged = 0

    def _merge(self) -> None:
        if len(self.tables) > 1:
            keys = [c for c in self.tables[0].column_names if c != "n"]
            summed = pa.concat_tables(self.tables).group_by(keys, use_threads=False).aggregate([("n", "sum")])
            self.tables = [summed.rename_columns([*keys, "n"]).select([*keys, "n"])]
        self.rows = self.merged = sum(t.num_rows for t in self.tables)

    def size(self) -> int:
        return self.rows + sum(c.size() for c in self.children)

    def largest(self) -> Container:
        return max(self.children, key=Container.size) if self.children else self

    def take(self) -> Iterator[pa.Table]:
        """Empty the subtree, container by container."""
        for child in self.children:
            yield from child.take()
        if self.rows:
            self._merge()
            yield self.tables.pop()
        self.children, self.rows, self.merged = [], 0, 0


class Numbers:
    """Numbers for the different strings that a task meets."""

    def __init__(self) -> None:
        self.of: dict[bytes, int] = {}

    def encode(self, strings: pa.Array) -> np.ndarray:
        coded = strings.dictionary_encode()
        numbers = np.fromiter((self.of.setdefault(s, len(self.of)) for s in coded.dictionary.to_pylist()), np.int32, len(coded.dictionary))
        return numbers[coded.indices.to_numpy()] if len(coded) else np.empty(0, np.int32)

    def strings(self) -> pa.Array:
        return pa.array(list(self.of), pa.binary())


def _language_codes(langs: list[str]) -> np.ndarray:
    return np.array([zlib.crc32(lang.encode()) for lang in langs], np.uint64)


def _phrase_codes(words: np.ndarray, first: np.ndarray, k: int, language: np.ndarray) -> np.ndarray:
    """A 64-bit code for each phrase of ``k`` words; used for filtering only, never to tell phrases apart."""
    code = language.copy()
    for j in range(k):
        code = code * _STEP + words[first + j]
    return mix(code)


@dataclass(frozen=True)
class PhraseFilter:
    """The codes of all frequent phrases of one length as a bitmap; lets a few others through too."""

    bits: int
    bitmap: np.ndarray

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        at = codes >> np.uint64(64 - self.bits)
        return (self.bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    @classmethod
    def of(cls, frequent: DataFrame, k: int) -> PhraseFilter | None:
        """The filter of a stored table's phrases (``lang``, ``phrase``) of ``k`` words; None if it has none."""
        size = frequent.count()
        if not size:
            return None
        bits = min(MAX_FILTER_BITS, max(16, (32 * size - 1).bit_length()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                language = _language_codes(batch.column("lang").to_pylist())
                for block in text_blocks(batch.column("phrase")):
                    words = block.span_hashes(*_words(block)[:2])
                    codes = _phrase_codes(words, np.arange(block.size) * k, k, language[block.first : block.first + block.size])
                    yield pa.RecordBatch.from_arrays([pa.array((codes >> np.uint64(64 - bits)).astype(np.int64) + 1)], names=["bit"])

        set_bits = map_batches(frequent.select("lang", "phrase"), run, "bit long")
        blocks = set_bits.groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        bitmap = np.zeros(max(1 << (bits - 3), 4096), np.uint8)
        for block, data in blocks.collect():
            bitmap[(block - 1) * 4096 : block * 4096] = np.frombuffer(data, np.uint8)
        return cls(bits, bitmap)


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of the words, and the number of the piece of text that each lies in."""
    kinds = _KINDS[block.data]
    solid = np.zeros(len(kinds) + 1, np.int8)
    solid[1:] = kinds == SOLID
    steps = np.diff(solid)
    starts = np.flatnonzero(steps == 1)
    return starts, np.flatnonzero(steps == -1), np.cumsum(kinds == PIECE_END)[starts]


def _runs(tables: Iterator[pa.Table], words: Numbers, langs: list[str]) -> Iterator[pa.RecordBatch]:
    """A subtree as one sorted run of spelled phrases."""
    spelled, names = words.strings(), pa.array(langs, pa.string())
    for table in tables:
        *parts, lang = [table.column(c).combine_chunks() for c in table.column_names[:-1]]
        phrase = pc.binary_join_element_wise(*[spelled.take(p) for p in parts], b" ")
        run = pa.table({"lang": names.take(lang), "phrase": phrase.cast(pa.string()), "n": table.column("n")})
        yield from run.sort_by([("lang", "ascending"), ("phrase", "ascending")]).to_batches(RUN_ROWS)


def _count(batches: Iterator[pa.RecordBatch], k: int, frequent: PhraseFilter | None) -> Iterator[pa.RecordBatch]:
    trie, words, totals = Container(0), Numbers(), {}
    langs: dict[str, int] = {}
    for batch in batches:
        language = np.array([langs.setdefault(lang, len(langs)) for lang in batch.column("lang").to_pylist()], np.int32)
        codes = _language_codes(list(langs))
        for raw in text_blocks(batch.column("text"), BLOCK_BYTES):
            block = TextBlock(_LOWER[raw.data], raw.bounds, raw.first)
            starts, ends, piece = _words(block)
            lang = language[raw.first + block.text_of(starts)]
            first = np.flatnonzero(piece[k - 1 :] == piece[: len(piece) - k + 1]) if len(piece) >= k else np.empty(0, np.int64)
            if frequent is None:
                for i, n in enumerate(np.bincount(lang, minlength=len(langs)).tolist()):
                    totals[i] = totals.get(i, 0) + n
            else:
                hashes = block.span_hashes(starts, ends)
                in_piece = np.flatnonzero(piece[k - 2 :] == piece[: len(piece) - k + 2]) if len(piece) >= k else first
                known = np.zeros(len(starts), bool)
                known[in_piece] = frequent(_phrase_codes(hashes, in_piece, k - 1, codes[lang[in_piece]]))
                first = first[known[first] & known[first + 1]]
            if not len(first):
                continue
            used = np.zeros(len(starts), bool)
            for j in range(k):
                used[first + j] = True
            numbers = np.empty(len(starts), np.int32)
            numbers[used] = words.encode(block.spelled(starts[used], ends[used]))
            columns = {f"w{j}": numbers[first + j] for j in range(k)} | {"lang": lang[first], "n": np.ones(len(first), np.int64)}
            rows = pa.table(columns).group_by([f"w{j}" for j in range(k)] + ["lang"], use_threads=False).aggregate([("n", "sum")])
            trie.add(rows.rename_columns(list(columns)))
            while trie.size() > SPILL_ROWS:
                yield from _runs(trie.largest().take(), words, list(langs))
    yield from _runs(trie.take(), words, list(langs))
    names = list(langs)
    yield pa.RecordBatch.from_arrays(
        [pa.array([names[i] for i in totals], pa.string()), pa.nulls(len(totals), pa.string()), pa.array(list(totals.values()), pa.int64())], names=["lang", "phrase", "n"]
    )


def count_phrases(texts: DataFrame, k: int, frequent: PhraseFilter | None, min_count: int) -> DataFrame:
    """Phrases of ``k`` words that stand ``min_count`` times or more: ``lang``, ``phrase``, ``n``.

    ``texts`` has ``lang`` (not null) and ``text``. ``frequent`` holds the frequent phrases of
    ``k`` - 1 words; without it, for single words, a row with a null phrase gives each
    language's number of words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)
    runs = map_batches(texts.select("lang", "text"), lambda batches: _count(batches, k, shared.value), "lang string, phrase string, n long")
    keys = ["lang", "phrase"]
    if k > 2:  # of shorter phrases, the first two words are all there is
        runs, keys = runs.withColumn("prefix", F.substring_index("phrase", " ", 2)), ["lang", "prefix", "phrase"]
    merged = runs.repartition(*keys[:2]).groupBy(*keys).agg(F.sum("n").alias("n"))
    return merged.filter((F.col("n") >= min_count) | F.col("phrase").isNull()).select("lang", "phrase", "n")
