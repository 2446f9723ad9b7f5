"""Byte-level BPE: whole texts to token ids and back, in batched numpy merge rounds."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.python_tasks import map_batches
from clinicflow.llm.text_blocks import TextBlock, spans, text_blocks

#: Different words whose ids a worker keeps; it starts afresh beyond that.
CACHED_WORDS = 300_000

#: Larger blocks repeat more of their words.
BLOCK_BYTES = 1 << 20

SPACE, LETTER, DIGIT, OTHER = range(4)
#: Contractions that byte-level vocabularies split off, by what follows the apostrophe.
CONTRACTIONS = ["s", "t", "re", "ve", "m", "ll", "d"]


def _character_kinds() -> np.ndarray:
    """For each code point: white space, letter, digit or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(len(kinds)):
        category = unicodedata.category(chr(code))[0]
        if category in "LN":
            kinds[code] = LETTER if category == "L" else DIGIT
    spaces = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds[spaces] = SPACE
    return kinds


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class BpeTables:
    """A vocabulary as arrays: its size is that of the vocabulary, never of the corpus."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    token_bytes: list[bytes]
    specials: dict[bytes, int]
    kinds: np.ndarray

    @classmethod
    def load(cls, path: str) -> BpeTables:
        """Read a ``tokenizer.json`` file of a byte-level BPE without prefix space."""
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        splitter = saved["pre_tokenizer"] or {}
        if saved["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError(f"{path} is not a plain byte-level BPE")
        vocabulary, signs = saved["model"]["vocab"], _byte_signs()
        specials = {t["content"].encode(): t["id"] for t in saved["added_tokens"]}
        token_bytes = [b""] * (1 + max([*vocabulary.values(), *specials.values()]))
        for token, i in vocabulary.items():
            token_bytes[i] = bytes(signs[c] for c in token)
        for token, i in specials.items():
            token_bytes[i] = token
        merges = [m.split(" ") if isinstance(m, str) else m for m in saved["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        byte_ids = np.empty(256, np.int64)
        for sign, byte in signs.items():
            byte_ids[byte] = vocabulary[sign]
        made = np.array([vocabulary[a + b] for a, b in merges])
        return cls(byte_ids, keys[order], order, made[order], token_bytes, specials, _character_kinds())

    @cached_property
    def flat_bytes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens' bytes end to end, with each token's start and length."""
        lengths = np.array([len(t) for t in self.token_bytes])
        return np.frombuffer(b"".join(self.token_bytes), np.uint8), np.cumsum(lengths) - lengths, lengths


def merge_words(words: list[bytes], tables: BpeTables) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many words, end to end, and each word's number of ids.

    All words' symbols lie in one array. Every round merges, in each unfinished
    word, the neighbouring pair of lowest rank wherever it stands; ranks are
    looked up only where a merge has made a new pair.
    """
    never = np.iinfo(np.int64).max
    symbols = tables.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    ranks = np.full(len(symbols), never)
    merged = np.zeros(len(symbols), np.int64)
    changed = np.arange(len(symbols))
    done = []
    while len(symbols):
        changed = changed[(changed + 1 < len(symbols))]
        keys = symbols[changed] << 32 | symbols[changed + 1]
        at = np.minimum(np.searchsorted(tables.pair_keys, keys), len(tables.pair_keys) - 1)
        known = (tables.pair_keys[at] == keys) & (word[changed] == word[changed + 1])
        ranks[changed] = np.where(known, tables.pair_ranks[at], never)
        merged[changed] = tables.pair_ids[at]

        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(word))))
        kept = best < never
        done.append((word[~kept], symbols[~kept]))
        left = np.flatnonzero(kept & (ranks == best))
        run = np.arange(len(left))
        run -= np.maximum.accumulate(np.where(np.diff(left, prepend=-2) > 1, run, 0))
        left = left[run % 2 == 0]  # of overlapping pairs, as in a run of one letter, every other one
        symbols[left] = merged[left]
        ranks[left] = never
        kept[left + 1] = False
        touched = np.zeros(len(symbols), bool)
        touched[left] = touched[left - 1] = True
        symbols, word, ranks, merged = symbols[kept], word[kept], ranks[kept], merged[kept]
        changed = np.flatnonzero(touched[kept])
        if len(ranks):
            ranks[-1] = never
    owner, ids = (np.concatenate([d[k] for d in done]) if done else np.empty(0, np.int64) for k in (0, 1))
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


def split_words(block: TextBlock, tables: BpeTables) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of a block's words, by the rules of byte-level vocabularies.

    A word is a run of letters, of digits or of other signs, with one space that
    stands before it. Of other white space, a run's last character is a word of
    its own if something follows. Contractions and special tokens are words.
    """
    text = block.data.tobytes().decode()
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    at_byte = np.append(np.flatnonzero((block.data & 0xC0) != 0x80), len(block.data))
    kinds = tables.kinds[codes]
    edge = np.zeros(len(codes) + 1, bool)
    edge[np.searchsorted(at_byte, block.bounds)] = True
    closing = np.searchsorted(at_byte, block.bounds[1:]) - 1
    edge[closing] = True
    longest = sorted((t.decode() for t in tables.specials), key=len, reverse=True)
    special = [m.span() for m in re.finditer("|".join(map(re.escape, longest)), text)] if any(t in text for t in longest) else []
    for start, end in special:
        edge[[start, end]] = True

    space = kinds == SPACE
    run = edge[:-1].copy()
    run[1:] |= kinds[1:] != kinds[:-1]
    after_blank = np.zeros(len(codes), bool)
    after_blank[1:] = (codes[:-1] == 32) & ~edge[1:-1]
    starts = run & (space | ~after_blank)
    starts[:-1] |= space[:-1] & ~space[1:] & ~edge[1:-1]
    for tail in CONTRACTIONS:
        size = len(tail) + 1
        first = np.flatnonzero(starts & (codes == ord("'")))
        first = first[first + size < len(codes)]
        for k, letter in enumerate(tail, 1):
            first = first[(codes[first + k] == ord(letter)) & ~edge[first + k]]
        starts[first + 1] = False
        starts[first + size] = True
    for start, end in special:
        starts[start + 1 : end] = False
    starts = np.flatnonzero(starts)
    ends = at_byte[np.append(starts[1:], len(codes))]
    real = ~np.isin(starts, closing)
    return at_byte[starts][real], ends[real]


class Encoder:
    """Encodes blocks of texts and remembers the words that it has merged, by their bytes."""

    def __init__(self, tables: BpeTables) -> None:
        self.tables = tables
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids = [np.empty(0, np.uint32)]
        self.ends = [np.zeros(1, np.int64)]

    def _learn(self, words: list[bytes]) -> None:
        ids, lengths = merge_words(words, self.tables)
        if any(special in words for special in self.tables.specials):
            parts = np.split(ids, np.cumsum(lengths)[:-1])
            parts = [np.array([self.tables.specials[w]]) if w in self.tables.specials else p for w, p in zip(words, parts, strict=True)]
            ids, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
        self.ids = [np.concatenate((*self.ids, ids.astype(np.uint32)))]
        self.ends = [np.concatenate((*self.ends, self.ends[-1][-1] + np.cumsum(lengths)))]

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the block's texts end to end, and each text's number of ids."""
        starts, ends = split_words(block, self.tables)
        words = block.spelled(starts, ends).dictionary_encode()
        if len(self.numbers) > CACHED_WORDS:
            self._forget()
        keys = words.dictionary.to_pylist()
        new = [key for key in keys if key not in self.numbers]
        if new:
            self._learn(new)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
        numbers = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))[words.indices.to_numpy()]
        lengths = self.ends[0][numbers + 1] - self.ends[0][numbers]
        total = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[0][spans(self.ends[0][numbers], lengths)], np.diff(total[np.searchsorted(starts, block.bounds)])


def _binaries(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each text: its token ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level ``tokenizer.json``, read by the driver.
    Special tokens that a text spells out become their ids; none is added. A null
    text has no ids. Rows stay as they are, whatever their doc_id.
    """
    tables = docs.sparkSession.sparkContext.broadcast(BpeTables.load(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tables.value)
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids, lengths = encoder.encode(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.size), _binaries(ids.astype("<u4"), 4 * lengths)], names=["doc_id", "ids"]
                )

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``text`` to rows with ``doc_id`` and ``ids`` as ``encode_texts`` makes them.

    Bytes that aren't UTF-8, as in a text cut within a character, become U+FFFD.
    """
    tables = encoded.sparkSession.sparkContext.broadcast(BpeTables.load(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts, lengths = tables.value.flat_bytes
        for batch in batches:
            texts = []
            for ids in batch.column("ids").to_pylist():
                tokens = np.frombuffer(ids or b"", "<u4")
                texts.append(data[spans(starts[tokens], lengths[tokens])].tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, text string")


def tokenized_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names. Null texts count as empty.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_texts(encode_texts(docs, tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
