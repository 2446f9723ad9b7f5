"""Best-fit packing: token pieces of documents into few training sequences under several limits.

Every sequence has room for so many tokens, documents and attention cost (the sum
of squared piece lengths, since a token attends to its own document). Pieces are
placed from the longest to the shortest, each in the open sequence that suits it
best over all three capacities. Sequences never mix pieces of different parts: the
pieces are dealt at random into parts of a few thousand, which are packed at the
same time. Each part has the same mixture of lengths, so it wastes about one
sequence at most.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.python_tasks import map_batches, ship_modules
from clinicflow.llm.storage import stored
from clinicflow.llm.word_tokens import WordTokenizer, reads_words_alone

#: Pieces packed together by one task; more of them cost more time each and save next to nothing.
PART_PIECES = 5_000
#: Texts are encoded in slices of about this many bytes.
SLICE_BYTES = 2 << 20

_TOKENIZERS: dict[str, WordTokenizer] = {}


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. By default only ``tokens`` can bind: it implies the other two."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def capacities(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], float)


def best_fit(lengths: np.ndarray, limits: Limits, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its first token's place there.

    ``rule`` chooses among the sequences with room under every limit: "norm" takes
    the one whose weighted residual capacities are smallest once the piece is in,
    "dot" the one whose residuals match the piece's needs best (the largest weighted
    dot product). A capacity weighs as much as all pieces together need of it. Raises
    ValueError when a piece fits no empty sequence.
    """
    capacities = limits.capacities()
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / capacities[:, None]
    if len(lengths) and (needs.max() > 1 or lengths.min() < 1):
        raise ValueError(f"every piece must have at least one token and fit {limits}")
    weights = needs.sum(1) / max(needs.sum(), 1e-300)
    room = np.ones((3, len(lengths)))
    used = np.zeros(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened, first_open = 0, 0
    smallest = needs.min(1, initial=1)
    for piece in np.argsort(-lengths, kind="stable"):
        need = needs[:, piece]
        left = room[:, first_open:opened] - need[:, None]
        fits = first_open + np.flatnonzero((left >= -1e-12).all(0))
        if len(fits):
            score = -(weights @ left[:, fits - first_open] ** 2) if rule == "norm" else (weights * need) @ room[:, fits]
            chosen = fits[np.argmax(score)]
        else:
            chosen, opened = opened, opened + 1
        room[:, chosen] -= need
        sequence[piece], offset[piece] = chosen, used[chosen]
        used[chosen] += lengths[piece]
        while first_open < opened and (room[:, first_open] < smallest - 1e-12).any():
            first_open += 1
    return sequence, offset


def pack(pieces: DataFrame, limits: Limits = Limits(), rule: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of tokens.

    The pieces of a sequence follow each other without gaps from offset 0. All other
    columns pass through. ``pieces`` is read twice, so pass a stored table. Lengths
    must be at least 1 and within the limits, otherwise the job fails.
    """
    parts = max(1, -(-pieces.count() // PART_PIECES))
    dealt = pieces.withColumn("sequence_id", F.floor(F.rand(7) * parts).cast("long"))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in dealt.schema)}, offset long"

    def run(part: pa.Table) -> pa.Table:
        sequence, offset = best_fit(part.column("length").to_numpy(), limits, rule)
        ids = part.column("sequence_id").to_numpy() * PART_PIECES * 10 + sequence
        at = part.schema.get_field_index("sequence_id")
        return part.set_column(at, "sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    ship_modules(pieces.sparkSession)
    return dealt.groupBy("sequence_id").applyInArrow(run, schema)


def token_pieces(docs: DataFrame, tokenizer: str, piece_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Every text's token ids in pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    ``end_id`` follows the ids of each text. Only longer texts are cut, into pieces of
    ``piece_tokens`` and a rest. ``ids`` holds little-endian unsigned 32-bit integers.
    ``tokenizer`` is the path of a ``tokenizer.json`` that drops white space, read by the
    driver. A null or empty text is one piece with ``end_id`` alone; rows that share a
    doc_id are cut one by one; an empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        description = file.read()
    if not reads_words_alone(description):
        raise ValueError(f"{tokenizer} keeps white space in its tokens")
    shared = docs.sparkSession.sparkContext.broadcast(description)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if tokenizer not in _TOKENIZERS:
            _TOKENIZERS[tokenizer] = WordTokenizer(shared.value)
        for batch in batches:
            rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
            for first in range(0, batch.num_rows, rows):
                part = batch.slice(first, rows)
                yield _cut(part.column("doc_id"), *_TOKENIZERS[tokenizer].encode(part.column("text")), piece_tokens, end_id)

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, piece int, start long, length long, ids binary")


def _cut(doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, piece_tokens: int, end_id: int) -> pa.RecordBatch:
    ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
    lengths = lengths + 1
    pieces = -(-lengths // piece_tokens)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = piece * piece_tokens
    length = np.minimum(lengths[doc] - start, piece_tokens)
    offsets = np.concatenate(([0], np.cumsum(4 * length))).astype(np.int32)
    data = pa.BinaryArray.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
    columns = [doc_ids.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])


def packed_documents(docs: DataFrame, tokenizer: str | None = None, limits: Limits = Limits()) -> DataFrame:
    """Every piece of every document with its place in a sequence, and a checksum of its token ids.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer, limits.tokens)
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(summed, "pieces"), limits)


def packed_sequences(docs: DataFrame, tokenizer: str, limits: Limits = Limits()) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids`` (32-bit, as bytes) and ``ends``, where each piece ends.

    The ends let attention stay within documents.
    """
    packed = pack(stored(token_pieces(docs, tokenizer, limits.tokens), "pieces"), limits)
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id",
        F.unhex(F.array_join(F.transform("pieces", lambda p: F.hex(p.ids)), "")).alias("ids"),
        F.transform("pieces", lambda p: p.offset + p.length).alias("ends"),
    )
