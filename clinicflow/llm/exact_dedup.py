"""Exact deduplication through an index of live text digests behind cuckoo filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.python_tasks import map_batches
from clinicflow.llm.storage import stored
from clinicflow.llm.text_blocks import mix

#: Digests that one index bucket holds on average; a bucket is one group's work.
BUCKET_DIGESTS = 8192
SLOTS = 4
MAX_MOVES = 64

INDEX_SCHEMA = "digest binary, keep_id long, copies long"


class CuckooFilter:
    """Approximate membership of 64-bit keys, with deletion, over whole arrays at a time.

    A key's 16-bit tag lies in one of two rows of ``SLOTS`` slots. The second row
    follows from the first and the tag, so tags can move without their keys.
    """

    def __init__(self, capacity: int) -> None:
        rows = 1 << max(2, int(np.ceil(np.log2(max(1, capacity) / SLOTS / 0.8))))
        self.table = np.zeros((rows, SLOTS), np.uint16)

    def _tags(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tags = (keys >> np.uint64(48)).astype(np.uint16)
        return np.maximum(tags, 1), (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, rows: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return rows ^ (mix(tags.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        tags, rows = self._tags(keys)
        here = (self.table[rows] == tags[:, None]).any(1)
        return here | (self.table[self._other(rows, tags)] == tags[:, None]).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add the keys; False when some found no slot and the filter must grow."""
        tags, rows = self._tags(keys)
        for move in range(MAX_MOVES):
            if not len(tags):
                return True
            turn = np.unique(rows, return_index=True)[1]
            free = self.table[rows[turn]] == 0
            slot = np.where(free.any(1), free.argmax(1), move % SLOTS)
            pushed = self.table[rows[turn], slot]
            self.table[rows[turn], slot] = tags[turn]
            rest = np.ones(len(tags), bool)
            rest[turn] = False
            out = pushed > 0
            next_rows = self._other(rows[turn][out], pushed[out])
            tags = np.concatenate((pushed[out], tags[rest]))
            rows = np.concatenate((next_rows, rows[rest]))
        return not len(tags)

    def delete(self, key: np.ndarray) -> None:
        """Remove one tag of a single key that was inserted before."""
        tags, rows = self._tags(key)
        for row in (rows[0], self._other(rows, tags)[0]):
            found = np.flatnonzero(self.table[row] == tags[0])
            if len(found):
                self.table[row, found[0]] = 0
                return


class DigestIndex:
    """The live digests of one bucket: a cuckoo filter before the stored keys.

    A digest that the filter doesn't know is new without a look at the keys; a
    hit is compared with the stored keys. When the filter overflows, it is built
    anew at twice the size from the stored keys.
    """

    def __init__(self, capacity: int = 1024) -> None:
        self.capacity = capacity
        self.filter = CuckooFilter(capacity)
        self.live: dict[bytes, list] = {}

    @staticmethod
    def _keys(digests: list[bytes]) -> np.ndarray:
        return mix(np.frombuffer(b"".join(d[:8] for d in digests), np.uint64))

    def insert(self, digests: list[bytes], ids: list[int | None], copies: list[int]) -> None:
        """Count documents for their digests, each given once, and keep the smallest id of each."""
        if not digests:
            return
        known = self.filter.contains(self._keys(digests))
        new = []
        for digest, hit, doc_id, n in zip(digests, known.tolist(), ids, copies, strict=True):
            entry = self.live.get(digest) if hit else None
            if entry is None:
                self.live[digest] = [doc_id, n]
                new.append(digest)
            else:
                entry[0] = doc_id if entry[0] is None else entry[0] if doc_id is None else min(entry[0], doc_id)
                entry[1] += n
        if new and not self.filter.insert(self._keys(new)):
            self._grow()

    def delete(self, digests: list[bytes]) -> None:
        """Take digests out of the index; unknown ones are ignored."""
        for digest in digests:
            key = self._keys([digest])
            if self.filter.contains(key)[0] and self.live.pop(digest, None):
                self.filter.delete(key)

    def _grow(self) -> None:
        while True:
            self.capacity = max(2 * self.capacity, len(self.live))
            self.filter = CuckooFilter(self.capacity)
            if self.filter.insert(self._keys(list(self.live))):
                return


def text_digest(text) -> F.Column:
    """SHA-256 in hex of the text with each run of ASCII white space as one space; null as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a batch's rows of one digest, so that a hot text sends few rows to its bucket."""
    for batch in batches:
        merged = pa.Table.from_batches([batch]).group_by("digest").aggregate([("keep_id", "min"), ("copies", "sum")])
        yield from merged.select(["digest", "keep_id_min", "copies_sum"]).rename_columns(["digest", "keep_id", "copies"]).to_batches()


def update_index(added: DataFrame, live: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Live digests after a change: ``digest``, ``keep_id`` (smallest doc_id), ``copies``.

    ``added`` holds ``digest`` and ``doc_id`` of new documents, ``live`` an
    earlier result, ``removed`` digests that leave the index before the new
    documents come. Each bucket of digests is one group; the number of buckets
    follows the number of rows.
    """
    change = added.select("digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    events = map_batches(change, _combined, INDEX_SCHEMA).withColumn("step", F.lit(2))
    total = added.count()
    if live is not None:
        total += live.count()
        events = events.unionByName(live.withColumn("step", F.lit(0)))
    if removed is not None:
        gone = removed.select("digest", F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("copies"))
        events = events.unionByName(gone.distinct().withColumn("step", F.lit(1)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex()
        events = list(batches)
        for step in (0, 1, 2):
            for part in _combined(e.filter(pc.equal(e.column("step"), step)) for e in events):
                if step == 1:
                    index.delete(part.column("digest").to_pylist())
                else:
                    index.insert(*(part.column(c).to_pylist() for c in ("digest", "keep_id", "copies")))
        keys = list(index.live)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys, pa.binary()),
                pa.array([index.live[k][0] for k in keys], pa.int64()),
                pa.array([index.live[k][1] for k in keys], pa.int64()),
            ],
            names=["digest", "keep_id", "copies"],
        )

    bucket = F.pmod(F.xxhash64("digest"), F.lit(max(1, -(-total // BUCKET_DIGESTS))))
    return events.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(apply, INDEX_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: which document stands for its text, and whether it stays.

    Texts are equal when they are identical after each run of ASCII white space
    has become one space; null counts as empty. Of equal texts the smallest
    doc_id stays (``keep_id``). Rows that repeat both text and smallest doc_id are
    all marked ``kept``. A null doc_id never stands for others; texts that only
    have null ids have a null ``keep_id`` and stay. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256``; other columns are ignored.
    """
    digests = stored(docs.select("doc_id", F.unhex(text_digest(F.col("text"))).alias("digest")), "digests")
    index = update_index(digests)
    return digests.join(index, "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
