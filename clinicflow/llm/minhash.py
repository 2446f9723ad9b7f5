"""Similar sets at scale: MinHash bands, exact verification and groups of linked sets.

Works on any kind of set that can be made from a text (n-grams of words for
documents, of characters for lines). Equal sets are merged first, so copies
never multiply the work; what remains are pairs of different sets.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.components import connected_components
from clinicflow.llm.python_tasks import map_batches
from clinicflow.llm.storage import stored
from clinicflow.llm.text_blocks import TextBlock, mix, text_blocks
from clinicflow.session import settings

#: Sets of a candidate group that are compared within one task; larger groups are compared block by block.
BLOCK_SETS = 1024

#: Up to so many sets are compared pair by pair, more of them in one matrix.
PAIRWISE_SETS = 6

#: Lets Spark filter the texts by a Bloom filter of the wanted keys before it shuffles them to
#: be joined. Spark builds one only for a side with a selective condition; it takes 4 MB.
FILTER_BEFORE_SHUFFLE = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1TB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "33554432",
}

#: Makes, for the items of a block, their hashed elements, each item's bounds within
#: these, and the text that each item belongs to.
Elements = Callable[[TextBlock], tuple[np.ndarray, np.ndarray, np.ndarray]]


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Numbers of bands and of rows per band for pairs at ``threshold``.

    Takes the most rows per band, hence the fewest false candidates, with which
    a pair of exactly ``threshold`` still shares a band with probability
    ``recall`` within ``max_hashes`` hash functions.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        match = threshold**rows
        bands = 1 if match >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - match))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("max_hashes is too small for this recall")
    return best


def band_hashes(elements: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes of non-empty sets, one row of ``bands`` values each."""
    factors = np.random.default_rng(7).integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    elements = (elements >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, bands), np.uint64)
    if not len(out):
        return out.view(np.int64)
    for band in range(bands):
        key = np.full(len(out), band + 1, np.uint64)
        for factor in factors[band * rows : (band + 1) * rows]:
            key = mix(key ^ np.minimum.reduceat(elements * factor, bounds[:-1]).astype(np.uint64))
        out[:, band] = key
    return out.view(np.int64)


def sorted_sets(elements: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The different elements of each item in ascending order."""
    elements = elements.copy()
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        elements[first:last].sort()
    new = np.ones(len(elements) + 1, bool)
    np.not_equal(elements[1:], elements[:-1], out=new[1:-1])
    new[bounds] = True
    cuts = (np.cumsum(new) - 1)[bounds].tolist()
    elements = elements[new[:-1]]
    return [elements[first:last] for first, last in zip(cuts[:-1], cuts[1:], strict=True)]


def content_ids(elements: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 16-byte id of each non-empty item's elements with their counts, whatever their order."""
    if len(bounds) < 2:
        return pa.array([], pa.binary(16))
    halves = [np.add.reduceat(mix(elements + salt), bounds[:-1]) for salt in np.array([1, 2**40], np.uint64)]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(bounds) - 1, [None, pa.py_buffer(np.stack(halves, 1))])


def signatures(texts: DataFrame, elements: Elements, bands: int, rows: int) -> DataFrame:
    """One row per item of each text: ``doc_id``, ``row_key``, ``item``, ``set_id``, ``bands``.

    ``texts`` has ``doc_id``, ``row_key`` and ``text``. An item is the whole text
    or one of its parts, as ``elements`` makes them; ``item`` is its number in
    the text. The last two columns are null for an item without elements.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, bounds, owner = elements(block)
                full = np.diff(bounds) > 0
                cuts = np.append(bounds[:-1][full], bounds[-1])
                keys = band_hashes(hashes, cuts, bands, rows)
                place = pa.array(np.cumsum(full) - 1, mask=~full)
                source = pa.array(block.first + owner)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(source),
                        batch.column("row_key").take(source),
                        pa.array((np.arange(len(owner)) - np.searchsorted(owner, owner)).astype(np.int32)),
                        content_ids(hashes, cuts).cast(pa.binary()).take(place),
                        pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * bands, keys.ravel()).take(place),
                    ],
                    names=["doc_id", "row_key", "item", "set_id", "bands"],
                )

    schema = "doc_id long, row_key long, item int, set_id binary, bands array<long>"
    return map_batches(texts.select("doc_id", "row_key", "text"), sign, schema)


def distinct_sets(signed: DataFrame) -> DataFrame:
    """Merge equal sets: their number, their bands, and the place with the smallest doc_id where one stands."""
    return (
        signed.filter("set_id is not null")
        .groupBy("set_id")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("first_doc"), "row_key", "item")).alias("place"),
            F.first("bands").alias("bands"),
        )
        .select("set_id", F.xxhash64("set_id").alias("short_id"), "copies", "place", "place.first_doc", "place.row_key", "place.item", "bands")
    )


def candidate_groups(sets: DataFrame) -> DataFrame:
    """The groups of sets that share a band: (``short_id``, ``groups``), without sets that share none.

    ``groups`` lists each group's ``key`` in ascending order and its ``n_blocks``, the
    blocks of ``BLOCK_SETS`` sets to compare. Near copies mostly share many bands with
    the same sets. Such equal groups count as one, which all their members tell from the
    groups' sizes and combined ids. The bands are shuffled once, to be counted and joined,
    and never sorted: a hash table holds the few that are shared.
    """
    buckets = sets.select("short_id", F.explode("bands").alias("key")).repartition("key")
    shared = buckets.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor("short_id").alias("ids")).filter("n > 1")
    return (
        buckets.join(shared.hint("shuffle_hash"), "key")
        .groupBy("short_id", "n", "ids")
        .agg(F.min("key").alias("key"))
        .groupBy("short_id")
        .agg(F.sort_array(F.collect_list(F.struct("key", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("n_blocks")))).alias("groups"))
    )


def link_sets(sets: DataFrame, texts: DataFrame, item_text: Column, elements: Elements, threshold: float) -> DataFrame:
    """Find all links between different sets: (``set_id``, ``class_set``, ``n_linked``).

    ``sets`` comes from ``distinct_sets``; ``item_text`` takes an item's text from
    its row of ``texts``, which has ``row_key`` and ``text``.

    Sets that share a band form a candidate group, in which every pair is
    compared on the full sets. So whether a link is found depends on its two ends
    alone. A pair that shares several groups counts in the first of them.
    ``n_linked`` counts the copies of the linked sets, and ``class_set`` is one
    set_id per component of sets joined by links. Pairs are never listed: a task
    compares ``BLOCK_SETS`` sets with as many others and returns one row per set.
    Sets without a link are absent.
    """
    groups = candidate_groups(sets)
    members = stored(groups.join(sets.select("short_id", "set_id", "copies", "row_key", "item"), "short_id"), "members")
    own = F.pmod(F.xxhash64("short_id"), "n_blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda k: F.struct(F.least("own", k).alias("low"), F.greatest("own", k).alias("high")))
    placed = (
        texts.join(members.filter(F.size("groups") > 0), "row_key")
        .select("short_id", "set_id", "copies", "groups", item_text.alias("text"))
        .select("short_id", "set_id", "copies", "groups", "text", F.inline("groups"))
        .withColumn("earlier", F.filter("groups.key", lambda key: key < F.col("key")))
        .withColumn("own", own)
        .select("key", "set_id", "copies", "own", "earlier", "text", F.inline(pairs))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members = None, {}
        for batch in batches:
            rows: list[tuple] = []
            sets = []
            for block in text_blocks(batch.column("text")):
                hashes, bounds, _ = elements(block)
                sets += sorted_sets(hashes, bounds)
            keys = zip(*(batch.column(c).to_pylist() for c in ("key", "low", "high")), strict=True)
            values = zip(*(batch.column(c).to_pylist() for c in ("set_id", "copies", "own", "earlier")), sets, strict=True)
            for key, value in zip(keys, values, strict=True):
                if key != group:
                    rows += _links_within(members, group, threshold)
                    group, members = key, {}
                members.setdefault(value[0], value)
            yield _link_rows(rows)
        yield _link_rows(_links_within(members, group, threshold))

    unit = ["key", "low", "high"]
    together = placed.repartition(*unit).sortWithinPartitions(*unit)
    with settings(texts.sparkSession, FILTER_BEFORE_SHUFFLE):
        found = stored(map_batches(together, compare, "set_id binary, lead binary, n_linked long"), "links")
    classes = connected_components(found.select(F.col("set_id").alias("a"), F.col("lead").alias("b")))
    return (
        found.groupBy("set_id")
        .agg(F.sum("n_linked").alias("n_linked"))
        .join(classes.toDF("set_id", "class_set"), "set_id")
    )


def _links_within(members: dict[bytes, tuple], group: tuple | None, threshold: float) -> list[tuple]:
    """For each linked set of a group: its id, the least set it is joined with, and its linked copies.

    Of two different blocks, only links from one to the other count here. Links
    between sets that meet in an earlier group count there.
    """
    if len(members) < 2:
        return []
    ids, copies, own, earlier, sets = zip(*members.values(), strict=True)
    if len(members) == 2:
        apart = group[1] != group[2] and own[0] == own[1]
        if apart or not set(earlier[0]).isdisjoint(earlier[1]) or not _alike(*sets, threshold):
            return []
        return [(ids[0], ids[0], copies[1]), (ids[1], ids[0], copies[0])]
    links = similar(sets, threshold)
    if group[1] != group[2]:
        side = np.array(own)
        links &= side[:, None] != side[None, :]
    met = defaultdict(list)
    for place, keys in enumerate(earlier):
        for key in keys:
            met[key].append(place)
    for places in met.values():
        if len(places) > 1:
            links[np.ix_(places, places)] = False
    if not links.any():
        return []
    linked = links @ np.array(copies, np.int64)
    lead = _least_linked(links)
    return [(ids[i], ids[lead[i]], int(linked[i])) for i in np.flatnonzero(linked)]


def _link_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ((), (), ())
    kinds = (pa.binary(), pa.binary(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["set_id", "lead", "n_linked"])


def _alike(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``threshold`` or more."""
    total = len(a) + len(b)
    if min(len(a), len(b)) < threshold * max(len(a), len(b)) - 1e-9:
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared >= threshold * (total - shared) - 1e-9


def similar(sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the sorted sets have a Jaccard similarity of ``threshold`` or more; no set with itself."""
    n = len(sets)
    if n <= PAIRWISE_SETS:
        links = np.zeros((n, n), bool)
        for i, j in combinations(range(n), 2):
            links[i, j] = links[j, i] = _alike(sets[i], sets[j], threshold)
        return links
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    elements, owner = elements[order], owner[order]
    column = np.cumsum(np.concatenate(([0], elements[1:] != elements[:-1])))[: len(elements)]
    common = np.bincount(column)[column] > 1 if len(column) else np.empty(0, bool)
    column, owner = column[common], owner[common]
    shared = np.zeros((n, n), np.float64)
    width = 4096
    column = np.cumsum(np.concatenate(([0], column[1:] != column[:-1])))[: len(column)]
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + width + 1, width))
    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        grid = np.zeros((n, min(width, column[b - 1] - k * width + 1)), np.float32)
        grid[owner[a:b], column[a:b] - k * width] = 1
        shared += grid @ grid.T
    links = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
    np.fill_diagonal(links, False)
    return links


def _least_linked(links: np.ndarray) -> np.ndarray:
    """The smallest position that each position reaches through links."""
    lead = np.arange(len(links))
    ends = np.nonzero(links)
    while True:
        new = lead.copy()
        np.minimum.at(new, ends[0], lead[ends[1]])
        new = new[new]
        if (new == lead).all():
            return lead
        lead = new
