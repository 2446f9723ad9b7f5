"""The prefix trie of all conversations: which openings they share, and what caching these saves.

Conversations that begin with the same turns share the nodes of these turns. Equal
conversations are counted first, so a common one costs one row. The different ones
are sorted by their turns and cut into shards of neighbouring prefixes. Every shard
packs its turns into a double-array trie and walks it to count its nodes. Only the
upper nodes on the path between two neighbouring shards lie in more than one, and
their counts are added up over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.double_array import DoubleArrayTrie, Sequences
from clinicflow.llm.python_tasks import ship_modules
from clinicflow.llm.storage import stored

#: Turns in one shard; a longer conversation makes a larger one.
SHARD_TURNS = 250_000

NODE_SCHEMA = (
    "shard int, node long, parent long, shared_key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, path string"
)
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
ROW, BEFORE, AFTER = range(3)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's turns in order, as codes: ``conv_id``, ``path``, ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A null turn comes first;
    equal ones are ordered by role, then by a digest of the text. Null roles and texts count
    as empty, repeated rows as repeated turns. ``conversations`` may name conversations
    without turns. Rows without conv_id count for nothing. ``path`` is equal for equal
    conversations. A conversation's codes (about 20 bytes a turn) must fit one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col("turn"), role.alias("role"), code.alias("code"), F.length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("item"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    in_order = F.sort_array(F.collect_list("item"))
    paths = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["code"], t["size"])).alias("turns"))
    return paths.select("conv_id", F.concat_ws(":", F.xxhash64("turns"), F.xxhash64(F.lit(1), "turns")).alias("path"), "turns")


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """Every node of the trie over ``paths``, as ``conversation_paths`` makes them; pass a stored table.

    ``conv_id`` is the smallest conversation that starts with the node's turns and
    ``n_convs`` their number; ``parent_conv_id`` is null for the root (depth 0).
    ``n_leaves`` and ``saved_tokens`` (characters that needn't be read again, for want
    of a tokenizer) cover the whole subtree. ``path`` names the conversations that end at the node; it
    is null where none does. Without conversations there are no nodes.
    """
    different = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.any_value("turns").alias("turns"))
    size = paths.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranged = different.repartitionByRange(max(1, -(-size // SHARD_TURNS)), "turns")
    ranged = stored(ranged.withColumn("shard", F.spark_partition_id()), "conversations")

    ends = ranged.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    by_shard = Window.orderBy("shard")  # one row per shard
    ends = ends.select("shard", F.lag("last").over(by_shard).alias("before"), F.lead("first").over(by_shard).alias("after"))
    rows = ranged.withColumn("kind", F.lit(ROW))
    for kind, neighbour in ((BEFORE, "before"), (AFTER, "after")):
        found = ends.filter(F.col(neighbour).isNotNull()).select("shard", F.col(neighbour).alias("turns"), F.lit(kind).alias("kind"))
        rows = rows.unionByName(found, allowMissingColumns=True)
    ship_modules(paths.sparkSession)
    nodes = stored(rows.groupBy("shard").applyInArrow(_shard_nodes, NODE_SCHEMA), "nodes")

    shared = nodes.filter("shared_key is not null")
    totals = [F.sum(c).alias(c) for c in COUNTS]
    upper = shared.groupBy("shared_key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *totals, F.max("path").alias("path")
    )
    upper = stored(upper, "upper-nodes")
    smallest = upper.select("shared_key", F.col("conv_id").alias("merged"))
    above = shared.select("shard", F.col("node").alias("parent"), "shared_key").join(smallest, "shared_key").drop("shared_key")
    lower = nodes.filter("shared_key is null").join(above, ["shard", "parent"], "left")
    lower = lower.withColumn("parent_conv_id", F.coalesce("merged", "parent_conv_id"))
    upper = upper.join(smallest.toDF("parent_key", "parent_conv_id"), "parent_key", "left")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "path"]
    return lower.select(columns).unionByName(upper.select(columns))


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """The nodes of one shard's conversations, with its share of the counts of nodes that others hold too."""
    kind = rows.column("kind").to_numpy()
    order = np.argsort(kind, kind="stable")
    rows = rows.take(pa.array(order)).combine_chunks()
    kind = kind[order]
    turns = rows.column("turns").combine_chunks()
    turns = turns.chunk(0) if isinstance(turns, pa.ChunkedArray) else turns
    flat, lengths = turns.flatten(), np.diff(turns.offsets.to_numpy())
    coded = flat.field("code").dictionary_encode()
    items = coded.indices.to_numpy().astype(np.int64)
    sizes = np.zeros(len(coded.dictionary), np.int64)
    sizes[items] = flat.field("size").to_numpy()
    n_rows = int((kind == ROW).sum())
    own = Sequences(items[: lengths[:n_rows].sum()], lengths[:n_rows])
    trie = DoubleArrayTrie(own, len(sizes))

    slots = len(trie.check)
    copies, conv_ids = (rows.column(c).slice(0, n_rows).to_numpy() for c in ("copies", "conv_id"))
    n_convs, smallest, ends = np.zeros(slots, np.int64), np.full(slots, np.iinfo(np.int64).max), np.full(slots, -1)
    for depth, (which, nodes) in enumerate(trie.walk(own)):
        np.add.at(n_convs, nodes, copies[which])
        np.minimum.at(smallest, nodes, conv_ids[which])
        last = own.lengths[which] == depth
        ends[nodes[last]] = which[last]

    keys: dict[int, bytes] = {}
    met_before, goes_on = np.zeros(slots, bool), np.zeros(slots, bool)
    starts = np.cumsum(lengths) - lengths
    for row in range(n_rows, len(kind)):
        path = Sequences(items[starts[row] : starts[row] + lengths[row]], lengths[row : row + 1])
        digest, node = hashlib.sha256(), 0
        for depth, (_, reached) in enumerate(trie.walk(path)):
            if reached[0] < 0:
                break
            node = int(reached[0])
            if depth:
                digest.update(coded.dictionary[int(path.items[depth - 1])].as_py())
            keys[node] = digest.digest()
            met_before[node] |= kind[row] == BEFORE
            goes_on[node] |= kind[row] == AFTER and depth < len(path.items)

    nodes = np.concatenate(trie.by_level)
    depth = np.repeat(np.arange(len(trie.by_level)), [len(level) for level in trie.by_level])
    parent = trie.check
    size = np.zeros(slots, np.int64)
    size[nodes[1:]] = sizes[trie.items_of(nodes[1:])]
    counted = ~met_before
    children = np.zeros(slots, np.int64)
    np.add.at(children, parent[nodes[1:]], counted[nodes[1:]])
    has_child = np.zeros(slots, bool)
    has_child[parent[nodes[1:]]] = True
    leaves = (~has_child & ~goes_on).astype(np.int64)
    saved = (n_convs - counted) * size
    for level in reversed(trie.by_level[1:]):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])

    def key(of: np.ndarray) -> pa.Array:
        return pa.array([keys.get(n) for n in of.tolist()] if keys else [None] * len(of), pa.binary())

    above = parent[nodes]
    columns = {
        "shard": pa.array(np.full(len(nodes), rows.column("shard")[0].as_py()), pa.int32()),
        "node": nodes, "parent": above, "shared_key": key(nodes), "parent_key": pa.array([None if d == 0 else k for d, k in zip(depth.tolist(), key(above).to_pylist())], pa.binary()),
        "depth": depth, "conv_id": smallest[nodes], "parent_conv_id": pa.array(smallest[above], mask=depth == 0),
        "n_convs": n_convs[nodes], "n_children": children[nodes], "n_leaves": leaves[nodes], "saved_tokens": saved[nodes],
        "path": rows.column("path").take(pa.array(ends[nodes], mask=ends[nodes] < 0)),
    }
    return pa.table(columns)


def member_digests(paths: DataFrame) -> DataFrame:
    """For each ``path``, the SHA-256 of its conversations' decimal ids, ascending and joined by commas.

    A digest can only be taken in order. The ids are sorted and joined in ranges by many
    tasks, which a common conversation's ids are spread over, and hashed range by range.
    """
    ranged = paths.select("path", "conv_id").repartitionByRange("path", "conv_id").withColumn("part", F.spark_partition_id())
    joined = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ranged.groupBy("path", "part").agg(joined.alias("ids"))
    return parts.repartition("path").sortWithinPartitions("path", "part").select("path", "ids").mapInArrow(_digests, "path string, digest string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        done = []
        for path, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
            if path == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((current, digest.hexdigest()))
            current, digest = path, hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(current, digest.hexdigest())])


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], names=["path", "digest"])


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie with a digest of the conversations that end there (``ends_sha256``)."""
    paths = stored(conversation_paths(turns, conversations), "paths")
    nodes = prefix_nodes(paths).join(member_digests(paths), "path", "left")
    none: Column = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.select("conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce("digest", none).alias("ends_sha256"))
