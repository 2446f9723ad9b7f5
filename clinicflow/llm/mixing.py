"""Mix sources to target weights, with whole documents that fill each budget exactly where they can."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.python_tasks import ship_modules
from clinicflow.llm.storage import stored

#: Words of a budget that are left to the knapsack after the proportional part.
KNAPSACK_WORDS = 1 << 15
#: Documents of one source and length that are ranked within one task.
RANKED_ROWS = 10_000


def source_targets(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Share ``budget`` by weight; no target exceeds ``most`` times its source's size.

    What a capped source can't take is shared again among the others.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    left = min(budget, most * sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        capped = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in capped or open_:
            targets[i] = most * sizes[i] if capped else unit * weights[i]
        left -= sum(targets[i] for i in capped)
        open_ = [i for i in open_ if i not in set(capped)] if capped else []
    return targets


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget`` from below.

    Most of the budget is taken in proportion from all lengths. A bounded
    knapsack over the documents that are left then fills the rest; its table is
    as long as that rest, which stays near ``KNAPSACK_WORDS`` plus one document.
    """
    order = np.argsort(-lengths)
    total = int((lengths * counts).sum())
    taken = np.zeros(len(lengths), np.int64)
    even = max(0, budget - KNAPSACK_WORDS)
    seen = words = 0
    for i in order:
        seen += int(lengths[i] * counts[i])
        taken[i] = min(int(counts[i]), max(0, int((even * seen // max(1, total) - words) // lengths[i])))
        words += int(taken[i] * lengths[i])
    rest = budget - words
    reached = np.full(rest + 1, -1, np.int64)
    reached[0] = 0
    items = [(-1, 0, 0)]
    for i in order[::-1]:
        free, batch = int(counts[i] - taken[i]), 1
        while free > 0 and reached[rest] < 0:
            batch = min(batch, free)
            weight = int(lengths[i]) * batch
            if weight > rest:
                break
            new = (reached[:-weight] >= 0) & (reached[weight:] < 0)
            reached[weight:][new] = len(items)
            items.append((int(i), batch, weight))
            free, batch = free - batch, batch * 2
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        i, batch, weight = items[reached[at]]
        taken[i] += batch
        at -= weight
    return taken


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """One row per document with the number of its words that the mix takes.

    A document's size is its number of words. Sources in code point order, null
    last, take ``weights`` in turn and share ``budget`` times all words; no source
    and no document is taken more than ``most`` times (a whole number).

    A target is met by whole rounds over the source and, for the rest, by some of
    its documents: documents are counted by exact length, a bounded knapsack
    chooses how many of each length fit the rest, and of equal lengths those
    with the smallest seeded hash of their doc_id are taken. Equal input gives
    equal output; rows that repeat doc_id and size may swap places.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of the source), ``taken``
    (words), ``source`` and ``row_key`` (``xxhash64`` of doc_id and text). Null and empty texts have size 0. The list of sources,
    each with a weight, is held by the driver; documents never are. Other
    columns are ignored.
    """
    ship_modules(docs.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / float(1 << 52)
    sized = stored(docs.select("doc_id", "source", words.alias("size"), place.alias("place"), F.xxhash64("doc_id", "text").alias("row_key")), "sized")
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], budget * sum(sizes), most)
    rounds = [int(t // s) if s else 0 for t, s in zip(targets, sizes, strict=True)]
    rests = [round(t - n * s) for t, n, s in zip(targets, rounds, sizes, strict=True)]
    sources = sized.sparkSession.createDataFrame(
        [(i, r["source"], s, float(t), n) for i, (r, s, t, n) in enumerate(zip(found, sizes, targets, rounds, strict=True))],
        "source_no int, at_source string, source_size long, target double, rounds int",
    )
    numbered = sized.join(sources, sized["source"].eqNullSafe(sources["at_source"])).drop("at_source")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = pa.Table.from_batches(list(batches))
        number = lengths.column("source_no")[0].as_py()
        size, count = (lengths.column(c).to_numpy() for c in ("size", "documents"))
        order = np.argsort(size)
        wanted = np.empty(len(size), np.int64)
        wanted[order] = fit_budget(size[order], count[order], rests[number])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(size), number, np.int32)), pa.array(size), pa.array(count), pa.array(wanted)],
            names=["source_no", "size", "documents", "wanted"],
        )

    lengths = numbered.filter("size > 0").groupBy("source_no", "size").agg(F.count("*").alias("documents"))
    chosen = lengths.groupBy("source_no").applyInArrow(fit, "source_no int, size long, documents long, wanted long")
    parts = F.ceil(F.col("documents") / RANKED_ROWS)
    placed = stored(
        numbered.join(chosen, ["source_no", "size"], "left").withColumn("part", F.coalesce(F.floor(F.col("place") * parts), F.lit(0))),
        "lengths",
    )
    earlier = Window.partitionBy("source_no", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.filter("wanted > 0")
        .groupBy("source_no", "size", "part")
        .agg(F.count("*").alias("n"))
        .select("source_no", "size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    rank = F.row_number().over(Window.partitionBy("source_no", "size", "part").orderBy("place", "doc_id"))
    ranked = placed.filter("wanted > 0").withColumn("rank", rank).join(before, ["source_no", "size", "part"])
    return (
        ranked.withColumn("more", (F.col("rank") + F.col("before") <= F.col("wanted")).cast("int"))
        .unionByName(placed.filter("wanted is null or wanted = 0").withColumn("more", F.lit(0)), allowMissingColumns=True)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * (F.col("rounds") + F.col("more"))).alias("taken"),
            "source",
            "row_key",
        )
    )
