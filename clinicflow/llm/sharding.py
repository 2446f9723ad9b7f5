"""Shards of near-equal size by sampled splitters, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored

#: Key ranges per shard and sampled keys per range; their product with the shards bounds the sample.
RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 16


def _range_of(key: Column, splitters: list[int], low: int = 0) -> Column:
    """Number of splitters up to ``key``, as a balanced tree of comparisons."""
    if not splitters:
        return F.lit(low)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], _range_of(key, splitters[:middle], low)).otherwise(
        _range_of(key, splitters[middle + 1 :], low + middle + 1)
    )


def shard_by_size(records: DataFrame, key: str, size: str, tie: str, shards: int) -> DataFrame:
    """Cut ``records`` in order of ``key`` into shards of near-equal total ``size``.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the
    shard). Keys and sizes are longs, ``key`` is never null and sizes are
    positive. A shard's size differs from the mean by at most one record's size.

    A sample in which each key's chance follows its records' size gives the
    quantiles at which the keys are cut into ranges. The exact size of every
    range is then summed, and ranges of more than twice the mean, such as one
    key that holds a third of all rows, are divided by a hash of ``tie``. A
    running sum within each range, and the sizes of the ranges before it, place
    every record on one scale that is cut into equal shards. Records of one key
    stay together unless a shard ends among them. Records that are equal in key,
    ``tie`` and size may swap places between runs.
    """
    records = stored(records, "sized")
    total = records.agg(F.sum(F.col(size).cast("decimal(38,0)"))).first()[0]
    if total is None:
        return records.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    ranges = shards * RANGES_PER_SHARD
    chance = F.col(size) * (ranges * SAMPLES_PER_RANGE / float(total))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key, tie), F.lit(1 << 30)) / float(1 << 30) < chance
    quantiles = [i / ranges for i in range(1, ranges)]
    cuts = records.filter(drawn).agg(F.percentile_approx(key, quantiles, 100_000)).first()[0]
    placed = records.withColumn("_range", _range_of(F.col(key), sorted(set(cuts or []))))

    sizes = placed.groupBy("_range").agg(F.sum(size).alias("bytes"))
    parts = sizes.select("_range", F.greatest(F.lit(1), F.ceil(F.col("bytes") * (ranges / float(total)) / 2)).cast("int").alias("_parts"))
    placed = stored(
        placed.join(F.broadcast(parts), "_range").withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), tie), "_parts")).drop("_parts"),
        "ranged",
    )
    order = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        placed.groupBy("_range", "_part")
        .agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
        .select(
            "_range",
            "_part",
            F.coalesce(F.sum("bytes").over(order), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("rows").over(order), F.lit(0)).alias("_rows_before"),
        )
    )
    within = Window.partitionBy("_range", "_part").orderBy(key, tie, size)
    so_far = within.rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("_bytes_before") + F.coalesce(F.sum(size).over(so_far), F.lit(0)) + F.col(size) / 2
    numbered = placed.join(F.broadcast(before), ["_range", "_part"]).select(
        *records.columns,
        F.least(F.lit(shards - 1), F.floor(middle * (shards / float(total)))).cast("int").alias("shard"),
        (F.col("_rows_before") + F.row_number().over(within)).alias("_row"),
    )
    numbered = stored(numbered, "numbered")
    first = numbered.groupBy("shard").agg(F.min("_row").alias("_first"))
    return numbered.join(F.broadcast(first), "shard").select(*records.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` shards whose sizes are near equal.

    A document's size is the length of its text in UTF-8 bytes plus 16. Documents
    are cut in the order of a hash of their text, so equal texts lie side by side
    and mostly share a shard, and each shard is a random mixture of the corpus.
    Returns ``doc_id``, ``size``, ``text_crc32``, ``law`` (``bytes``), ``shard``,
    ``slot`` and ``grown_shard`` (always null: a further shard moves all
    boundaries). A null text counts as empty; null and repeated doc_ids are
    documents like others. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
    )
    return shard_by_size(sized, "text_key", "size", "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
