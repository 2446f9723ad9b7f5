"""Single-key equi-joins used by the models.

All joins match on equal non-NULL keys. Spark chooses between broadcast and
shuffle joins by the measured size in bytes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: A key with more than this share of the rows is heavy; there can't be more than a hundred such keys.
HEAVY_SHARE = 0.01
#: Tasks that a heavy key's rows are spread over in a join.
HEAVY_PARTS = 64


def heavy_keys(df: DataFrame, key: Column | str, share: float = HEAVY_SHARE) -> list[str]:
    """The non-NULL keys that hold more than about ``share`` of the rows, found in one pass over ``key``.

    Counts come from a sketch of bounded size, whose error is far below ``share``.
    """
    value = F.col(key) if isinstance(key, str) else key
    counted = df.select(value.cast("string").alias("_key")).filter("_key is not null")
    row = counted.agg(F.expr(f"approx_top_k(_key, {round(1 / share)}, {round(100 / share)})").alias("top"), F.count("*").alias("n")).first()
    return sorted(item["item"] for item in row.top or [] if item["count"] > share * row.n)


def drop_orphans(child: DataFrame, parent: DataFrame, key: str, heavy: Sequence[str] = ()) -> DataFrame:
    """Child rows whose ``key`` exists in ``parent``; only child columns are kept.

    A semi join: each child row appears at most once whatever the parent holds,
    so it equals an inner join against a parent with unique keys. Rows of the
    ``heavy`` keys, as ``heavy_keys`` finds them, are dealt to many tasks, each with
    its own copy of the key, when the parent is too large to broadcast.
    """
    child, parent, keys = spread_heavy_keys(child, parent.select(key), key, heavy)
    return child.join(parent, keys, "left_semi").drop("_part")


def spread_heavy_keys(
    child: DataFrame, parent: DataFrame, key: str, heavy: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides of an equi-join on ``key`` and its columns, with heavy keys cut into parts (``_part``).

    A child row lies in one part, a parent row of a heavy key in all of them.
    """
    if not heavy:
        return child, parent, [key]
    is_heavy = F.col(key).isin(list(heavy))
    part = F.when(is_heavy, F.pmod(F.xxhash64(*child.columns), F.lit(HEAVY_PARTS)).cast("int")).otherwise(0)
    copies = F.explode(F.sequence(F.lit(0), F.when(is_heavy, HEAVY_PARTS - 1).otherwise(0)))
    return child.withColumn("_part", part), parent.withColumn("_part", copies), [key, "_part"]


def lookup_join(fact: DataFrame, lookup: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``fact`` to a ``lookup`` on ``key``; Spark broadcasts a lookup below its byte threshold.

    Duplicate lookup keys repeat the fact row, as a plain join does.
    """
    return fact.join(lookup, on=key, how=how)


def join_rollup_zero_fill(
    dim: DataFrame,
    totals: DataFrame,
    key: str,
    zero_fill: Mapping[str, Column],
) -> DataFrame:
    """Left-join per-key ``totals`` onto ``dim``; columns in ``zero_fill`` default when unmatched.

    Other total columns (such as first and last times) stay NULL for keys
    without totals.
    """
    joined = dim.join(totals, on=key, how="left")
    return joined.withColumns(
        {name: F.coalesce(F.col(name), default) for name, default in zero_fill.items()}
    )


def missing_parent(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    include_null: bool = False,
) -> DataFrame:
    """Child rows whose key matches no parent key; NULL keys only when ``include_null``."""
    parent_keys = parent.select(F.col(parent_key).alias("_parent_key")).filter(
        F.col("_parent_key").isNotNull()
    )
    cond = F.col(child_key) == F.col("_parent_key")
    orphans = child.join(parent_keys, cond, "left_anti")
    if not include_null:
        orphans = orphans.filter(F.col(child_key).isNotNull())
    return orphans

