"""Ranking and ordered-neighbour operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked at most ``k`` in their group (rank with gaps, ties all kept).

    Spark plans ``rank() <= k`` with a partial ``WindowGroupLimit`` before the
    shuffle, so a group holding most of the rows only ships its own top rows
    from each task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (
        df.withColumn(rank_col, F.rank().over(w).cast("long"))
        .filter(F.col(rank_col) <= k)
    )


def with_previous(
    df: DataFrame,
    value: str,
    order: Sequence[Column],
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row in ``order``; NULL for the first.

    The window has no partition, so it is meant for small ordered series such
    as one row per month.
    """
    w = Window.orderBy(*order)
    return df.withColumn(out, F.lag(F.col(value)).over(w))
