"""Keep one whole row per key.

``row_number`` over the key, filtered to the first row, is planned by Spark as
a ``WindowGroupLimit``: each task first keeps only its own best row per key,
before the shuffle, so a key holding a large share of all rows (a NULL key,
a placeholder account) is collapsed map-side instead of landing whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Tasks that the copies of one key are first compared in.
COPY_PARTS = 64


def latest_first(columns: Sequence[str], keys: Sequence[str], order: Sequence[Column] = ()) -> list[Column]:
    """``order``, then every column but the ``keys`` ascending with NULLs last."""
    return [*order, *[F.col(c).asc_nulls_last() for c in columns if c not in keys]]


def mark_latest(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """All rows of ``df``, with ``_latest`` true for the one row per ``keys`` that comes first by ``ordering``.

    Copies of a key are compared in many parts first. Only the first of each part
    meet, so a key with a large share of all rows doesn't land in one task.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(COPY_PARTS))
    in_part = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*ordering))
    beaten = F.when(F.col("_rank") > 1, F.col("_part"))
    overall = F.row_number().over(Window.partitionBy(*keys, "_beaten").orderBy(*ordering))
    ranked = df.withColumn("_part", part).withColumn("_rank", in_part).withColumn("_beaten", beaten)
    latest = F.col("_beaten").isNull() & (F.col("_overall") == 1)
    return ranked.withColumn("_overall", overall).withColumn("_latest", latest).drop("_part", "_rank", "_beaten", "_overall")


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``keys``: the first by ``order``, ties broken by the other columns.

    The tie-break (every remaining column ascending, NULLs last) makes the
    survivor the same on every run and every partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*latest_first(df.columns, keys, order))
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )
