"""Distributed union-find: connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with edges (``a``, ``b``), as (``id``, ``component``).

    ``component`` is the smallest id of the component. Ids may have any sortable
    type. Edges with a null end and loops count for nothing; nodes without an
    edge are absent.

    Every node points to smaller nodes. A round first points each node's larger
    neighbours to the smallest node that it points to itself, then all that a
    node points to, and the node, to the smallest of them. Trees flatten into
    stars in about log(n) rounds, and the edges never outnumber the first ones
    by much. Aggregations combine before the shuffle and the joins are plain
    equality joins, so Spark can split a hot node. Every round's edges are
    written to the shared folder, which keeps the lineage short.
    """
    links = edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = stored(links.distinct(), "components")
    state = None
    while (now := _fingerprint(links)) != state:
        state = now
        upper = _smallest_root(links).withColumnRenamed("node", "root")
        links = links.join(upper, "root", "left").select("node", F.coalesce("least", "root").alias("root")).distinct()
        both = links.join(_smallest_root(links), "node")
        pairs = F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))
        links = stored(both.select(F.inline(pairs)).filter("node <> root").distinct(), "components")
    roots = links.select(F.col("root").alias("id"), F.col("root").alias("component")).distinct()
    return links.toDF("id", "component").unionByName(roots)


def _smallest_root(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _fingerprint(links: DataFrame) -> tuple:
    """Changes whenever the set of edges does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
