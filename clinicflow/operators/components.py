"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every end of the undirected edges (``a``, ``b``).

    ``component`` is the smallest id that a chain of edges leads to. Every round links
    each node's larger neighbours, and then its smaller ones, to the smallest node
    beside it, until all nodes of a component hang on its smallest. This takes few
    rounds even for long chains. Edges and minima are checkpointed, so lineage stays
    short and Spark can split a node with very many edges at run time. Edges with a
    NULL end link nothing.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    links = edges.filter("a <> b").select(*ends).distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("next")).checkpoint()
        raised = links.join(smallest, "low").select("high", F.least("low", "next").alias("low")).distinct().checkpoint()

        smallest = raised.groupBy("high").agg(F.min("low").alias("next")).checkpoint()
        around = raised.join(smallest, "high")
        pairs = F.array(F.struct("high", F.col("next").alias("low")), F.struct(F.col("low").alias("high"), F.col("next").alias("low")))
        joined = around.select(F.inline(pairs)).filter("high <> low").distinct().checkpoint()
        if joined.exceptAll(links).isEmpty() and links.exceptAll(joined).isEmpty():
            break
        links = joined
    roots = links.select("low", "low").distinct()
    return links.union(roots).toDF("id", "component")
