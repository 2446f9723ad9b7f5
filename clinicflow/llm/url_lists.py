"""Screen web captures against dated URL lists, as the lists stood when a page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list changes into the spans of time in which an entry holds.

    ``entries`` has ``list``, ``pattern``, ``changed_at`` and ``listed`` (true: added,
    false: removed). Returns ``list``, ``pattern``, ``valid_from`` (inclusive) and ``valid_to``
    (exclusive, null while it holds). Of changes at one moment a removal counts
    last; changes with a null in any column are ignored.
    """
    order = Window.partitionBy("list", "pattern").orderBy("changed_at", F.col("listed").desc())
    return (
        entries.dropna(subset=["list", "pattern", "changed_at", "listed"])
        .select("list", F.lower("pattern").alias("pattern"), "changed_at", "listed")
        .distinct()
        .withColumn("valid_to", F.lead("changed_at").over(order))
        .filter(F.col("listed") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("changed_at"))))
        .select("list", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def url_patterns(url: Column, parts: int) -> Column:
    """All list patterns of up to ``parts`` parts that cover a URL.

    These are its host, each parent domain, and the host with each path prefix. The
    host's labels and the steps of the path are counted apart.
    """
    host = F.lower(F.regexp_extract(url, URL, 1))
    labels = F.split(host, r"\.")
    labels = F.slice(labels, F.greatest(F.lit(1), F.size(labels) - parts + 1), parts)
    steps = F.slice(F.filter(F.split(F.lower(F.regexp_extract(url, URL, 2)), "/"), lambda s: s != ""), 1, parts)
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    prefixes = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, prefixes))).otherwise(F.array().cast("array<string>"))


def screen_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """All captures, all columns, with ``on_lists``: the lists that covered the URL at its fetch time.

    ``captures`` has ``url`` and ``fetched_at``; ``entries`` is described at
    ``validity_intervals``. A pattern is a domain, which covers its subdomains, or a
    host with the first parts of a path; case doesn't matter. Captures without a
    URL, with one that has no host, or without fetch time are on no list.

    Each different URL and time is looked up once, by equality of patterns with a
    condition on the interval, so a host with a large share of the captures is an
    ordinary skewed join key that Spark can split.
    """
    intervals = validity_intervals(entries)
    longest = intervals.agg(F.max(F.greatest(F.size(F.split("pattern", r"\.")), F.size(F.split("pattern", "/"))))).first()[0]
    asked = captures.select("url", "fetched_at").distinct()
    spread = asked.select("url", "fetched_at", F.explode(url_patterns(F.col("url"), longest or 1)).alias("pattern"))
    valid = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (
        spread.join(intervals, "pattern")
        .filter(valid)
        .groupBy(F.col("url").alias("hit_url"), F.col("fetched_at").alias("hit_at"))
        .agg(F.sort_array(F.collect_set("list")).alias("hit_lists"))
    )
    return captures.join(hits, (captures["url"] == hits["hit_url"]) & (captures["fetched_at"] == hits["hit_at"]), "left").select(
        *(captures[c] for c in captures.columns if c != "on_lists"),
        F.coalesce("hit_lists", F.array().cast("array<string>")).alias("on_lists"),
    )
