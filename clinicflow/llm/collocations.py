"""Collocations: phrases that stand together far more often than their parts would by chance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.phrase_counts import PhraseFilter, count_phrases
from clinicflow.llm.storage import stored

#: Copies of a single word's count, so that phrases with a common word are looked up by many tasks.
WORD_COPIES = 16
#: Groups of a language's phrases that are ranked before the language as a whole.
RANK_GROUPS = 64


def _part(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def _copy(part: Column, of: Column) -> Column:
    """Which copy of a count to look up: one by the whole phrase for single words, else the only one."""
    return F.when(F.instr(part, " ") == 0, F.pmod(F.xxhash64(of), F.lit(WORD_COPIES))).otherwise(0)


def mine_collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, absorb_percent: int = 100) -> DataFrame:
    """The ``top`` collocations of every language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z) and cut into pieces at line breaks and ``. , ; : ! ?``;
    blanks part the words. A phrase has 2 to ``max_words`` words of one piece and stands
    ``min_count`` times (``a``) or more. It is cut where its score, 1000 a n / (l r)
    rounded down, is lowest (the first such cut); ``l`` and ``r`` count the two parts
    and ``n`` all words of the language. Phrases go when a longer one has at least
    ``absorb_percent`` of their count. Ties rank by ``a``, then by the phrase's bytes.

    A null text is empty and a null lang is "und". Phrases are found length by length:
    one counts only where all its shorter parts are frequent, which loses none.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(count_phrases(texts, 1, None, min_count), "words")
    totals = stored(words.filter("phrase is null").select("lang", F.col("n").alias("total")).coalesce(1), "languages")
    levels = [words.filter("phrase is not null")]
    for k in range(2, max_words + 1):
        frequent = PhraseFilter.of(levels[-1], k - 1)
        if frequent is None:
            break
        levels.append(stored(count_phrases(texts, k, frequent, min_count).filter("phrase is not null"), f"phrases-{k}"))

    counts = reduce(DataFrame.unionByName, levels)
    phrases = counts.filter(F.instr("phrase", " ") > 0).withColumn("words", F.split("phrase", " "))
    scored = _scores(phrases, counts, totals).join(_longer(phrases), ["lang", "phrase"], "left")
    kept = scored.filter(F.col("longer").isNull() | (100 * F.col("longer") < absorb_percent * F.col("a")))
    return _ranked(kept, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _longer(phrases: DataFrame) -> DataFrame:
    """For each phrase, the largest count of those with one more word; still longer ones have no larger count."""
    size = F.size("words")
    inside = F.explode(F.array(_part(1, size - 1), _part(2, size - 1))).alias("phrase")
    return phrases.filter(size > 2).select("lang", inside, "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def _scores(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase with its lowest-scoring cut, in exact decimal arithmetic."""
    copies = F.explode(F.sequence(F.lit(0), F.when(F.instr("phrase", " ") == 0, WORD_COPIES - 1).otherwise(0)))
    lookup = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"), copies.alias("copy"))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    for side, part in (("l", _part(1, F.col("cut"))), ("r", _part(F.col("cut") + 1, F.size("words")))):
        keyed = cuts.withColumn("part", part).withColumn("copy", _copy(F.col("part"), F.col("phrase")).cast("int"))
        cuts = keyed.join(lookup, ["lang", "part", "copy"]).withColumnRenamed("count", side).drop("part", "copy")
    score = F.expr("(cast(a as decimal(16, 0)) * cast(total as decimal(17, 0)) * 1000) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    best = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")
    lowest = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(best)
    return lowest.select("lang", "phrase", "a", "n", "best.*")


def _ranked(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language; its groups are cut to as many before they meet."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    best = phrases.withColumn("group", group).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "group").orderBy(*order)))
    return best.filter(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
