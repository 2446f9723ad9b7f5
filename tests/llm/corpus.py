"""Small corpora that the tests build: invented words, copies, near copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, size string, `key` int"


def sentence(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices(["ba", "ri", "to", "né", "ku", "sha"], k=rng.randint(1, 4))) for _ in range(words)]


def documents(spark, more=()):
    """Thirty texts with exact and near copies, then null, empty, repeated and id-less rows.

    Two columns have names that the operators use themselves.
    """
    rng = random.Random(5)
    rows = []
    for i in range(30):
        words = sentence(rng, rng.randint(3, 120))
        rows.append((i, " ".join(words).replace(" ba", "\nba"), f"s{i % 3}"))
    long = sentence(rng, 200)
    for i in range(100, 106):
        changed = long.copy()
        changed[i - 100 + 90] = f"changed{i}"
        rows.append((i, " ".join(changed), "s0"))
    rows += [(200, rows[0][1], "s1"), (201, rows[0][1].replace(" ", "\t "), None), (7, rows[7][1], "s1"), (7, "another text of number seven", "s2")]
    rows += [(300, None, "s0"), (301, "", None), (302, " \n\t ", "s1"), (None, "no number at all here", "s1"), (None, None, None)]
    rows += [(303, "x" * 60_000, "s2"), (304, "one two", "s2")]
    return spark.createDataFrame([(*r, "text", 1) for r in [*rows, *more]], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
