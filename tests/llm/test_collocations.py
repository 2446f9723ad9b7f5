import random
import re
from collections import Counter, defaultdict

import pytest

from clinicflow.llm import phrase_counts
from clinicflow.llm.collocations import mine_collocations


def plain_collocations(docs, min_count, top, percent):
    f, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = tuple(re.findall("[^ \t]+", piece))
            n[lang or "und"] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    f[lang or "und"][words[i : i + k]] += 1
    for lang, counts in f.items():
        found = []
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        gone = {q[i:j] for q, a in phrases.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if q[i:j] != q and 100 * a >= percent * counts[q[i:j]]}
        for p, a in phrases.items():
            cuts = [(1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in gone:
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n[lang], -score


@pytest.mark.parametrize("small_trie", [False, True])
def test_equals_plain_counting(spark, monkeypatch, small_trie):
    if small_trie:
        monkeypatch.setattr(phrase_counts, "BURST_ROWS", 40)
        monkeypatch.setattr(phrase_counts, "SPILL_ROWS", 300)
        monkeypatch.setattr(phrase_counts, "BLOCK_BYTES", 2000)
    rng = random.Random(8)
    words = ["The", "of", "ÉTÉ", "été", "x" * 50, "no-break space", "a\x1cb", "über", "it's", *map(str, range(30))]
    docs = []
    for i in range(300):
        parts = rng.choices(words, [40 / (j + 1) for j in range(len(words))], k=rng.randint(0, 60))
        parts[5:5] = ["ein", "gutes neues", "Jahr"] * (i % 3)
        docs.append(("".join(p + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\v"]) for p in parts), rng.choice(["en", "en", "de", None])))
    docs += [(None, "en"), ("", "fr"), (" .. ", None), ("same words here " * 200, "fr"), ("same words here " * 200, "fr")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "text string, lang string, n string").repartition(5)
    for percent in (100, 60):
        got = mine_collocations(table, 12, top=40, absorb_percent=percent).collect()
        assert sorted(map(tuple, got)) == sorted(plain_collocations(docs, 12, 40, percent))


def test_nothing_to_find(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert mine_collocations(empty).count() == 0
    assert mine_collocations(spark.createDataFrame([("one two", "en")], "text string, lang string")).count() == 0
