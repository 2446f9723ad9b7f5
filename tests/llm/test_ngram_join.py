import itertools
import re
from collections import Counter

import numpy as np
import pytest

from clinicflow.llm.components import connected_components
from clinicflow.llm.minhash import choose_bands, similar
from clinicflow.llm.ngram_join import ngram_jaccard_join
from tests.llm import corpus


def runs(text, n=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows):
    sets = [runs(r.text) for r in rows]
    links = [(i, j) for i, j in itertools.combinations(range(len(rows)), 2) if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    lead = list(range(len(rows)))
    for _ in rows:
        for i, j in links:
            lead[i] = lead[j] = min(lead[i], lead[j])
    ids = {k: [r.doc_id for r, at in zip(rows, lead, strict=True) if at == k and r.doc_id is not None] for k in lead}
    degree = Counter(itertools.chain(*links))
    return Counter((r.doc_id, min(ids[lead[i]], default=None), degree[i]) for i, r in enumerate(rows))


def test_join_finds_every_link_of_the_brute_force(spark):
    docs = corpus.documents(spark)
    found = ngram_jaccard_join(docs).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found) == brute_force(docs.collect())


def test_groups_larger_than_a_block_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("clinicflow.llm.minhash.BLOCK_SETS", 2)
    docs = corpus.documents(spark)
    found = ngram_jaccard_join(docs).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found) == brute_force(docs.collect())


def test_empty_table_has_no_rows(spark):
    assert ngram_jaccard_join(corpus.empty(spark)).count() == 0


def test_bands_reach_the_recall_at_the_threshold():
    bands, rows = choose_bands(0.8, 0.999, 96)
    assert bands * rows <= 96 and 1 - (1 - 0.8**rows) ** bands >= 0.999
    with pytest.raises(ValueError):
        choose_bands(0.1, 0.999, 5)


def test_similar_matches_set_arithmetic():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 60)).astype(np.uint64)) for _ in range(40)]
    links = similar(sets, 0.5)
    for i, j in itertools.product(range(40), repeat=2):
        a, b = set(sets[i].tolist()), set(sets[j].tolist())
        assert links[i, j] == (i != j and len(a & b) >= 0.5 * len(a | b))


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 20)] + [(5, 5), (None, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.id, r.component) for r in found) == [(i, 1) for i in range(1, 41)] + [(i, 100) for i in range(100, 120)]
