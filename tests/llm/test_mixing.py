import itertools
import re

import numpy as np
import pytest

from clinicflow.llm.mixing import fit_budget, mix_sources, source_targets
from tests.llm import corpus


def test_targets_share_again_what_capped_sources_leave():
    assert source_targets([100, 100, 100, 0], [5, 2, 1, 9], 450, 2) == pytest.approx([200, 500 / 3, 250 / 3, 0])
    assert source_targets([10, 10], [1, 1], 1000, 2) == [20, 20]


def test_fit_reaches_the_best_sum_of_a_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = np.unique(rng.integers(1, 40, 5))
        counts = rng.integers(1, 4, len(lengths))
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        sums = [sum(k * n for k, n in zip(lengths.tolist(), c, strict=True)) for c in itertools.product(*(range(c + 1) for c in counts))]
        taken = fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken * lengths).sum() == max(s for s in sums if s <= budget)


def test_each_source_comes_near_its_target_and_reruns_agree(spark):
    docs = corpus.documents(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect() if r.doc_id != 7}
    assert all(r.size == words[r.doc_id] for r in rows if r.doc_id in words and r.doc_id is not None)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        missing = round(own[0].target) - sum(r.taken for r in own)
        least = min(r.taken // r.size for r in own if r.size)
        assert 0 <= missing < min((r.size for r in own if r.size and r.taken == least * r.size), default=1)
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs).collect()))
    assert mix_sources(corpus.empty(spark)).count() == 0


def test_many_documents_of_one_length_are_ranked_in_parts(spark, monkeypatch):
    monkeypatch.setattr("clinicflow.llm.mixing.RANKED_ROWS", 50)
    docs = spark.range(1000).selectExpr("id as doc_id", "'three words here' as text", "if(id % 4 > 0, 'a', 'b') as source")
    rows = mix_sources(docs).collect()
    for source in "ab":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3


def test_documents_without_words_are_not_ranked(spark):
    docs = spark.range(90).selectExpr("id as doc_id", "if(id % 3 = 0, null, 'three words here') as text", "'a' as source")
    mixed = mix_sources(docs, budget=0.5)
    rows = mixed.collect()
    assert len(rows) == 90 and sum(r.taken for r in rows) == 90 and all(r.taken == 0 for r in rows if r.doc_id % 3 == 0)
    plan = mixed._jdf.queryExecution().optimizedPlan().toString()
    below_rank = plan[plan.index("row_number()") :]
    assert "(wanted#" in below_rank[: below_rank.index("Relation")]
