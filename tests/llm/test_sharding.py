from collections import defaultdict

from clinicflow.llm.sharding import shard_documents
from tests.llm import corpus


def check(rows, shards):
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    largest = max(r.size for r in rows)
    mean = sum(r.size for r in rows) / shards
    for members in by_shard.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert abs(sum(r.size for r in members) - mean) <= largest


def test_shards_are_near_equal_and_slots_have_no_gaps(spark):
    docs = corpus.documents(spark)
    rows = shard_documents(docs, 4).collect()
    assert len(rows) == docs.count() and {r.size for r in rows if r.doc_id == 300} == {16}
    check(rows, 4)
    assert shard_documents(corpus.empty(spark), 4).count() == 0


def test_one_text_with_most_rows_is_divided(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 > 0, 'the same text', concat('text ', id)) as text")
    check(shard_documents(docs, 8).collect(), 8)
