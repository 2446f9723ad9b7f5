import os

import pytest

import corpus_pipeline
from tests.llm import corpus


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary")
def test_every_stage_takes_odd_and_empty_tables(spark):
    for docs in (corpus.documents(spark), corpus.empty(spark)):
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == columns
        left = [r.doc_id for r in docs.collect()]
        assert len({i for i in left if i is not None and 100 <= i < 106}) <= 1 and not {200, 201, 300, 301, 302} & set(left)
        assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == len(left)
