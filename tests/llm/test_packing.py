import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clinicflow.llm.packing import Limits, best_fit, packed_documents, packed_sequences
from tests.llm import corpus

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made-up texts: signs that normalisation changes, joins or drops, and spelled-out special tokens.
ODD_TEXTS = ["End.Start, a.b.c 1.5,x é.f ;g", "ΣΑΣ Σ İstanbul ǅ", "é ́x 가", "a<|endoftext|>b <|startoftext|>", "it's 'tis 12½ ٣٤", "a b c\x1cd", "...'s x's''s\n\n", "﻿​  "]


def places_are_gapless(rows, limits):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= limits.tokens and len(members) <= (limits.documents or at)
        assert sum(r.length**2 for r in members) <= (limits.attention or at**2)
    return len(by_sequence)


def test_pieces_hold_the_tokenizers_own_ids(spark):
    docs = corpus.documents(spark, [(400 + i, t, "s") for i, t in enumerate(ODD_TEXTS)])
    limits = Limits(tokens=64)
    rows = packed_documents(docs, TOKENIZER, limits).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = []
    for d in docs.collect():
        ids = [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 0]
        for n, start in enumerate(range(0, len(ids), 64)):
            part = np.array(ids[start : start + 64], "<u4")
            expected.append((d.doc_id, n, start, len(part), zlib.crc32(part.tobytes())))
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted([r[:5] for r in map(tuple, rows)], key=key) == sorted(expected, key=key)
    assert places_are_gapless(rows, limits) == -(-sum(r.length for r in rows) // 64)


def test_every_limit_holds(spark):
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 60, 500)
    for limits in (Limits(100, 3), Limits(100, attention=4000), Limits(100, 4, 5000)):
        for rule in ("norm", "dot"):
            sequence, _ = best_fit(lengths, limits, rule)
            for s in range(sequence.max() + 1):
                held = lengths[sequence == s]
                assert held.sum() <= 100 and len(held) <= (limits.documents or 100) and (held**2).sum() <= (limits.attention or 10_000)
    with pytest.raises(ValueError):
        best_fit(np.array([101]), Limits(100))


def test_sequences_and_empty_table(spark):
    docs = corpus.documents(spark)
    sequences = packed_sequences(docs, TOKENIZER, Limits(tokens=128)).collect()
    ids = [np.frombuffer(s.ids, "<u4") for s in sequences]
    assert all(len(i) == s.ends[-1] <= 128 for i, s in zip(ids, sequences))
    assert sum((i == 0).sum() for i in ids) == docs.count()
    assert packed_documents(corpus.empty(spark), TOKENIZER).count() == 0
