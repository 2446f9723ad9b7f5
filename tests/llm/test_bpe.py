import os
import random

import pytest
from tokenizers import Tokenizer

from clinicflow.llm.bpe import decode_texts, encode_texts, tokenized_documents
from tests.llm import corpus

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def strange_texts():
    rng = random.Random(2)
    signs = [chr(c) for c in [*range(0x250), 0x1680, 0x2003, 0x2028, 0x3000, 0x200B, 0x1F600, 0x4E2D, 0x661, 0x2160, 0x300]]
    pool = signs + [" "] * 60 + ["<|endoftext|>", "aaaa", "'s", "'ll", "  ", "\n\n", "the"] * 8
    return ["".join(rng.choices(pool, k=rng.randint(1, 80))) for _ in range(500)]


@pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")
def test_ids_and_decoded_texts_equal_the_tokenizer_library(spark):
    # Words whose letters alternate so that sums over powers of any base are equal modulo 2**64.
    parity = [bin(i).count("1") % 2 for i in range(4096)]
    words = ["".join("ab"[p ^ flip] for p in parity) for flip in (0, 1)]
    docs = corpus.documents(spark, [(1000 + i, t, None) for i, t in enumerate([*strange_texts(), *words, " ".join(words)])])
    library = Tokenizer.from_file(PATH)
    expected = sorted((r.doc_id or -1, library.encode(r.text or "", add_special_tokens=False).ids, r.text or "") for r in docs.collect())
    decoded = decode_texts(encode_texts(docs, PATH), PATH).collect()
    ids = lambda data: [int.from_bytes(data[i : i + 4], "little") for i in range(0, len(data), 4)]
    assert sorted((r.doc_id or -1, ids(r.ids), r.text) for r in decoded) == expected
    assert tokenized_documents(corpus.empty(spark), PATH).count() == 0
