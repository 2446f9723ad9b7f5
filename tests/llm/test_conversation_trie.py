import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from clinicflow.llm import conversation_trie
from clinicflow.llm.conversation_trie import conversation_prefixes
from clinicflow.llm.double_array import DoubleArrayTrie, Sequences


def plain_nodes(turns, ids):
    """The same nodes by a dictionary of prefixes."""
    said = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in set(said) | set(ids):
        path = tuple((r, t) for _, _, r, t in sorted(said[c]))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    below = defaultdict(list)
    for path in members:
        for d in range(len(path) + 1):
            below[path[:d]].append(path)
    childless = {p for p in members if len(below[p]) == 1}
    for path, m in members.items():
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below[path] if p)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        children = sum(len(p) == len(path) + 1 for p in below[path])
        yield min(m), len(path), min(members[path[:-1]]) if path else None, len(m), children, sum(p in childless for p in below[path]), saved, digest


#: Made-up chat turns.
ROLES, SAYINGS = ["user", "assistant", None], ["hello", "yes", "no", "", None, "tell me môre"]


@pytest.mark.parametrize("shard_turns", [40, 10**6])
def test_nodes_equal_a_dictionary_of_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(4)
    turns = [(c, t, rng.choice(ROLES[:2]), rng.choice(SAYINGS[:3])) for c in range(120) for t in range(rng.randint(1, 7))]
    turns += [(c, t, "user", "hello") for c in range(200, 300) for t in range(3)]  # one common conversation
    turns += [(400, None, None, None), (400, 2, "user", "b"), (401, 1, "", ""), (401, 1, "", ""), (None, 1, "user", "x")]
    turns += [(-5, t, "user", f"{t}") for t in range(500)] + [(500, 0, "userh", "i"), (501, 0, "user", "hi")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(600,), (601,), (0,)], "conv_id long")
    got = conversation_prefixes(rows, ids).collect()
    key = lambda r: tuple(-10 if v is None else v for v in r)
    assert sorted(map(tuple, got), key=key) == sorted(plain_nodes(turns, [600, 601, 0]), key=key)


def test_no_conversations(spark):
    assert conversation_prefixes(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_double_array_finds_what_was_put_in():
    rng = np.random.default_rng(1)
    lengths = rng.integers(0, 6, 3000)
    items = np.minimum(rng.zipf(1.3, lengths.sum()), 500)
    sequences = Sequences(items, lengths)
    trie = DoubleArrayTrie(sequences, 501)
    texts = np.split(items, np.cumsum(lengths)[:-1])
    prefixes = {tuple(t[:d]) for t in texts for d in range(len(t) + 1)}
    nodes = np.concatenate(trie.by_level)
    assert len(nodes) == len(set(nodes.tolist())) == len(prefixes)
    assert trie.end < 6 * len(prefixes)
    found = {}
    for depth, (rows, reached) in enumerate(trie.walk(sequences)):
        for row, node in zip(rows.tolist(), reached.tolist()):
            assert found.setdefault(tuple(texts[row][:depth]), node) == node >= 0
    absent = Sequences(np.array([499, 498, 499, 497, 496]), np.array([5]))
    assert [r[0] for _, r in trie.walk(absent)][-1] == -1
