import random
from itertools import combinations

import numpy as np

from clinicflow.llm.fuzzy_lines import repeated_fuzzy_lines, without_repeated_lines
from clinicflow.llm.minhash import candidate_groups, similar, sorted_sets
from tests.llm import corpus

LINE = "this line of text is long enough that one small change leaves it much the same, number "


def test_one_line_of_each_group_stays(spark):
    rows = [(3, f"{LINE}3\nown words of three", "a"), (1, f"something else entirely\n  {LINE}1  \n{LINE}1", "a"), (2, f"short\n{LINE}2\nshort", None)]
    docs = corpus.documents(spark).filter("doc_id >= 300 or doc_id is null").unionByName(spark.createDataFrame([(*r, "text", 1) for r in rows], corpus.SCHEMA))
    found = repeated_fuzzy_lines(docs)
    removed = {r.doc_id: (r.removed_lines, r.kept_in) for r in found.collect() if r.n_removed}
    assert removed == {1: ([2], [1]), 2: ([1, 2], [1, 2]), 3: ([0], [1])}
    left = without_repeated_lines(docs, found)
    texts = {r.doc_id: r.text for r in left.collect()}
    assert left.columns == docs.columns and left.count() == docs.count()
    assert texts[3] == "own words of three" and texts[2] == "short" and texts[300] is None
    assert repeated_fuzzy_lines(corpus.empty(spark)).count() == 0


def test_one_changed_character_in_an_ordinary_line_is_a_small_change(spark):
    line = "the quick brown fox jumps over the lazy dog by the old river"
    docs = spark.createDataFrame([(1, line), (2, line.replace("jumps", "jumqs")), (3, "the quick brown cat sleeps under a warm red roof all day long")], "doc_id long, text string")
    assert len(line) == 60
    assert {r.doc_id: (r.removed_lines, r.kept_in) for r in repeated_fuzzy_lines(docs).collect()} == {1: ([], []), 2: ([0], [1]), 3: ([], [])}


def test_lines_shorter_than_a_shingle_are_found_when_equal(spark):
    docs = spark.createDataFrame([(1, "Of.\n\né"), (2, " Of. \n\nOn."), (3, "é\nOf"), (4, "")], "doc_id long, text string")
    assert {r.doc_id: (r.removed_lines, r.kept_in) for r in repeated_fuzzy_lines(docs).collect()} == {1: ([], []), 2: ([0], [1]), 3: ([0], [1]), 4: ([], [])}


def test_links_are_those_of_all_pairs(spark):
    """Random lines in families of ever more changed copies, against a comparison of all pairs."""
    dice = random.Random(5)
    lines = []
    for _ in range(60):
        line = "".join(dice.choices("abcdefghij ", k=dice.randint(40, 200))).strip()
        for _ in range(8):
            lines.append(line)
            at = dice.randrange(len(line))
            line = (line[:at] + dice.choice("xyz") + line[at + 1 :]).strip()
    runs = [{line[i : i + 5] for i in range(len(line) - 4)} for line in lines]
    parent = list(range(len(lines)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(range(len(lines)), 2):
        if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            low, high = sorted((top(a), top(b)))
            parent[high] = low
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    removed = {r.doc_id for r in repeated_fuzzy_lines(docs).collect() if r.n_removed}
    wanted = {i for i in range(len(lines)) if top(i) != i}
    assert len(wanted) > 200 and removed <= wanted
    assert len(removed) >= 0.97 * len(wanted)


def test_groups_of_any_size_are_compared_alike():
    dice = np.random.default_rng(3)
    for n in range(12):
        items = [dice.integers(0, 12, dice.integers(1, 30)).astype(np.uint64) for _ in range(n)]
        sets = sorted_sets(np.concatenate([np.empty(0, np.uint64), *items]), np.cumsum([0, *map(len, items)]))
        assert [s.tolist() for s in sets] == [sorted(set(i.tolist())) for i in items]
        plain = [set(s.tolist()) for s in sets]
        wanted = [[i != j and len(a & b) >= 0.6 * len(a | b) for j, b in enumerate(plain)] for i, a in enumerate(plain)]
        assert similar(sets, 0.6).tolist() == wanted


def test_bands_are_joined_without_sorting_them(spark):
    sets = spark.createDataFrame([(1, [10, 11]), (2, [10, 12]), (3, [13, 14])], "short_id long, bands array<long>")
    groups = candidate_groups(sets)
    assert {r.short_id: [g.key for g in r.groups] for r in groups.collect()} == {1: [10], 2: [10]}
    plan = groups._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
