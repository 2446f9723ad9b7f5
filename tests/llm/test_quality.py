import random
import re
from collections import Counter

from clinicflow.llm.quality import quality_verdicts, without_host_lines
from tests.llm import corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words, seen, repeated = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_measures_equal_a_plain_count(spark):
    docs = corpus.documents(spark, [(900, "a b c d e f a b c d e x # <b>\nsame\nsame \nsame\n\n", "s0")])
    found = quality_verdicts(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == Counter(
        (r.doc_id, *measures(r.text)) for r in docs.collect()
    )
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert quality_verdicts(corpus.empty(spark)).count() == 0


def test_documents_of_boilerplate_go_and_one_near_copy_stays(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(120))
    notice = "all rights are reserved and this notice must stay in place"
    menu = "home news sport weather contact about terms privacy help search"
    rows = [(i, f"{notice}\n{own(i)}\n{menu}", "host") for i in range(40)]
    rows += [(100, f"{notice}\n{menu}\nbye", "host"), (101, f"{notice}\n{menu}\nbye", "other host")]
    copied = [own(1000), own(1001), own(1002)]
    rows += [(200 + i, "\n".join([*copied, f"copy number {i}"]), "host") for i in range(40)]
    found = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert sorted(i for i, r in found.items() if not r.kept) == [100, *range(201, 240)]
    assert sorted(found[3].removed_lines) == [0, 2] and not found[101].removed_lines and not found[200].removed_lines


def test_boilerplate_goes_from_hosts_whose_pages_are_mostly_boilerplate(spark):
    notice = "all rights are reserved and this notice must stay in place"
    menu = "home news sport weather contact about terms privacy help search"
    rows = []
    for own in (21, 6):
        rows += [(1000 * own + i, f"{notice}\n{' '.join(f'w{i}x{k}' for k in range(own))}\n{menu}", f"host {own}") for i in range(40)]
        rows.append((1000 * own + 100, f"{notice}\n{menu}\nbye", f"host {own}"))
    found = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert sorted(i for i, r in found.items() if not r.kept) == [6100, 21100]
    assert sorted(found[21003].removed_lines) == sorted(found[6003].removed_lines) == [0, 2]


def test_removed_lines_are_taken_out_of_the_texts(spark):
    docs = spark.createDataFrame([(1, "menu\nown words\nmenu", "a"), (2, "menu\nown words\nmenu", None), (3, None, "a")], "doc_id long, text string, source string")
    lines = "if(doc_id = 1, array(0, 2), cast(array() as array<int>)) as removed_lines"
    left = without_host_lines(docs, docs.selectExpr("xxhash64(source, text) as text_key", lines))
    assert left.columns == docs.columns and {r.doc_id: r.text for r in left.collect()} == {1: "own words", 2: "menu\nown words\nmenu", 3: None}


def test_less_own_text_never_saves_a_page(spark):
    menu = " ".join(f"m{k}" for k in range(100))
    rows = [(1000 * own + i, f"{menu}\n{' '.join(f'w{i}x{k}' for k in range(own))}", f"host {own}") for own in (2, 5, 8, 10, 14, 20, 30) for i in range(40)]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    kept = Counter(r.doc_id // 1000 for r in found if r.kept)
    assert kept == {2: 1, 5: 1, 8: 1, 10: 1, 14: 1, 20: 1, 30: 40}


def test_removed_lines_equal_a_plain_count(spark):
    rng = random.Random(9)
    pool = [" ".join(corpus.sentence(rng, rng.randint(1, 6))) for _ in range(25)]
    rows = [(i, "\n".join(rng.choices([*pool, "", f"own {i}"], k=rng.randint(0, 7))), rng.choice(["a", "a", "b", None])) for i in range(400)]
    rows += [(500, rows[3][1], rows[3][2]), (501, None, "a"), (501, rows[4][1], "b")]
    documents = {}
    for i, text, host in sorted(rows, key=lambda r: r[0]):
        documents.setdefault((host, text), i)
    holding = {}
    for (host, text), _ in documents.items():
        for line in {" ".join(WORD.findall(part)) for part in (text or "").split("\n")} - {""}:
            holding.setdefault((host, line), []).append(text)
    hosts = Counter(host for host, _ in documents)
    expected = Counter()
    for i, text, host in rows:
        gone = [
            n for n, part in enumerate((text or "").split("\n"))
            if (held := holding.get((host, " ".join(WORD.findall(part))))) and len(held) > max(9, 0.1 * hosts[host]) and held[0] != text
        ]
        expected[(i, tuple(gone))] += 1
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.1).collect()
    assert Counter((r.doc_id, tuple(sorted(r.removed_lines))) for r in found) == expected
    assert sum(len(gone) for _, gone in expected) > 100
