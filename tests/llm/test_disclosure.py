import hashlib
import re
from collections import Counter

from clinicflow.llm.disclosure import find_disclosures, sanitised_texts
from tests.llm import corpus

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Made-up personal data for the test.
STRANGE = [
    "é write to a.b@c.example.org_d@e.example, @x.y a@b a@b.c@d.e",
    "1.2.3.4.5 300.1.1.1 0001.2.3.4 10.0.0.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 or 41111111111111111111111",
    "call +1 (555) 010-9999 or +12 or +49 30 1234567 8 9 0 1 2 3",
    "9" * 5000 + "@" + "a" * 5000,
    "0" * 5000 + "1.2.3.4 and 1." + "0" * 5000 + ".2.3",
]


def valid(kind, match):
    digits = re.sub(r"\D", "", match)
    if kind == "ip":
        return all(int(p.lstrip("0")[:4] or 0) < 256 for p in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain(text):
    spans = [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
    return ",".join(spans)


def test_patterns_match_as_a_plain_scan_does(spark):
    docs = corpus.documents(spark, [(2000 + i, t, "s0") for i, t in enumerate(STRANGE)])
    found = find_disclosures(docs).collect()
    assert Counter((r.doc_id, r.base_sha256) for r in found) == Counter((r.doc_id, hashlib.sha256(plain(r.text).encode()).hexdigest()) for r in docs.collect())
    assert {r.doc_id: r.spans for r in found}[2001] == plain(STRANGE[1])
    assert find_disclosures(corpus.empty(spark)).count() == 0


def test_terms_that_stand_almost_only_near_one_entity_are_found(spark):
    # Made-up names and addresses for the test.
    rows = [(i, f"note {i} from Zorblat at z@mail.example about item {i * 7}") for i in range(5)]
    rows += [(10 + i, f"the item {i} came from here") for i in range(30)]
    rows += [(50 + i, "copied text by Quibbly at q@mail.example") for i in range(5)]
    rows += [(60 + i, f"we met at gate {i}") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_disclosures(docs)
    texts = {r.doc_id: r.text for r in sanitised_texts(docs, found).collect()}
    assert "Zorblat" not in texts[0] and "[email]" in texts[0] and "item" in texts[0]
    assert texts[50] == "copied text by Quibbly at [email]" and texts[10] == rows[5][1]


def test_terms_far_from_an_entity_are_found_and_marked_everywhere(spark):
    # Made-up names and addresses for the test.
    body = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    rows = [(i, f"Zorblat wrote\n{body(i)}\nZorblat again\nreply to z@mail.example") for i in range(4)]
    rows += [(10 + i, f"she wrote again to reply {i}") for i in range(20)] + [(40, "é then Zorblat, left")]
    rows += [(50 + i, f"Quibbly {body(99)} {body(98)} q@mail.example copy{i}") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in sanitised_texts(docs, find_disclosures(docs)).collect()}
    assert texts[0] == f" wrote\n{body(0)}\n again\nreply to [email]"
    assert texts[40] == "é then , left" and texts[10] == rows[4][1]
    assert texts[51] == rows[26][1].replace("q@mail.example", "[email]")
