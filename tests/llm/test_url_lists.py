import random
import re
from datetime import datetime

from clinicflow.llm.url_lists import screen_captures

DAY = lambda d: datetime(2024, 1, d)


def test_captures_meet_the_lists_of_their_fetch_time(spark):
    entries = [("spam", "Bad.example", DAY(5), True), ("spam", "bad.example", DAY(10), False), ("adult", "ok.example/x/y", DAY(1), True), ("spam", None, DAY(1), True), ("gone", "bad.example", DAY(5), True), ("gone", "bad.example", DAY(5), False)]
    captures = [("http://www.bad.example:80/a?b", DAY(d), None) for d in (4, 5, 9, 10, 9)]
    captures += [("https://u@OK.example/x/y/z", DAY(2), "k"), ("http://ok.example/x/yy", DAY(2), None), ("notbad.example", DAY(6), None), (None, DAY(6), None), ("http://bad.example", None, None)]
    lists = spark.createDataFrame(entries, "list string, pattern string, changed_at timestamp, listed boolean")
    table = spark.createDataFrame(captures, "url string, fetched_at timestamp, on_lists string")
    found = screen_captures(table, lists).collect()
    assert len(found) == len(captures)
    assert sorted((r.fetched_at.day, r.on_lists) for r in found if r.on_lists) == [(2, ["adult"]), (5, ["spam"]), (9, ["spam"]), (9, ["spam"])]
    assert screen_captures(table.limit(0), lists).count() == 0


def test_equals_a_plain_scan_of_the_lists(spark):
    rng = random.Random(3)
    host = lambda: ".".join(rng.choices(["a", "b", "www"], k=rng.randint(1, 4)))
    path = lambda k: "".join(f"/{s}" for s in rng.choices("xy", k=k))
    entries = sorted({(rng.choice("pq"), host() + path(rng.choice([0, 0, 1, 2])), DAY(rng.randint(1, 28)), rng.random() < 0.6) for _ in range(150)}, key=lambda e: (e[2], not e[3]))
    captures = [(i, f"http://{host()}{path(rng.randint(0, 4))}?q", DAY(rng.randint(1, 28))) for i in range(300)]
    captures.append((300, "http://a.b/" + "x/" * 12_000, DAY(28)))
    expected = {}
    for i, url, at in captures:
        where, steps = re.match("http://([^/?]*)([^?]*)", url).groups()
        state = {(name, pattern): listed for name, pattern, changed, listed in entries if changed <= at}
        covers = lambda p: f".{where}".endswith(f".{p}") if "/" not in p else f"{where}{steps.rstrip('/')}/".startswith(f"{p}/")
        expected[i] = sorted({name for (name, pattern), listed in state.items() if listed and covers(pattern)})
    lists = spark.createDataFrame(entries, "list string, pattern string, changed_at timestamp, listed boolean")
    found = screen_captures(spark.createDataFrame(captures, "id int, url string, fetched_at timestamp"), lists)
    assert {r.id: r.on_lists for r in found.collect()} == expected
    assert sum(map(bool, expected.values())) > 50
