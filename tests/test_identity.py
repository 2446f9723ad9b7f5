"""Persons behind patient IDs, against a plain search through all links."""

from __future__ import annotations

import random

from clinicflow.operators.components import connected_components
from clinicflow.plans.identity import patient_master_index
from clinicflow.plans.silver import stg_patients
from tests.helpers import raw_table


def plain_groups(nodes, linked):
    """The smallest node that each node reaches."""
    person = {}
    for start in sorted(nodes):
        if start in person:
            continue
        found = [start]
        while found:
            node = found.pop()
            if node not in person:
                person[node] = start
                found += [other for other in nodes if other not in person and linked(node, other)]
    return person


def test_long_chains_and_stars(spark):
    rng = random.Random(2)
    chain = list(range(300))
    rng.shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((1000, i) for i in range(1001, 1400)), (2000, 2000), (None, 5), (3001, 3000), (3000, 3001)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 0 for i in range(300)} | {i: 1000 for i in range(1000, 1400)} | {3000: 3000, 3001: 3000}
    assert got == expected


def test_persons_equal_a_search_through_all_links(spark):
    rng = random.Random(6)
    rows = [
        {
            "patient_id": f"P{i:03}",
            "first_name": rng.choice(["ana", " ANA ", "bo", "éva", None]),
            "last_name": rng.choice(["li", "Li", "o-ko", None]),
            "email": rng.choice([None, " ", f"a{rng.randrange(40)}@x.example", f"A{rng.randrange(40)}@X.example"]),
            "date_of_birth": rng.choice([None, *(f"19{y}-01-01" for y in range(60, 90))]),
        }
        for i in range(150)
    ]
    patients = stg_patients(raw_table(spark, "patients", rows))
    people = {r.patient_id: r for r in patients.collect()}

    def linked(a, b):
        a, b = people[a], people[b]
        same_name = None not in (a.first_name, a.last_name) and (a.first_name, a.last_name) == (b.first_name, b.last_name)
        return a.date_of_birth is not None and a.date_of_birth == b.date_of_birth and (same_name or a.email is not None and a.email == b.email)

    expected = plain_groups(people, linked)
    sizes = {p: list(expected.values()).count(p) for p in expected.values()}
    got = [tuple(r) for r in patient_master_index(patients).collect()]
    assert sorted(got) == sorted((i, p, sizes[p]) for i, p in expected.items())
    assert 1 < max(sizes.values())
