"""Link ranks against a dense solution of the same equations."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from fareline.jobs import events
from fareline.operators.graph import contact_triangles, link_rank
from fareline.sources.tables import read_table


def exact_ranks(links, damping=0.85):
    nodes = sorted({n for link in links for n in link if n is not None})
    at = {n: i for i, n in enumerate(nodes)}
    follow = np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        if a is not None and b is not None:
            follow[at[b], at[a]] += 1
    sums = follow.sum(axis=0)
    follow = np.where(sums > 0, follow / np.where(sums > 0, sums, 1), 1 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - damping * follow, np.full(len(nodes), (1 - damping) / len(nodes)))
    return dict(zip(nodes, scores))


@pytest.mark.parametrize("links", [
    [(1, 2), (1, 2), (1, 3), (2, 1), (3, 3), (4, 1), (5, None), (2, 6)],
    [(n, 0) for n in range(1, 40)] + [(0, 1)],
    [(7, None)],
])
def test_ranks_solve_the_equations(spark, links):
    # Light damping keeps the number of steps small on graphs whose scores swing back and forth.
    ranks = link_rank(spark, spark.createDataFrame(links, "a long, b long"), "a", "b", damping=0.4)
    assert {r.node: r.score for r in ranks.collect()} == pytest.approx(exact_ranks(links, 0.4), rel=1e-4)


def test_no_links_give_no_ranks(spark):
    assert link_rank(spark, spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_influence_of_all_users(spark, sf_dir):
    links = [(r.userA, r.userB) for r in read_table(spark, sf_dir, "interactions").collect()]
    got = {r.user_id: r.score for r in events.influence_rank(spark, sf_dir).collect()}
    assert got == pytest.approx(exact_ranks(links), rel=1e-4)
    assert sum(got.values()) == pytest.approx(1)


def test_triangles_around_a_hub_equal_brute_force(spark):
    rng = random.Random(4)
    # Node 0 knows everyone, the others a few.
    links = [(0, i) for i in range(1, 200)] + [(rng.randint(1, 199), rng.randint(1, 199)) for _ in range(500)]
    links += [(b, a) for a, b in links[:50]] + [(5, None), (7, 7)]
    known = {}
    for a, b in links:
        if b is not None and a != b:
            known.setdefault(a, set()).add(b)
            known.setdefault(b, set()).add(a)
    expected = {}
    for node, others in known.items():
        linked = sum(b in known[a] for a, b in combinations(others, 2))
        expected[node] = (len(others), linked)
    found = contact_triangles(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert {r.node: (r.contacts, r.triangles) for r in found} == expected
    assert all(r.cohesion is None if r.contacts == 1 else 0 <= r.cohesion <= 1 for r in found)
