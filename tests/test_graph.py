"""Components and hop distances agree with a plain breadth-first search in Python."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.operators.graph import connected_components, distinct_memberships, hop_distances, shared_group_pairs

# Made-up (title, person) credits: two groups joined through p3, a chain p5-p6-p7-p8, a loner
# p9, a person credited twice on one title, and a NULL row.
CREDITS = [
    ("t1", "p1"), ("t1", "p2"), ("t2", "p2"), ("t2", "p3"), ("t3", "p3"), ("t3", "p4"),
    ("t4", "p5"), ("t4", "p6"), ("t5", "p6"), ("t5", "p7"), ("t6", "p7"), ("t6", "p8"),
    ("t7", "p9"), ("t7", "p9"), ("t8", None),
    ("t9", "p1"), ("t9", "p2"), ("t10", "p1"), ("t10", "p2"), ("t10", "p3"),
]


def _adjacency():
    by_title = defaultdict(set)
    for t, p in CREDITS:
        if p is not None:
            by_title[t].add(p)
    adj = defaultdict(set)
    for people in by_title.values():
        for a in people:
            adj[a] |= people - {a}
            adj.setdefault(a, set())
    return adj


def _bfs(adj, source):
    dist, queue = {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def _pairs(spark):
    return distinct_memberships(spark.createDataFrame(CREDITS, "tconst string, nconst string"), "tconst", "nconst")


def test_components_match_bfs(spark):
    adj = _adjacency()
    want = {p: min(_bfs(adj, p)) for p in adj}
    got = {r.m: r.label for r in connected_components(_pairs(spark)).collect()}
    assert got == want


def test_hop_distances_match_bfs(spark):
    adj = _adjacency()
    for source in ("p1", "p8", "p9"):
        got = {r.m: r.distance for r in hop_distances(_pairs(spark), source).collect()}
        assert got == _bfs(adj, source)
    assert hop_distances(_pairs(spark), "nobody").count() == 0


def test_shared_group_pairs(spark):
    got = {(r.a, r.b): r.shared for r in shared_group_pairs(_pairs(spark), 2).collect()}
    assert got == {("p1", "p2"): 3, ("p2", "p3"): 2}


@settings(max_examples=12, deadline=None)
@given(
    memberships=st.lists(st.tuples(st.integers(0, 12), st.integers(0, 15)), min_size=1, max_size=120),
    min_shared=st.integers(1, 4),
)
def test_shared_group_pairs_match_brute_force(spark, memberships, min_shared):
    # Made-up memberships, plus one group holding every member.
    rows = {(f"g{g:02d}", f"m{m:02d}") for g, m in memberships} | {("giant", f"m{m:02d}") for m in range(16)}
    groups = defaultdict(set)
    for g, m in rows:
        groups[m].add(g)
    want = {}
    members = sorted(groups)
    for i, a in enumerate(members):
        for b in members[i + 1:]:
            n = len(groups[a] & groups[b])
            if n >= min_shared:
                want[(a, b)] = n
    df = spark.createDataFrame(sorted(rows), "g string, m string")
    got = {(r.a, r.b): r.shared for r in shared_group_pairs(df, min_shared).collect()}
    assert got == want


def test_members_of_small_groups_meet_in_one_join(spark):
    pairs = shared_group_pairs(_pairs(spark), 2)
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1


@pytest.mark.parametrize("wide", [1, 3, 5])
@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_pairs_in_wide_and_small_groups_count_together(spark, wide, min_shared):
    rng = random.Random(wide)
    casts = {g: rng.sample(range(12), rng.choice([2, 3, 4, 8])) for g in range(25)}
    df = spark.createDataFrame([(g, m) for g, cast in casts.items() for m in cast], "g long, m long")
    want = defaultdict(list)
    for g, cast in casts.items():
        for pair in combinations(sorted(cast), 2):
            want[pair].append(g)
    got = {(r.a, r.b): (r.shared, r.groups) for r in shared_group_pairs(df, min_shared, wide, with_groups=True).collect()}
    assert got == {pair: (len(groups), groups) for pair, groups in want.items() if len(groups) >= min_shared}


@settings(max_examples=10, deadline=None)
@given(
    memberships=st.lists(st.tuples(st.integers(0, 30), st.integers(0, 40)), min_size=1, max_size=80),
    giant=st.booleans(),
)
def test_components_and_hops_match_bfs_on_random_graphs(spark, memberships, giant):
    # Made-up memberships; optionally one group holding a third of the members.
    rows = {(f"g{g:02d}", f"m{m:02d}") for g, m in memberships}
    if giant:
        rows |= {("giant", f"m{m:02d}") for m in range(0, 40, 3)}
    by_group = defaultdict(set)
    for g, m in rows:
        by_group[g].add(m)
    adj = defaultdict(set)
    for members in by_group.values():
        for a in members:
            adj[a] |= members - {a}
    df = spark.createDataFrame(sorted(rows), "g string, m string")
    got = {r.m: r.label for r in connected_components(df).collect()}
    assert got == {m: min(_bfs(adj, m)) for m in adj}
    source = min(adj)
    assert {r.m: r.distance for r in hop_distances(df, source).collect()} == _bfs(adj, source)


def test_a_long_chain_with_shuffled_ids_is_one_component(spark):
    # Made-up memberships: person i and i + 1 share title i; the ids are in random order.
    people = [f"p{i:05d}" for i in range(2000)]
    random.Random(5).shuffle(people)
    rows = [(f"t{i}", person) for i, pair in enumerate(zip(people, people[1:])) for person in pair]
    labels = connected_components(spark.createDataFrame(rows, "g string, m string"))
    assert labels.select("label").distinct().collect() == [("p00000",)]
    assert labels.count() == 2000
