"""Influence, communities, recurring casts, vote surges and monthly reach against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from marquee import jobs
from marquee.operators import influence
from marquee.operators.influence import weighted_pagerank
from marquee.operators.itemsets import recurring_sets
from marquee.plans import reach
from marquee.streaming import feed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(folder, table, *columns):
    return pq.read_table(f"{folder}/{table}.parquet", columns=list(columns) or None).to_pylist()


def _casts(folder):
    casts = defaultdict(set)
    for row in _rows(folder, "principals", "tconst", "nconst"):
        casts[row["tconst"]].add(row["nconst"])
    return casts


def _pagerank(casts):
    people = sorted(set().union(*casts.values()))
    at = {person: i for i, person in enumerate(people)}
    links = np.zeros((len(people), len(people)))
    for cast in casts.values():
        for a, b in combinations(cast, 2):
            links[at[a], at[b]] += 1 / (len(cast) - 1)
            links[at[b], at[a]] += 1 / (len(cast) - 1)
    totals = links.sum(1)
    handed = np.where(totals > 0, links.T / np.where(totals > 0, totals, 1), 1 / len(people))
    exact = np.linalg.solve(np.eye(len(people)) - 0.85 * handed, np.full(len(people), 0.15 / len(people)))
    return dict(zip(people, exact))


def test_person_influence(spark, folder):
    expected = _pagerank(_casts(folder))
    got = {r.nconst: r.influence for r in jobs.person_influence(spark, folder).collect()}
    assert got == pytest.approx(expected, rel=0.008) and sum(got.values()) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("casts", [{}, {1: {1}}, {1: {1}, 2: {2}}, {1: {1, 2}, 2: {2, 3}, 3: {3, 4}, 4: {5}}, {i: {0, i} for i in range(1, 40)}])
def test_influence_in_small_networks(spark, casts):
    pairs = spark.createDataFrame([(g, m) for g, cast in casts.items() for m in cast], "g long, m long")
    got = {r.m: r.rank for r in weighted_pagerank(pairs).collect()}
    assert got == (pytest.approx(_pagerank(casts), rel=0.008) if casts else {})


def _recurring(casts, support=3):
    """All intersections of three or more casts, found by growing sets of titles."""
    found, level = {}, {frozenset(cast) for cast in casts.values() if len(cast) > 2}
    seen = set(level)
    while level:
        level = {both for one in level for cast in casts.values() if len(both := one & cast) > 2} - seen
        seen |= level
    for people in seen:
        titles = [cast for cast in casts.values() if people <= cast]
        if len(titles) >= support and frozenset.intersection(*map(frozenset, titles)) == people:
            found[tuple(sorted(people))] = len(titles)
    return found


def test_recurring_casts(spark, folder):
    casts = _casts(folder)
    got = {tuple(r.people.split(",")): (r.size, r.shared_titles) for r in jobs.recurring_casts(spark, folder).collect()}
    expected = _recurring(casts) if len(casts) < 1000 else None
    for people, (size, shared) in got.items():
        titles = [cast for cast in casts.values() if cast.issuperset(people)]
        assert size == len(people) and shared == len(titles) and set.intersection(*titles) == set(people)
    if expected is not None:
        assert {people: shared for people, (_, shared) in got.items()} == expected


def test_recurring_sets_do_not_walk_all_groups_of_a_member(spark):
    pairs = spark.createDataFrame([(g, m) for g in range(5) for m in range(4)], "g long, m long")
    assert "LeftSemi" not in recurring_sets(pairs)._jdf.queryExecution().optimizedPlan().toString()


def test_recurring_sets_of_any_size(spark):
    rng = random.Random(2)
    casts = {i: {0, *rng.sample(range(1, 9), rng.randint(1, 6))} for i in range(40)}
    casts |= {100 + i: set(range(20, 45)) | {50 + i} for i in range(4)}
    pairs = spark.createDataFrame([(g, m) for g, cast in casts.items() for m in cast], "g long, m long")
    got = {tuple(r.members): r.shared for r in recurring_sets(pairs).collect()}
    assert got == _recurring(casts) and got[tuple(range(20, 45))] == 4


def _modularity(casts, labels):
    ends = sum(len(cast) for cast in casts.values() if len(cast) > 1)
    inside, sizes = Counter(), Counter()
    for cast in casts.values():
        if len(cast) > 1:
            for label, n in Counter(labels[person] for person in cast).items():
                inside[label] += n * (n - 1) / (len(cast) - 1)
                sizes[label] += n
    return sum(inside[label] / ends - (sizes[label] / ends) ** 2 for label in sizes)


def test_communities_are_no_worse_than_components(spark, tiny_dir):
    casts = _casts(tiny_dir)
    rows = jobs.collaboration_communities(spark, tiny_dir).collect()
    found = {r.nconst: r.community for r in rows}
    whole = {r.nconst: r.component for r in jobs.collaboration_components(spark, tiny_dir).collect()}
    sizes = Counter(found.values())
    assert found.keys() == whole.keys() and all(r.size == sizes[r.community] for r in rows)
    assert all(whole[person] == whole[community] for person, community in found.items())
    assert _modularity(casts, found) >= _modularity(casts, whole)


def _days(folder):
    days = defaultdict(dict)
    for row in _rows(folder, "rating_feed", "tconst", "numVotes", "computed_at"):
        if row["numVotes"] is not None:
            day = row["computed_at"].date()
            days[row["tconst"]][day] = max(days[row["tconst"]].get(day, 0), row["numVotes"])
    return {tconst: sorted(votes.items()) for tconst, votes in days.items()}


def test_vote_surges(spark, folder):
    expected = set()
    for tconst, days in _days(folder).items():
        gains = []
        for (before, old), (day, votes) in zip(days, days[1:]):
            gain, apart, known = votes - old, (day - before).days, (before - days[0][0]).days
            if len(gains) >= 3 and gain * known > 5 * sum(map(abs, gains)) * apart and gain > 5 * apart:
                expected.add((tconst, day, votes, gain / apart, sum(map(abs, gains)) / known))
            gains.append(gain)
    for _ in range(2):
        got = [tuple(r) for r in jobs.vote_surges(spark, folder).collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_planted_jumps_and_steady_growth(spark):
    start = dt.date(2026, 1, 1)
    rows = [("steady", start + dt.timedelta(i), 100 * i) for i in range(30)]
    rows += [("jump", start + dt.timedelta(i), 10 * i + (5000 if i >= 20 else 0)) for i in range(30)]
    found = feed.vote_surges(spark.createDataFrame(rows, "tconst string, day date, votes int")).collect()
    assert [(r.tconst, r.day, r.gain_per_day, r.usual_gain) for r in found] == [("jump", start + dt.timedelta(20), 5010.0, 10.0)]


def test_monthly_reach(spark, folder):
    types = {r["tconst"]: r["titleType"] for r in _rows(folder, "titles", "tconst", "titleType")}
    active = defaultdict(lambda: defaultdict(set))
    for tconst, days in _days(folder).items():
        for (_, old), (day, votes) in zip(days, days[1:]):
            if votes > old:
                active[types.get(tconst)][day.replace(day=1)].add(tconst)
    expected = {
        (kind, first, last): len(set().union(*(titles for month, titles in months.items() if first <= month <= last)))
        for kind, months in active.items() for first in months for last in months if first <= last
    }
    got = {(r.titleType, r.first_month, r.last_month): r.titles for r in jobs.monthly_reach(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[span] - exact) <= 0.05 * exact + 2 for span, exact in expected.items())


def test_a_new_month_leaves_other_summaries_alone(spark, scratch_root):
    path = os.path.join(scratch_root, "reach")
    table = lambda rows: spark.createDataFrame([(t, k, dt.date(2026, m, 1)) for t, k, m in rows], "tconst string, titleType string, month date")
    files = lambda: {os.path.join(base, name): os.stat(os.path.join(base, name)).st_mtime_ns for base, _, names in os.walk(path) for name in names if name.startswith("part")}
    reaches = lambda: {(r.titleType, r.first_month.month, r.last_month.month): r.titles for r in reach.reach_of_spans(spark, path).collect()}
    first = [("a", "movie", 1), ("b", "movie", 1), ("a", "movie", 2), ("c", None, 2)]
    reach.update_summaries(spark, path, table(first))
    old = files()
    assert reach.update_summaries(spark, path, table(first)) == []
    assert reach.update_summaries(spark, path, table([*first, ("d", "movie", 3)])) == [dt.date(2026, 3, 1)]
    assert old.items() <= files().items()
    assert reaches()["movie", 1, 3] == 3 and reaches()[None, 2, 2] == 1
    # A month whose titles have all changed type or gone is brought up to date too.
    assert reach.update_summaries(spark, path, table([("a", "movie", 1), ("c", None, 2)])) == [dt.date(2026, m, 1) for m in (1, 2, 3)]
    assert reaches() == {("movie", 1, 1): 1, (None, 2, 2): 1}


def test_influence_rounds_reuse_kept_memberships(spark, monkeypatch):
    plans, store = [], influence._store

    def noted(df, path, *rest):
        if "/round-" in path:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, path, *rest)

    monkeypatch.setattr(influence, "_store", noted)
    credits = spark.createDataFrame([("t1", "a"), ("t1", "b"), ("t2", "b"), ("t2", "c"), ("t2", "d"), ("t3", "e")], "g string, m string")
    assert abs(sum(r["rank"] for r in influence.weighted_pagerank(credits).collect()) - 1) < 1e-3
    assert plans and all(plan.count("InMemoryTableScan") == 2 for plan in plans)
