"""Duplicates, search, ratings after a month, rival series and survival against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.catalog import Catalog
from marquee.operators.intervals import nodes_around, nodes_covering
from marquee.plans import search, series


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _close(a, b):
    """The distance if it is at most 15% of the longer text's length, else None."""
    allowed = 15 * max(len(a), len(b)) // 100
    counts_a, counts_b = Counter(a), Counter(b)
    if abs(len(a) - len(b)) > allowed or sum((counts_a - counts_b).values()) > allowed or sum((counts_b - counts_a).values()) > allowed:
        return None
    distance = _distance(a, b)
    return distance if distance <= allowed else None


def _folded(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def test_duplicate_titles(spark, folder):
    blocks = defaultdict(list)
    for t in _rows(folder, "titles"):
        if None not in (t["titleType"], t["startYear"], t["primaryTitle"]) and t["titleType"] != "tvEpisode" and _folded(t["primaryTitle"]):
            blocks[t["titleType"], t["startYear"]].append((t["tconst"], _folded(t["primaryTitle"])))
    expected = {}
    for rows in blocks.values():
        for i, (one, a) in enumerate(rows):
            for other, b in rows[:i]:
                distance = _close(a, b)
                if distance is not None:
                    expected[one] = min(expected.get(one, (999,)), (distance, other))
                    expected[other] = min(expected.get(other, (999,)), (distance, one))
    got = {r.tconst: (r.distance, r.duplicate_tconst) for r in jobs.duplicate_titles(spark, folder).collect()}
    assert len(expected) > 10 and got == expected


def test_title_search(spark, folder):
    names, shown = defaultdict(set), {}
    for t in _rows(folder, "titles"):
        shown[t["tconst"]] = t["primaryTitle"]
        names[t["tconst"]] |= {t["primaryTitle"], t["originalTitle"]} - {None}
    for a in _rows(folder, "akas"):
        if a["title"] is not None and a["titleId"] in shown:
            names[a["titleId"]].add(a["title"])
    votes = {r["tconst"]: r["numVotes"] for r in _rows(folder, "ratings")}
    letter = lambda c: unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"
    split = lambda text: "".join(c if letter(c) else " " for c in unicodedata.normalize("NFKC", text).casefold()).split()
    counts = {t: Counter(w for name in ns for w in split(name)) for t, ns in names.items()}
    counts = {t: c for t, c in counts.items() if c}
    holders = Counter(w for c in counts.values() for w in c)
    n, mean = len(counts), sum(sum(c.values()) for c in counts.values()) / len(counts)
    expected = []
    for phrase in search.PHRASES:
        found = []
        for t, c in counts.items():
            if used := [w for w in set(split(phrase)) if c[w]]:
                score = sum(
                    math.log(1 + (n - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * c[w] / (c[w] + 0.3 + 0.9 * sum(c.values()) / mean) for w in used
                )
                found.append((-round(score, 6), votes.get(t) is None, -(votes.get(t) or 0), t))
        expected += [(phrase, i, t, shown[t], -score) for i, (score, _, _, t) in enumerate(sorted(found)[:10], 1)]
    got = [tuple(r) for r in jobs.title_search(spark, folder).orderBy("phrase", "rank").collect()]
    assert [r[:4] for r in got] == [r[:4] for r in sorted(expected)]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in sorted(expected)], abs=2e-6)


def test_a_search_reads_the_index_only(spark, small_dir, scratch_root):
    index = os.path.join(scratch_root, "word-index")
    search.write_index(Catalog.from_parquet(spark, small_dir), index)
    found = search.search(spark, index, ["Lights HARBOR", "harbor lights", "nosuchword", "?!"])
    plan = found._jdf.queryExecution().toString()
    assert "PushedFilters: [In(word" in plan and "akas" not in plan and small_dir not in plan
    by_phrase = defaultdict(list)
    for row in found.orderBy("rank").collect():
        by_phrase[row.phrase].append((row.tconst, row.score))
    assert by_phrase["Lights HARBOR"] == by_phrase["harbor lights"] and len(by_phrase) == 2


def test_rating_after_30_days(spark, folder):
    rows = [r for r in _rows(folder, "rating_feed") if r["averageRating"] is not None]
    order = lambda r: (r["event_id"], r["numVotes"] is not None, r["numVotes"] or 0, r["averageRating"])
    newest, titles = max(r["computed_at"] for r in rows), defaultdict(list)
    for r in rows:
        titles[r["tconst"]].append(r)
    expected = set()
    for tconst, snapshots in titles.items():
        start = min(r["computed_at"] for r in snapshots)
        until = start + dt.timedelta(days=30)
        if until <= newest:
            first = max((r for r in snapshots if r["computed_at"] == start), key=order)
            last = max((r for r in snapshots if r["computed_at"] <= until), key=lambda r: (r["computed_at"], *order(r)))
            expected.add((tconst, start, first["averageRating"], last["computed_at"], last["averageRating"], last["numVotes"]))
    plain = lambda at: at.replace(tzinfo=None)
    got = [tuple(r) for r in jobs.rating_after_30_days(spark, folder).select(
        "tconst", F.unix_micros("first_at"), "first_rating", F.unix_micros("rated_at"), "rating", "numVotes").collect()]
    micros = lambda at: (plain(at) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    assert len(got) == len(expected) and set(got) == {(t, micros(a), r, micros(b), s, v) for t, a, r, b, s, v in expected}


def _series(folder):
    for t in _rows(folder, "titles"):
        if t["genres"] is not None and t["isAdult"] in (0, 1) and t["titleType"] in ("tvSeries", "tvMiniSeries") and t["startYear"] is not None:
            if t["endYear"] is None or t["endYear"] >= t["startYear"]:
                yield t


def test_rival_series(spark, folder):
    votes = {r["tconst"]: r["numVotes"] for r in _rows(folder, "ratings")}
    genres = defaultdict(list)
    for t in _series(folder):
        for genre in set(t["genres"].split(",")):
            genres[genre].append((t["tconst"], t["startYear"], t["endYear"] if t["endYear"] is not None else 9999))
    expected = set()
    for genre, rows in genres.items():
        for tconst, start, end in rows:
            rivals = [other for other, a, b in rows if other != tconst and a <= end and b >= start]
            rated = [(-votes[r], r) for r in rivals if votes.get(r) is not None]
            expected.add((tconst, genre, len(rivals), min(rated)[1] if rated else None))
    got = [tuple(r) for r in jobs.rival_series(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_nodes_meet_exactly_inside_an_interval(spark):
    rows = [(a, b, p) for a in range(0, 18, 1) for b in [-1, a - 1, a, a + 1, a + 6, 2**20 - 1] for p in [0, 1, 5, 8, 17, 20, 2**20 - 1]]
    table = spark.createDataFrame(rows, "a int, b int, p int")
    meet = F.size(F.array_intersect(nodes_covering(F.col("a"), F.col("b")), nodes_around(F.col("p"))))
    assert all(row.meet == (row.a <= row.p <= row.b) for row in table.select("*", meet.alias("meet")).collect())


def test_series_survival(spark, folder):
    leaving = defaultdict(list)
    for t in _series(folder):
        if t["startYear"] <= 2026:
            over = t["endYear"] is not None and t["endYear"] <= 2026
            leaving[t["titleType"]].append(((t["endYear"] if over else 2026) - t["startYear"], over))
    expected = {}
    for kind, rows in leaving.items():
        chance = 1.0
        for age in sorted({age for age, _ in rows}):
            risk, ended = sum(a >= age for a, _ in rows), sum(a == age and over for a, over in rows)
            chance *= 1 - ended / risk
            expected[kind, age] = (risk, ended, pytest.approx(chance, rel=1e-12, abs=1e-12))
    assert {(r.titleType, r.age): (r.at_risk, r.ended, r.survival) for r in jobs.series_survival(spark, folder).collect()} == expected


def test_a_running_series_never_counts_as_ended(spark):
    rows = [("a", 2020, 2022), ("b", 2020, None), ("c", 2025, None), ("d", 2020, 2030)]
    titles = spark.createDataFrame([(t, "tvSeries", 0, a, b, "Drama") for t, a, b in rows], "tconst string, titleType string, isAdult int, startYear int, endYear int, genres string")
    found = series.series_survival(Catalog.of(titles=titles)).orderBy("age").collect()
    assert [tuple(r)[1:] for r in found] == [(1, 4, 0, 1.0), (2, 3, 1, pytest.approx(2 / 3)), (6, 2, 0, pytest.approx(2 / 3))]


def test_words_of_any_script(spark):
    table = spark.createDataFrame([("ＡＢ-c'd  Straße_2 ไทย हिन्दी",)], "t string")
    assert table.select(search.words(F.col("t"))).first()[0] == re.split(" ", "ab c d strasse 2 ไทย हिन्दी")
