"""Title documents, similar titles, quarantine and previews against brute force over the stored tables."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.catalog import Catalog
from marquee.plans import quarantine, report, similar


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _by_ordering(rows):
    once = {tuple(r.items()): r for r in rows}.values()
    return sorted(once, key=lambda r: int(r["ordering"]))


def test_title_documents(spark, folder):
    names = {p["nconst"]: p["primaryName"] for p in _rows(folder, "people")}
    ratings = {r["tconst"]: r for r in _rows(folder, "ratings")}
    crew = {r["tconst"]: r for r in _rows(folder, "crew")}
    episodes = {r["tconst"]: r for r in _rows(folder, "episodes")}
    titles = {r["tconst"]: r for r in _rows(folder, "titles")}
    cast, akas = defaultdict(list), defaultdict(list)
    for r in _rows(folder, "principals"):
        if r["category"] in ("actor", "actress", "self"):
            cast[r["tconst"]].append(r)
    for r in _rows(folder, "akas"):
        akas[r["titleId"]].append(r)
    got = {r.tconst: r.asDict(recursive=True) for r in jobs.title_documents(spark, folder).collect()}
    assert got.keys() == titles.keys()
    for tconst, title in titles.items():
        doc, rating, episode = got[tconst], ratings.get(tconst, {}), episodes.get(tconst)
        assert doc["genres"] == (title["genres"].split(",") if title["genres"] is not None else [])
        assert (doc["averageRating"], doc["numVotes"]) == (rating.get("averageRating"), rating.get("numVotes"))
        for role in ("directors", "writers"):
            listed = crew.get(tconst, {}).get(role)
            ids = dict.fromkeys(listed.split(",")) if listed is not None else []
            assert doc[role] == [{"nconst": i, "name": names.get(i)} for i in ids]
        assert doc["cast"] == [
            {"nconst": r["nconst"], "name": names.get(r["nconst"]), "characters": r["characters"]} for r in _by_ordering(cast[tconst])
        ]
        assert doc["akas"] == [{c: r[c] for c in ("title", "region", "language")} for r in _by_ordering(akas[tconst])]
        assert doc["episode"] == (episode and {
            "parentTconst": episode["parentTconst"], "seriesTitle": titles.get(episode["parentTconst"], {}).get("primaryTitle"),
            "seasonNumber": episode["seasonNumber"], "episodeNumber": episode["episodeNumber"],
        })


def test_similar_titles(spark, folder):
    titles = {t["tconst"] for t in _rows(folder, "titles") if t["genres"] is not None and t["isAdult"] in (0, 1)}
    people = defaultdict(set)
    for r in _rows(folder, "principals"):
        people[r["nconst"]].add(r["tconst"])
    for r in _rows(folder, "crew"):
        for person in ",".join(filter(None, (r["directors"], r["writers"]))).split(","):
            people[person].add(r["tconst"])
    true = defaultdict(lambda: defaultdict(float))
    for person, made in people.items():
        made &= titles
        for a in made if person else ():
            for b in made - {a}:
                true[a][b] += 1 / len(made)
    got = defaultdict(list)
    for r in jobs.similar_titles(spark, folder).orderBy("tconst", "rank").collect():
        got[r.tconst].append(r)
    assert got.keys() <= true.keys()
    for tconst, known in true.items():
        rows = got[tconst]
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        listed = {r.similar_tconst: r.similarity for r in rows}
        assert len(listed) == len(rows) and list(listed.values()) == sorted(listed.values(), reverse=True)
        assert all(-1e-9 <= known[other] - value <= 0.01 + 1e-9 for other, value in listed.items())
        lowest = min(listed.values()) if len(rows) == 10 else 0
        assert all(value <= lowest + 0.01 + 1e-9 for other, value in known.items() if other not in listed)


def test_quarantine(spark, folder, tmp_path):
    cat = Catalog.from_parquet(spark, folder)
    got = {tuple(r) for r in quarantine.quarantine_bad_rows(cat, str(tmp_path)).collect()}
    year, number = re.compile("[0-9]{4}"), re.compile("[0-9]+")
    want = set()
    for r in _rows(folder, "people"):
        born, died = r["birthYear"], r["deathYear"]
        if born is not None and not year.fullmatch(born):
            want.add(("people", r["nconst"], "birthYear", born))
        if died is not None and (not year.fullmatch(died) or born and year.fullmatch(born) and died < born):
            want.add(("people", r["nconst"], "deathYear", died))
    for r in _rows(folder, "episodes"):
        want |= {("episodes", r["tconst"], c, r[c]) for c in ("seasonNumber", "episodeNumber") if r[c] is not None and not number.fullmatch(r[c])}
    for r in _rows(folder, "titles"):
        if r["isAdult"] not in (0, 1, None):
            want.add(("titles", r["tconst"], "isAdult", str(r["isAdult"])))
        if None not in (r["endYear"], r["startYear"]) and r["endYear"] < r["startYear"]:
            want.add(("titles", r["tconst"], "endYear", str(r["endYear"])))
        if r["runtimeMinutes"] is not None and r["runtimeMinutes"] < 1:
            want.add(("titles", r["tconst"], "runtimeMinutes", str(r["runtimeMinutes"])))
    want |= {("ratings", r["tconst"], "numVotes", str(r["numVotes"])) for r in _rows(folder, "ratings") if r["numVotes"] is not None and r["numVotes"] < 1}
    assert got == want
    for name in quarantine.rules():
        accepted = spark.read.parquet(f"{tmp_path}/accepted/{name}")
        assert accepted.columns == cat.table(name).columns
        assert accepted.count() + len({g[1] for g in got if g[0] == name}) == cat.table(name).count()


def test_previews(spark, folder):
    rows = jobs.report_previews(spark, folder).collect()
    shown = defaultdict(list)
    for r in rows:
        shown[r.stage, r.section].append(r)
    assert {s for stage, s in shown if stage == "raw"} == {"titles", "ratings", "akas", "principals", "crew", "people", "episodes"}
    for (stage, section), part in shown.items():
        assert [r.row_number for r in part] == list(range(1, min(part[0].total_rows, 10 if stage == "answer" else 5) + 1))
        if stage == "raw":
            assert part[0].total_rows == pq.read_metadata(f"{folder}/{section}.parquet").num_rows


def test_similar_titles_never_shuffle_pairs(spark, folder):
    plan = jobs.similar_titles(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(\w+#\d+, \w+#\d+", plan)


def test_partners_add_up_across_batches():
    def batch(numbers, weights, others):
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(weights), pa.array(others, pa.list_(pa.int32()))], ["number", "weight", "others"])

    batches = [batch([0, 1], [0.5, 0.5], [[0, 2], [3, 1, 2]]), batch([1], [0.25], [[1, 2]]), batch([1, 4], [0.125, 1.0], [[1, 3], [4]])]
    rows = [tuple(r.values()) for found in similar._best_partners(1)(iter(batches)) for r in found.to_pylist()]
    assert rows == [(0, 1, 2, 0.5), (1, 1, 2, 0.75)]


def test_previews_compute_an_answer_once(spark, data_root, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def noted(_):
        seen.add(1)
        return True

    monkeypatch.setattr(report, "QUESTIONS", {"numbers": lambda cat: spark.range(0, 20, 1, 1).where(noted("id"))})
    rows = report.report_previews(Catalog.from_parquet(spark, f"{data_root}/sf0.001")).where("stage = 'answer'").collect()
    assert [(r.row_number, r.total_rows) for r in rows] == [(i, 20) for i in range(1, 11)]
    assert seen.value == 20
