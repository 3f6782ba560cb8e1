"""Options that change what a question counts, checked against brute force in pandas."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from marquee.catalog import Catalog
from marquee.plans import people, regions, titles


@pytest.fixture(scope="module")
def frames(small_dir):
    def load(name):
        return pq.read_table(f"{small_dir}/{name}.parquet").to_pandas()

    return {n: load(n) for n in ("titles", "ratings", "akas", "principals", "crew", "people", "episodes")}


@pytest.fixture(scope="module")
def cat(spark, small_dir):
    return Catalog.from_parquet(spark, small_dir)


def _clean_titles(t):
    return t[t.genres.notna() & t.isAdult.isin([0, 1])]


def _named(p):
    return p[p.primaryProfession.notna()]


def test_runtime_per_single_genre(cat, frames):
    t = _clean_titles(frames["titles"])
    t = t[t.runtimeMinutes.notna()].assign(genres=t.genres.str.split(",")).explode("genres")
    want = t.groupby("genres").runtimeMinutes.mean().to_dict()
    got = {r.genres: r.avg_runtime for r in titles.runtime_by_genre_set(cat, split_genres=True).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-12) for k, v in want.items())


def test_actor_ranking_by_distinct_titles(cat, frames):
    p = frames["principals"]
    counts = p[p.category == "actor"].groupby("nconst").tconst.nunique().rename("movie_count").reset_index()
    named = counts.merge(_named(frames["people"])[["nconst", "primaryName"]], on="nconst")
    named = named.sort_values(["movie_count", "nconst"], ascending=[False, True]).reset_index(drop=True)
    want = [(i + 1, n, c) for i, (n, c) in enumerate(zip(named.primaryName, named.movie_count))]
    got = [tuple(r) for r in people.actor_credit_ranking(cat, distinct=True).orderBy("rank").collect()]
    assert got == want


def test_titles_by_director_includes_codirected(cat, frames):
    crew = frames["crew"]
    crew = crew[crew.directors.notna() | crew.writers.notna()]
    listed = crew.assign(d=crew.directors.str.split(",")).explode("d")
    named = _named(frames["people"])
    # Pick the name of someone who co-directs, so the option makes a difference.
    multi = listed[listed.directors.str.contains(",", na=False)].merge(named, left_on="d", right_on="nconst")
    name = multi.primaryName.iloc[0]
    matches = named[named.primaryName.str.contains(name, regex=False, na=False)]
    want = len(listed.merge(matches, left_on="d", right_on="nconst"))
    got = people.titles_by_director(cat, director_name=name, include_codirected=True)
    assert got.count() == want > people.titles_by_director(cat, director_name=name).count()


def test_director_top_genres(cat, frames):
    full = {(r.director, r.genre): r["count"] for r in people.director_genre_counts(cat).collect()}
    top = {(r.director, r.genre): r["count"] for r in people.director_genre_counts(cat, top_n=1).collect()}
    best = {}
    for (d, g), c in full.items():
        best[d] = max(best.get(d, 0), c)
    assert top == {(d, g): c for (d, g), c in full.items() if c == best[d]}


def test_most_voted_per_region_distinct(cat, frames):
    rows = regions.most_voted_per_region(cat, distinct=True).collect()
    keys = [(r.titleId, r.region) for r in rows]
    assert len(keys) == len(set(keys))
    assert set(keys) == {(r.titleId, r.region) for r in regions.most_voted_per_region(cat).collect()}


def test_writer_collaborations_distinct(cat, frames):
    crew = frames["crew"]
    crew = crew[crew.directors.notna() & crew.writers.notna()]
    rows = []
    for c in crew.itertuples():
        ds = set(c.directors.split(","))
        for w in set(c.writers.split(",")):
            rows.append((w, len(ds - {w})))
    df = pd.DataFrame(rows, columns=["writer", "n"]).groupby("writer").n.sum()
    df = df[df > 1]
    named = _named(frames["people"]).set_index("nconst").primaryName
    want = {(w, named[w], n) for w, n in df.items() if w in named.index}
    got = {tuple(r) for r in people.writer_collaborations(cat, distinct=True).collect()}
    assert got == want
