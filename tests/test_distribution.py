"""Histograms match numpy.histogram; density curves match a direct sum; approximate profiles
stay within their rank and error bounds."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.catalog import Catalog
from marquee.operators.distribution import equal_width_histogram, gaussian_kde_curve
from marquee.plans import profiling, ratings, regions


def test_histogram_matches_numpy(spark):
    values = [1.0, 1.1, 1.2, 2.5, 3.3, 9.9, 10.0, 4.4, 4.4, 7.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = equal_width_histogram(df, ["x"], bins=30).orderBy("bin").collect()
    counts, edges = np.histogram([v for v in values if v is not None], bins=30)
    assert [r["count"] for r in got] == counts.tolist()
    assert sum(r["count"] for r in got) == 10
    assert got[0]["lower"] == pytest.approx(edges[0]) and got[-1]["upper"] == pytest.approx(edges[-1])


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(5, None), (5, None)], "a int, b int")
    got = equal_width_histogram(df, ["a", "b"], bins=30).collect()
    assert {r.column_name for r in got} == {"a"}
    assert len(got) == 30 and sum(r["count"] for r in got) == 2
    assert min(r.lower for r in got) == pytest.approx(4.5) and max(r.upper for r in got) == pytest.approx(5.5)


def test_density_matches_direct_sum(spark):
    xs = [1.0, 2.0, 2.0, 3.5, 7.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = sorted(gaussian_kde_curve(df, ["x"], points=200).collect(), key=lambda r: r.point)
    n, s = len(xs), float(np.std(xs, ddof=1))
    h = s * n ** (-0.2)
    grid = np.linspace(min(xs) - 3 * h, max(xs) + 3 * h, 200)
    want = [sum(math.exp(-0.5 * ((g - x) / h) ** 2) for x in xs) / (n * h * math.sqrt(2 * math.pi)) for g in grid]
    assert len(got) == 200
    assert [r.density for r in got] == pytest.approx(want, rel=1e-9)
    assert [r.x for r in got] == pytest.approx(grid.tolist(), rel=1e-12)


def test_density_skips_degenerate_columns(spark):
    df = spark.createDataFrame([(3.0, 1.0)], "a double, b double")
    assert gaussian_kde_curve(df, ["a", "b"]).count() == 0


def _ranks_ok(values, q, v, slack):
    """Is v one of the values, with some 1-based rank r of it within slack of q * n?"""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return ranks and min(abs(r - q * n) for r in ranks) <= slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_within_rank_error(spark, data_root, folder):
    small_dir = os.path.join(data_root, folder)
    cat = Catalog.from_parquet(spark, small_dir)
    rows = profiling.profile_quartiles(cat).collect()
    assert len(rows) == 15
    con = duckdb.connect()
    for r in rows:
        col = con.execute(
            f"SELECT {r.column_name} FROM read_parquet('{small_dir}/{r.table_name}.parquet') WHERE {r.column_name} IS NOT NULL"
        ).fetchall()
        values = [float(x[0]) for x in col]
        assert _ranks_ok(values, r.quantile, r.value, 0.01 * len(values)), r


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vote_quantiles_within_rank_error(spark, data_root, folder):
    small_dir = os.path.join(data_root, folder)
    cat = Catalog.from_parquet(spark, small_dir)
    rows = ratings.approx_vote_quantiles_by_type(cat).collect()
    con = duckdb.connect()
    groups = {}
    for t, v in con.execute(
        f"""SELECT t.titleType, r.numVotes FROM read_parquet('{small_dir}/titles.parquet') t
            JOIN read_parquet('{small_dir}/ratings.parquet') r USING (tconst)
            WHERE t.genres IS NOT NULL AND t.isAdult IN (0, 1)"""
    ).fetchall():
        groups.setdefault(t, [])
        if v is not None:
            groups[t].append(v)
    assert {(r.titleType, r.quantile) for r in rows} == {(t, q) for t in groups for q in (0.5, 0.9, 0.99)}
    for r in rows:
        values = groups[r.titleType]
        if not values:
            assert r.value is None
        else:
            assert _ranks_ok(values, r.quantile, r.value, 0.01 * len(values) + 1), r


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_titles_per_region_within_error(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.region: r.titles_estimate for r in regions.approx_titles_per_region(Catalog.from_parquet(spark, path)).collect()}
    exact = dict(duckdb.connect().execute(
        f"SELECT region, count(DISTINCT titleId) FROM read_parquet('{path}/akas.parquet') WHERE region IS NOT NULL GROUP BY region"
    ).fetchall())
    assert got.keys() == exact.keys()
    for region, n in exact.items():
        assert abs(got[region] - n) <= 0.05 * n + 2, region


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.integers(-50, 50).map(float), st.floats(0, 10).map(lambda x: round(x, 1))), min_size=1, max_size=60))
def test_histogram_matches_numpy_on_random_values(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = equal_width_histogram(df, ["x"], bins=30).orderBy("bin").collect()
    lo, hi = min(values), max(values)
    edges_range = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    counts, _ = np.histogram(values, bins=30, range=edges_range)
    assert [r["count"] for r in got] == counts.tolist()
