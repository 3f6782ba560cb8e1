"""Whole-table ranks from score offsets equal the plain single-window ranks."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.ranking import global_rank, global_row_number, top_k_per_group


def _scores(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    # Made-up ids and scores: most ids share score 1, a few have large scores; ids vary in length.
    rows = []
    for i in range(n):
        score = 1 if rnd.random() < 0.6 else rnd.randint(0, 40)
        ident = f"nm{i:07d}" if i % 7 else f"nm{i:09d}"
        rows.append((ident, score))
    return spark.createDataFrame(rows, "id string, score long")


def test_global_row_number_matches_window(spark):
    df = _scores(spark)
    got = {r.id: r.rank for r in global_row_number(df, "score", "id", prefix_len=5).collect()}
    w = Window.orderBy(F.col("score").desc(), F.col("id").asc())
    want = {r.id: r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_global_row_number_ascending(spark):
    df = _scores(spark, n=500, seed=9)
    got = {r.id: r.rank for r in global_row_number(df, "score", "id", descending=False).collect()}
    w = Window.orderBy(F.col("score").asc(), F.col("id").asc())
    want = {r.id: r.rank for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_global_rank_and_dense_rank_match_window_with_nulls(spark):
    rows = [(f"k{i}", None if i % 11 == 0 else i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "id string, score int")
    for dense, fn in ((False, F.rank), (True, F.dense_rank)):
        got = {r.id: r.rank for r in global_rank(df, "score", dense=dense).collect()}
        w = Window.orderBy(F.col("score").desc_nulls_last())
        want = {r.id: r.rank for r in df.withColumn("rank", fn().over(w)).collect()}
        assert got == want


def test_global_ranks_have_no_unpartitioned_window_over_rows(spark):
    df = _scores(spark, n=100)
    plan = global_row_number(df, "score", "id")._jdf.queryExecution().executedPlan().toString()
    # The only row-level window numbers rows within a (score, id prefix) bucket; the windows
    # without a partition run over the short tables of per-score counts.
    numbering = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert numbering and all("_bucket" in line for line in numbering)


def test_top_k_per_group_rank_keeps_ties(spark):
    rows = [("a", 10, "x1"), ("a", 10, "x2"), ("a", 9, "x3"), ("a", 8, "x4"), ("b", None, "y1"), ("b", 3, "y2")]
    df = spark.createDataFrame(rows, "g string, v int, id string")
    out = top_k_per_group(df, ["g"], [F.col("v").desc_nulls_last()], 2, "rank").collect()
    assert sorted((r.id, r.rank) for r in out) == [("x1", 1), ("x2", 1), ("y1", 2), ("y2", 1)]
    dense = top_k_per_group(df, ["g"], [F.col("v").desc_nulls_last()], 2, "dense_rank").collect()
    assert sorted(r.id for r in dense) == ["x1", "x2", "x3", "y1", "y2"]


@settings(max_examples=15, deadline=None)
@given(
    scores=st.lists(st.integers(min_value=0, max_value=4), min_size=1, max_size=60),
    partitions=st.integers(min_value=1, max_value=7),
)
def test_numbering_does_not_depend_on_partitioning(spark, scores, partitions):
    # Made-up ids; scores drawn by hypothesis, with many ties.
    rows = [(f"nm{i * 7919 % 1000:07d}{i}", s) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "id string, score long").repartition(partitions)
    got = {r.id: r.rank for r in global_row_number(df, "score", "id", prefix_len=4).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {ident: i + 1 for i, (ident, _) in enumerate(ordered)}
