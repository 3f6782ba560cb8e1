"""Plan shape: questions build without running jobs, use no Python UDF or cartesian product,
read only the columns they need, and rank whole tables without one-partition windows over rows."""

from __future__ import annotations

import pytest

from marquee import jobs
from marquee.catalog import Catalog
from marquee.plans.report import QUESTIONS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", list(QUESTIONS))
def test_question_plan_shape(spark, small_dir, name):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    df = QUESTIONS[name](Catalog.from_parquet(spark, small_dir))
    assert set(tracker.getJobIdsForGroup(None)) == before, "building the question ran a job"
    plan = _plan(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(jobs.movies_of_year(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "ReadSchema: struct<titleType:string,primaryTitle:string,isAdult:int,startYear:int,runtimeMinutes:int,genres:string>" in plan
    assert "EqualTo(titleType,movie)" in plan and "EqualTo(startYear,2020)" in plan


@pytest.mark.parametrize("name", ["actor_credit_ranking", "actor_episode_ranking"])
def test_whole_table_ranks_avoid_single_partition_windows_over_rows(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for line in plan.splitlines():
        if "Window [" in line and "row_number()" in line:
            assert "_bucket" in line, line


def test_loading_tables_runs_no_job(spark, tiny_dir, scratch_root):
    import os

    from marquee.catalog import CATALOG_TABLES
    from marquee.sources.tsv import write_dump

    dumps = {}
    for name in ("titles", "principals"):
        dumps[name] = os.path.join(scratch_root, "load-dumps", name)
        write_dump(Catalog.from_parquet(spark, tiny_dir).table(name), dumps[name])
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    parquet = Catalog.from_parquet(spark, tiny_dir)
    frames = [parquet.table(name) for name in CATALOG_TABLES]
    text = Catalog.from_tsv(spark, dumps)
    frames += [text.titles, text.principals]
    assert all(df.columns for df in frames)
    assert set(tracker.getJobIdsForGroup(None)) == before


def test_command_line_runs_a_job(spark, tiny_dir, scratch_root):
    import os

    from marquee.__main__ import _job_names, main

    assert "yearly_vote_chart" in _job_names() and "catalog_job" not in _job_names()
    out = os.path.join(scratch_root, "cli", "chart")
    assert main(["run", "yearly_vote_chart", tiny_dir, out]) == 0
    assert spark.read.parquet(out).count() == jobs.yearly_vote_chart(spark, tiny_dir).count()
