"""Every query that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from marquee import jobs
from marquee.plans.sql import available, reference_sql
from tests.compare import assert_same, duckdb_over

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, name):
    con = duckdb_over(folder)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, reference_sql(name))
