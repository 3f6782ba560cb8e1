"""Refreshing a stored table from full dumps classifies inserts, updates and deletes exactly."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from marquee import jobs
from marquee.sources.snapshots import read_version, refresh_from_dumps


def test_refresh_from_dumps(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")
    schema = "k string, a int, b string"
    day1 = spark.createDataFrame([("x", 1, "p"), ("y", 2, None), ("z", 3, "r")], schema)
    # y: NULL -> NULL is unchanged; z: value changed; x deleted; w inserted.
    day2 = spark.createDataFrame([("y", 2, None), ("z", 3, "changed"), ("w", 9, None)], schema)
    summary = [tuple(r) for r in refresh_from_dumps(spark, root, [day1, day2], ["k"]).orderBy("version").collect()]
    assert summary == [(1, 3, 0, 0, 0, 3), (2, 1, 1, 1, 1, 3)]
    assert sorted(map(tuple, read_version(spark, root, 2).collect())) == sorted(map(tuple, day2.collect()))
    changes = {r.k: r.change for r in spark.read.parquet(f"{root}/_changes/version=2").collect()}
    assert changes == {"x": "delete", "z": "update", "w": "insert"}
    # Replaying the same days gives the same summary.
    again = [tuple(r) for r in refresh_from_dumps(spark, root, [day1, day2], ["k"]).orderBy("version").collect()]
    assert again == summary


def test_three_days_of_titles_and_ratings(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {tuple(r) for r in jobs.daily_dump_refresh(spark, folder).collect()}
    want = set()
    for table in ("titles", "ratings"):
        old = {}
        for version, day in enumerate(("", "_day2", "_day3"), 1):
            new = {r["tconst"]: r for r in pq.read_table(f"{folder}/{table}{day}.parquet").to_pylist()}
            same = sum(new[k] == old[k] for k in new.keys() & old.keys())
            updated = len(new.keys() & old.keys()) - same
            want.add((table, version, len(new.keys() - old.keys()), updated, len(old.keys() - new.keys()), same, len(new)))
            old = new
    assert got == want
