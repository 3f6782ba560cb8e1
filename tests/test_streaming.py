"""Rating feed jobs over small feeds: restarts lose and double nothing, late rows are kept by the
event table and dropped by the watermarked window counts."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.sources.parted import PartedTable
from marquee.streaming import feed

UTC = timezone.utc
FEED_SCHEMA = pa.schema([
    ("event_id", pa.int64()), ("tconst", pa.string()), ("averageRating", pa.float64()), ("numVotes", pa.int32()),
    ("computed_at", pa.timestamp("us", tz="UTC")), ("arrived_at", pa.timestamp("us", tz="UTC")),
])


def _ts(day, hour, minute=0):
    return datetime(2026, 1, day, hour, minute, tzinfo=UTC)


def _write(folder, name, rows, order):
    path = os.path.join(folder, name)
    table = pa.Table.from_pandas(
        pd.DataFrame(rows, columns=[f.name for f in FEED_SCHEMA]), schema=FEED_SCHEMA, preserve_index=False
    )
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + order, 1_700_000_000 + order))


# Made-up feed rows: event 2 is delivered twice (the second time a day later), event 4 arrives
# two days late with an older computed_at than event 3, and event 6 has NULL values.
FILE_1 = [
    (1, "tt1", 7.0, 100, _ts(1, 10), _ts(1, 10, 1)),
    (2, "tt1", 7.2, 120, _ts(1, 12), _ts(1, 12, 1)),
    (3, "tt2", 5.0, 10, _ts(2, 9), _ts(2, 9, 5)),
]
FILE_2 = [
    (2, "tt1", 7.2, 120, _ts(1, 12), _ts(2, 12)),
    (4, "tt2", 6.0, 15, _ts(1, 20), _ts(3, 20)),
    (5, "tt1", 7.1, 110, _ts(3, 8), _ts(3, 8, 1)),
]
FILE_3 = [(6, "tt3", None, None, _ts(4, 1), _ts(4, 1, 1))]


def _event_table(spark, folder, work):
    """Merge the folder's new files, one per micro-batch, into a table of events."""
    table = PartedTable(spark, f"{work}/events", feed.EVENTS, "event_id", parts=4)
    feed.merge_stream(feed.read_feed_stream(spark, folder, max_files_per_trigger=1), table, feed.merge_events, f"{work}/checkpoint")
    return table


def test_ingestion_restart_is_exact(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    work = tempfile.mkdtemp(prefix="feed-work-")
    _write(folder, "part-1.parquet", FILE_1, 1)
    _write(folder, "part-2.parquet", FILE_2, 2)
    _event_table(spark, folder, work)
    _write(folder, "part-3.parquet", FILE_3, 3)
    # A restart picks up only the new file; running again with nothing new changes nothing.
    _event_table(spark, folder, work)
    table = _event_table(spark, folder, work)
    rows = table.read().collect()
    events = {r.event_id: r for r in rows}
    assert len(rows) == len(events) and sorted(events) == [1, 2, 3, 4, 5, 6]
    assert events[2].deliveries == 2 and events[2].first_arrived_at == datetime(2026, 1, 1, 12, 1)
    assert all(events[e].deliveries == 1 for e in (1, 3, 4, 5, 6))

    ratings = spark.createDataFrame([("tt1", 6.0, 50), ("tt9", 8.0, 5)], "tconst string, averageRating double, numVotes int")
    current = {r.tconst: tuple(r)[1:] for r in feed.current_ratings(ratings, table.read()).collect()}
    assert current == {
        "tt1": (7.1, 110, datetime(2026, 1, 3, 8)),
        "tt2": (5.0, 10, datetime(2026, 1, 2, 9)),  # the late event 4 is older, so 3 still wins
        "tt3": (None, None, datetime(2026, 1, 4, 1)),
        "tt9": (8.0, 5, None),
    }

    history = {r.event_id: r for r in feed.rating_history(table.read()).collect()}
    assert history[4].valid_to == datetime(2026, 1, 2, 9) and not history[4].is_current
    assert history[3].valid_to is None and history[3].is_current
    assert history[2].valid_to == datetime(2026, 1, 3, 8)

    gains = {(r.tconst, r.day.day): (r.snapshots, r.max_votes, r.vote_gain)
             for r in feed.daily_vote_gain(table.read()).collect()}
    assert gains == {
        ("tt1", 1): (2, 120, None), ("tt1", 3): (1, 110, -10),
        ("tt2", 1): (1, 15, None), ("tt2", 2): (1, 10, -5),
        ("tt3", 4): (1, None, None),
    }


def test_watermark_drops_late_rows(spark):
    folder = tempfile.mkdtemp(prefix="feed-late-")
    work = tempfile.mkdtemp(prefix="feed-late-work-")
    # Made-up batches: events in hours 10 and 11; an hour-20 event that moves the watermark to
    # 18:05; a row for hour 10 in the next batch, which Spark still judges by the previous
    # batch's watermark (09:05) and so counts; and one more hour-10 row a batch later, which is
    # too late and dropped. The hour-20 window stays open: the watermark has not passed it.
    _write(folder, "a.parquet", [(1, "tt1", 7.0, 1, _ts(1, 10, 5), _ts(1, 10, 6)),
                                 (2, "tt1", 7.0, 1, _ts(1, 11, 5), _ts(1, 11, 6))], 1)
    _write(folder, "b.parquet", [(3, "tt1", 7.0, 1, _ts(1, 20, 5), _ts(1, 20, 6))], 2)
    _write(folder, "c.parquet", [(4, "tt2", 7.0, 1, _ts(1, 10, 30), _ts(1, 21))], 3)
    _write(folder, "d.parquet", [(5, "tt2", 7.0, 1, _ts(1, 10, 40), _ts(1, 22))], 4)
    counts = feed.hourly_counts_stream(feed.read_feed_stream(spark, folder, max_files_per_trigger=1), "2 hours")
    feed.write_hourly_counts(counts, f"{work}/counts", f"{work}/checkpoint")
    got = {r.window_start.hour: r.snapshots for r in spark.read.parquet(f"{work}/counts").collect()}
    assert got == {10: 2, 11: 1}


def _files(root):
    return {
        os.path.join(base, name): os.stat(os.path.join(base, name)).st_mtime_ns
        for base, _, names in os.walk(root) for name in names if name.startswith("part-")
    }


def test_a_merge_rewrites_only_the_parts_it_touches(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path / "table"), "k long, n long", "k", parts=8)
    add = lambda old, new: old.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))
    rows = lambda *pairs: spark.createDataFrame(pairs, "k long, n long")
    content = lambda: {r.k: r.n for r in table.read().collect()}
    assert content() == {}
    table.merge(rows(*[(k, 1) for k in range(40)]), 0, add)
    before = _files(tmp_path / "table/data")
    table.merge(rows((3, 5), (40, 1)), 1, add)
    expected = {k: 6 if k == 3 else 1 for k in range(41)}
    written = _files(tmp_path / "table/data")
    assert content() == expected and before.items() <= written.items() and len(written) - len(before) <= 2
    # A batch that is replayed changes nothing, and neither does one without rows.
    table.merge(rows((3, 5), (40, 1)), 1, add)
    table.merge(rows(), 2, add)
    assert content() == expected and _files(tmp_path / "table/data") == written

    # A merge that stops before its end leaves the table as it was, and can be repeated.
    def broken(old, new):
        return add(old, new).withColumn("n", F.when(F.col("k") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("n")))

    with pytest.raises(Exception, match="stopped"):
        table.merge(rows((7, 1), (8, 1)), 3, broken)
    assert content() == expected
    table.merge(rows((7, 1), (8, 1)), 3, add)
    assert content() == expected | {7: 2, 8: 2}


def test_hourly_counts_job_over_stored_feed(spark, tiny_dir):
    from marquee import jobs

    counts = jobs.late_drop_window_counts(spark, tiny_dir)
    rows = spark.read.parquet(f"{tiny_dir}/rating_feed.parquet")
    latest = rows.agg(F.max("computed_at")).first()[0]
    # The stored feed is one file, so one micro-batch: nothing is late, and every window that
    # ends before the final watermark (latest computed_at minus two hours) is emitted in full.
    closed = rows.where(F.col("computed_at") < F.date_trunc("hour", F.lit(latest) - F.expr("INTERVAL 2 HOURS")))
    assert counts.agg(F.sum("snapshots")).first()[0] == closed.count()
    assert counts.agg(F.max("window_end")).first()[0] <= latest


def _feed_file(spark, folder, name, rows, days_ago=0):
    """Write made-up feed rows (event_id, tconst, votes, day, arrival day) as one file with a given age."""
    day = lambda n: datetime(2026, 1, n)
    os.makedirs(folder, exist_ok=True)
    columns = {
        "event_id": pa.array([r[0] for r in rows], pa.int64()), "tconst": pa.array([r[1] for r in rows]),
        "averageRating": pa.array([7.0] * len(rows)), "numVotes": pa.array([r[2] for r in rows], pa.int32()),
        "computed_at": pa.array([day(r[3]) for r in rows], pa.timestamp("us", "UTC")),
        "arrived_at": pa.array([day(r[4]) for r in rows], pa.timestamp("us", "UTC")),
    }
    path = os.path.join(folder, name)
    pq.write_table(pa.table(columns), path)
    then = time.time() - 86400 * days_ago
    os.utime(path, (then, then))


def test_backfilled_and_replaced_files_are_read(spark, tmp_path):
    folder = str(tmp_path / "feed")
    _feed_file(spark, folder, "a.parquet", [(1, "tt1", 10, 1, 1)])
    assert feed.stored_events(spark, folder).count() == 1
    _feed_file(spark, folder, "b.parquet", [(2, "tt1", 11, 2, 2)], days_ago=30)
    assert feed.stored_events(spark, folder).count() == 2
    single = str(tmp_path / "single")
    _feed_file(spark, single, "rating_feed.parquet", [(1, "tt1", 10, 1, 1)])
    assert feed.stored_events(spark, single, "rating_feed.parquet").count() == 1
    _feed_file(spark, single, "rating_feed.parquet", [(i, "tt1", i, 2, 2) for i in range(1, 5)])
    assert feed.stored_events(spark, single, "rating_feed.parquet").count() == 4


def test_later_batches_merge_into_stored_tables(spark, tmp_path):
    folder = str(tmp_path / "merge")
    ratings = spark.createDataFrame([("tt1", 6.0, 5), ("tt9", 8.0, 9)], "tconst string, averageRating double, numVotes int")
    current = lambda: {(r.tconst, r.numVotes, r.updated_at is None) for r in feed.stored_ratings(spark, ratings, "first", folder).collect()}
    _feed_file(spark, folder, "a.parquet", [(1, "tt1", 10, 1, 1), (2, "tt1", 30, 5, 5), (3, "tt2", 7, 2, 2)])
    assert current() == {("tt1", 30, False), ("tt2", 7, False), ("tt9", 9, True)}
    assert feed.stored_history(spark, folder).count() == 3
    # A late older snapshot, a repeated delivery and a newer snapshot.
    _feed_file(spark, folder, "b.parquet", [(4, "tt1", 20, 3, 9), (1, "tt1", 10, 1, 9), (5, "tt2", 8, 6, 9)])
    for _ in range(2):
        assert current() == {("tt1", 30, False), ("tt2", 8, False), ("tt9", 9, True)}
        rows = feed.stored_history(spark, folder).orderBy("tconst", "valid_from").collect()
        day = lambda t: t and t.day
        assert [(r.event_id, day(r.valid_from), day(r.valid_to), r.is_current) for r in rows] == [
            (1, 1, 3, False), (4, 3, 5, False), (2, 5, None, True), (3, 2, 6, False), (5, 6, None, True)
        ]


def test_window_counts_follow_a_replaced_file(spark, tmp_path):
    folder = str(tmp_path / "late")
    total = lambda: sum(r.snapshots for r in feed.late_drop_window_counts(spark, folder, "rating_feed.parquet").collect())
    _feed_file(spark, folder, "rating_feed.parquet", [(1, "tt1", 1, 1, 1), (2, "tt1", 1, 9, 9)])
    assert total() == 1
    _feed_file(spark, folder, "rating_feed.parquet", [(i, "tt1", 1, 1 + i, 9) for i in range(6)])
    assert total() == 5
