"""The rating feed: snapshots of a title's rating, delivered at least once and often late.

Each stored table is filled by a stream of its own, which merges every micro-batch into the parts of
the table that it touches (``marquee.sources.parted``). A batch that is replayed after a failure finds
itself merged already; together with the stream's checkpoint, every delivery counts once. No row is
dropped for being late, and no streaming state grows with the number of events. The tables:

* ``stored_events`` - each event once, with its first arrival and delivery count;
* ``stored_ratings`` - the ratings table with the newest snapshot of each title merged in;
* ``stored_history`` - validity intervals of each title's rating (type 2 history);
* ``stored_daily_votes`` - each title's largest vote count per day.

Over the events: ``daily_vote_gain``, per title and day, the top vote count and its gain over the previous
day, and ``rating_drift``, stored ratings beside the feed's newest snapshot.

``arrival_delays`` profiles how late deliveries arrive, and ``hourly_counts_stream`` is the one
job that drops rows on purpose: a watermarked event-time window count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.catalog import RATING_FEED_SCHEMA
from marquee.session import stable_key, work_path
from marquee.sources.parted import PartedTable
from marquee.sources.paths import exists, table_version

PAYLOAD = ("tconst", "averageRating", "numVotes", "computed_at")

# Layout version of the stored tables; part of their folder name, so a changed layout
# starts fresh tables instead of resuming ones it cannot read.
TABLE_FORMAT = "parts-v1"


def read_feed_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The feed files in ``folder`` (optionally only those matching ``file_glob``) as a stream; a
    micro-batch takes all files that are new, or as many as one of the limits allows."""
    # A file stream forgets files much older than its newest one; a backfilled file must not be lost.
    reader = spark.readStream.schema(RATING_FEED_SCHEMA).option("maxFileAge", "36500d")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def _first_delivery(arrived: str) -> Column:
    """Ordering key of a delivery: arrival time, then the payload (NULLs first), so the first
    delivery of an event is well defined even if a repeated event_id carries another payload."""
    return F.struct(F.col(arrived).alias("first_arrived_at"), *[F.col(c) for c in PAYLOAD])


def batch_partials(batch: DataFrame) -> DataFrame:
    """One row per event_id of a batch: the first delivery's payload and arrival time, and the
    number of deliveries in the batch."""
    return batch.groupBy("event_id").agg(
        F.min(_first_delivery("arrived_at")).alias("first"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select("event_id", *[f"first.{c}" for c in PAYLOAD], "first.first_arrived_at", "deliveries")


def write_batch(partials: DataFrame, table_path: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of the event table with ``partials``."""
    (
        partials.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table_path)
    )


EVENTS = "event_id bigint, tconst string, averageRating double, numVotes int, computed_at timestamp, " \
    "first_arrived_at timestamp, deliveries bigint"
RATINGS = "tconst string, averageRating double, numVotes int, updated_at timestamp, event_id bigint"
HISTORY = "tconst string, valid_from timestamp, valid_to timestamp, is_current boolean, averageRating double, " \
    "numVotes int, event_id bigint"


def merge_events(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Each event once: the payload of its first delivery, its earliest arrival over all deliveries, and
    their number. ``batch`` has feed rows."""
    return stored.unionByName(batch_partials(batch)).groupBy("event_id").agg(
        F.min(_first_delivery("first_arrived_at")).alias("first"),
        F.sum("deliveries").alias("deliveries"),
    ).select("event_id", *[f"first.{c}" for c in PAYLOAD], "first.first_arrived_at", "deliveries")


def merge_ratings(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Current ratings with the newest snapshot of each title merged in.

    The latest computed_at wins, ties going to the larger event_id, whatever order events arrive in; its
    values replace the stored ones as they are, NULLs included. A rating that no event touched loses to any.
    """
    snapshots = events.select("tconst", "averageRating", "numVotes", F.col("computed_at").alias("updated_at"), "event_id")
    return stored.unionByName(snapshots).groupBy("tconst").agg(
        F.max_by(F.struct("averageRating", "numVotes", "updated_at", "event_id"), F.struct("updated_at", "event_id")).alias("newest")
    ).select("tconst", "newest.*")


def merge_history(history: DataFrame, events: DataFrame) -> DataFrame:
    """A stored history with further events in it. Only titles with new events are built anew: an event
    closes the interval it falls into, wherever that lies; events already there change nothing."""
    new = events.join(history.select("event_id"), "event_id", "left_anti")
    touched = new.select("tconst").distinct()
    old = history.join(touched, "tconst", "left_semi").withColumnRenamed("valid_from", "computed_at")
    columns = ["tconst", "averageRating", "numVotes", "computed_at", "event_id"]
    rebuilt = rating_history(old.select(*columns).unionByName(new.select(*columns)))
    return history.join(touched, "tconst", "left_anti").unionByName(rebuilt)


def current_ratings(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """The ratings table with each title's newest feed snapshot applied (an upsert by tconst).

    The newest snapshot has the latest computed_at, ties going to the larger event_id, whatever
    order events arrived in; its values replace the stored ones as they are, NULLs included.
    Titles no event touched keep their values and have a NULL ``updated_at``.
    """
    newest = events.groupBy("tconst").agg(
        F.max_by(F.struct("averageRating", "numVotes", "computed_at"), F.struct("computed_at", "event_id")).alias("_w")
    ).select(
        "tconst",
        F.col("_w.averageRating").alias("_rating"),
        F.col("_w.numVotes").alias("_votes"),
        F.col("_w.computed_at").alias("updated_at"),
    )
    merged = ratings.join(newest, on="tconst", how="full_outer")
    touched = F.col("updated_at").isNotNull()
    return merged.select(
        "tconst",
        F.when(touched, F.col("_rating")).otherwise(F.col("averageRating")).alias("averageRating"),
        F.when(touched, F.col("_votes")).otherwise(F.col("numVotes")).alias("numVotes"),
        "updated_at",
    )


def rating_history(events: DataFrame) -> DataFrame:
    """Validity intervals of each title's rating: one row per event, valid from its computed_at
    until the title's next event (NULL for the current one). Late events are placed by
    computed_at, so intervals never overlap and cover the first to the last snapshot.

    The next event is found within each (title, UTC day) by a window; the last event of a day
    takes the first event of the title's next day with events, from a short table of one row
    per title and day. So no title, however many snapshots it has, is ordered in one task.
    """
    order = [F.col("computed_at"), F.col("event_id")]
    dated = events.withColumn("_day", utc_day("computed_at"))
    within_day = Window.partitionBy("tconst", "_day").orderBy(*order)
    firsts = dated.groupBy("tconst", "_day").agg(F.min(F.struct(*order)).alias("_first"))
    next_day = firsts.select(
        "tconst", "_day",
        F.lead(F.col("_first.computed_at")).over(Window.partitionBy("tconst").orderBy("_day")).alias("_next_day"),
    )
    nxt = F.coalesce(F.col("_next_in_day"), F.col("_next_day"))
    return (
        dated.withColumn("_next_in_day", F.lead("computed_at").over(within_day))
        .join(next_day, on=["tconst", "_day"])
        .select(
            "tconst",
            F.col("computed_at").alias("valid_from"),
            nxt.alias("valid_to"),
            nxt.isNull().alias("is_current"),
            "averageRating",
            "numVotes",
            "event_id",
        )
    )


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def daily_vote_gain(events: DataFrame) -> DataFrame:
    """Per title and UTC day of computed_at: snapshots that day, the top vote count, and its gain
    over the same title's latest earlier day with a vote count (NULL if none)."""
    daily = events.groupBy("tconst", utc_day("computed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.max("numVotes").alias("max_votes")
    )
    earlier = Window.partitionBy("tconst").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("max_votes", ignorenulls=True).over(earlier)
    return daily.select(
        "tconst", "day", "snapshots", "max_votes",
        (F.col("max_votes").cast("long") - previous.cast("long")).alias("vote_gain"),
    )


def rating_drift(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Per title in both the ratings table and the feed: the stored rating and votes next to the
    feed's newest snapshot, and the differences (newest minus stored)."""
    newest = current_ratings(ratings.limit(0), events).select(
        "tconst", F.col("averageRating").alias("feed_rating"), F.col("numVotes").alias("feed_votes"), "updated_at"
    )
    return ratings.join(newest, on="tconst").select(
        "tconst",
        F.col("averageRating").alias("stored_rating"),
        "feed_rating",
        F.round(F.col("feed_rating") - F.col("averageRating"), 1).alias("rating_change"),
        F.col("numVotes").alias("stored_votes"),
        "feed_votes",
        (F.col("feed_votes").cast("long") - F.col("numVotes").cast("long")).alias("votes_change"),
        "updated_at",
    )


# Upper bounds (in seconds) of the arrival-delay classes, with their names, shortest first.
DELAY_CLASSES = (("minute", 60), ("hour", 3600), ("day", 86400), ("week", 7 * 86400))


def arrival_delays(feed_rows: DataFrame) -> DataFrame:
    """Per UTC day of arrival: deliveries, and how many arrived within a minute, an hour, a day,
    a week of their computed_at or later, with the largest delay in seconds. Every delivery
    counts, redeliveries included; this is what a watermark's allowed lateness trades against."""
    delay = F.unix_micros("arrived_at") - F.unix_micros("computed_at")
    within = [F.count_if(delay <= limit * 1_000_000).alias(f"within_{name}") for name, limit in DELAY_CLASSES]
    return feed_rows.groupBy(utc_day("arrived_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        *within,
        F.count_if(delay > DELAY_CLASSES[-1][1] * 1_000_000).alias("later"),
        (F.max(delay) / 1_000_000).alias("max_delay_seconds"),
    )


def hourly_counts_stream(feed: DataFrame, allowed_lateness: str = "2 hours", window: str = "1 hour") -> DataFrame:
    """Event-time window counts of snapshots with a watermark on computed_at.

    A row whose window has already been closed by the watermark (the latest computed_at seen,
    minus ``allowed_lateness``) is dropped; a window's count is final once the watermark passes
    its end, and only then is it emitted in append mode.
    """
    return (
        feed.withWatermark("computed_at", allowed_lateness)
        .groupBy(F.window("computed_at", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("snapshots"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "snapshots")
    )


def write_hourly_counts(counts: DataFrame, table_path: str, checkpoint_path: str) -> None:
    """Append final window counts to a Parquet table (exactly once) until the feed is drained."""
    query = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merge_stream(
    feed: DataFrame, table: PartedTable, combine: Callable[[DataFrame, DataFrame], DataFrame], checkpoint_path: str
) -> None:
    """Merge every available feed file into a stored table, one micro-batch after the other."""
    query = (
        feed.writeStream.foreachBatch(lambda batch, batch_id: table.merge(batch, batch_id, combine))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _feed_root(spark: SparkSession, folder: str, file_glob: str | None, *purpose: str) -> str:
    """Where a job keeps its tables and checkpoints for a feed. A feed stored as one file is keyed by its
    version too: a file that replaces it is read anew."""
    version = table_version(spark, f"{folder}/{file_glob}") if file_glob else None
    return work_path(spark, "rating_feed", stable_key(folder, file_glob, version, *purpose))


def stored_events(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """Merge new feed files into the stored table of events and read it: one row per event."""
    root = _feed_root(spark, folder, file_glob, TABLE_FORMAT, "events")
    table = PartedTable(spark, f"{root}/table", EVENTS, "event_id")
    merge_stream(read_feed_stream(spark, folder, file_glob), table, merge_events, f"{root}/checkpoint")
    return table.read()


def stored_ratings(spark: SparkSession, ratings: DataFrame, ratings_version: str, folder: str, file_glob: str | None = None) -> DataFrame:
    """Merge new feed files into the stored ratings table and read it: tconst, averageRating, numVotes, updated_at.

    The table starts as ``ratings``, once per ``ratings_version``; titles that no event touched keep those values
    and have no updated_at.
    """
    root = _feed_root(spark, folder, file_glob, TABLE_FORMAT, "ratings", ratings_version)
    table = PartedTable(spark, f"{root}/table", RATINGS, "tconst")
    untouched = ratings.select("tconst", "averageRating", "numVotes", F.lit(None).cast("timestamp").alias("updated_at"), F.lit(None).cast("long").alias("event_id"))
    table.merge(untouched, -1, lambda _, rows: rows)
    merge_stream(read_feed_stream(spark, folder, file_glob), table, lambda old, rows: merge_ratings(old, batch_partials(rows)), f"{root}/checkpoint")
    return table.read().drop("event_id")


def stored_history(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """Merge new feed files into the stored rating history and read it."""
    root = _feed_root(spark, folder, file_glob, TABLE_FORMAT, "history")
    table = PartedTable(spark, f"{root}/table", HISTORY, "tconst")
    merge_stream(read_feed_stream(spark, folder, file_glob), table, lambda old, rows: merge_history(old, batch_partials(rows)), f"{root}/checkpoint")
    return table.read()


def late_drop_window_counts(
    spark: SparkSession, folder: str, file_glob: str | None = None,
    allowed_lateness: str = "2 hours", window: str = "1 hour", max_bytes_per_trigger: int = 64 << 30,
) -> DataFrame:
    """Run the watermarked hourly count stream over the feed files and read the final windows.

    Rows are late only against earlier micro-batches. These hold up to ``max_bytes_per_trigger`` of files, so
    that all tasks have work.
    """
    root = _feed_root(spark, folder, file_glob, allowed_lateness, window)
    feed = read_feed_stream(spark, folder, file_glob, max_bytes_per_trigger=max_bytes_per_trigger)
    write_hourly_counts(hourly_counts_stream(feed, allowed_lateness, window), f"{root}/hourly_counts", f"{root}/hourly_checkpoint")
    return spark.read.schema("window_start timestamp, window_end timestamp, snapshots bigint").parquet(f"{root}/hourly_counts")


def votes_gained_by_month(feed_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Votes gained per title type and UTC month, from each title's daily vote counts.

    A gain belongs to the month of its later day; a title's first day has none. Titles without a type
    and feed titles that ``titles`` lacks share one group.
    """
    gains = daily_vote_gain(feed_rows).where(F.col("vote_gain").isNotNull())
    monthly = gains.groupBy("tconst", F.trunc("day", "month").alias("month")).agg(F.sum("vote_gain").alias("gain"))
    return monthly.join(titles.select("tconst", "titleType"), "tconst", "left").groupBy("titleType", "month").agg(F.sum("gain").alias("vote_gain"))


def rating_after(feed_rows: DataFrame, days: int = 30) -> DataFrame:
    """Each title's rating when the feed first showed it and the latest one up to ``days`` later.

    Both are found with aggregates over the title's rows, so a title with most of the feed is no single
    task's work. At equal times the larger event_id counts, then more votes, then the higher rating. Titles
    whose period isn't over at the newest snapshot of all have no row yet.
    """
    rows = feed_rows.where("averageRating is not null").select("tconst", "averageRating", "numVotes", "computed_at", "event_id")
    order = ["event_id", "numVotes", "averageRating"]
    firsts = rows.groupBy("tconst").agg(F.min("computed_at").alias("first_at")).withColumn("until", F.col("first_at") + F.make_dt_interval(F.lit(days)))
    old_enough = firsts.where(F.col("until") <= rows.select(F.max("computed_at")).scalar())
    return rows.join(old_enough, "tconst").where(F.col("computed_at") <= F.col("until")).groupBy("tconst", "first_at").agg(
        F.max_by("averageRating", F.when(F.col("computed_at") == F.col("first_at"), F.struct(*order))).alias("first_rating"),
        F.max_by(F.struct("computed_at", "averageRating", "numVotes"), F.struct("computed_at", *order)).alias("later"),
    ).select(
        "tconst", "first_at", "first_rating", F.col("later.computed_at").alias("rated_at"), F.col("later.averageRating").alias("rating"), "later.numVotes"
    )


DAILY_VOTES = "tconst string, day date, votes int"


def stored_daily_votes(spark: SparkSession, folder: str, file_glob: str | None = None) -> DataFrame:
    """Stream new feed files into a stored table of each title's largest vote count per UTC day: tconst, day, votes.

    Every micro-batch writes its own maxima to its own partition, so a batch replayed after a failure
    replaces them. Maxima don't depend on the order or number of deliveries, and no row is too late.
    """
    root = _feed_root(spark, folder, file_glob, "daily-votes")
    by_day = lambda rows, column: rows.groupBy("tconst", "day").agg(F.max(column).alias("votes"))
    query = (
        read_feed_stream(spark, folder, file_glob).where("numVotes is not null").withColumn("day", utc_day("computed_at")).writeStream
        .foreachBatch(lambda batch, batch_id: write_batch(by_day(batch, "numVotes"), f"{root}/days", batch_id))
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if not exists(spark, f"{root}/days"):
        return spark.createDataFrame([], DAILY_VOTES)
    return by_day(spark.read.schema(f"{DAILY_VOTES}, batch_id bigint").parquet(f"{root}/days"), "votes").select("tconst", "day", "votes")


def vote_surges(daily_votes: DataFrame, times: float = 5.0, after: int = 3) -> DataFrame:
    """Days on which a title gained votes more than ``times`` as fast as usual for it.

    A day's gain is compared per calendar day since the title's previous day. Usual is the size of all
    earlier gains and losses per day since its first one, or one vote a day if that is more. Titles are judged
    after ``after`` earlier gains; later days never change what was found before.
    """
    by_day = Window.partitionBy("tconst").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    gains = daily_votes.select(
        "*", (F.col("votes").cast("long") - F.lag("votes").over(by_day)).alias("gain"), F.datediff("day", F.lag("day").over(by_day)).alias("days"),
        F.datediff(F.lag("day").over(by_day), F.min("day").over(earlier)).alias("known_days"),
    )
    judged = gains.select("*", F.sum(F.abs("gain")).over(earlier).alias("moved"), F.count("gain").over(earlier).alias("gains")).where(F.col("gains") >= after)
    # Compared as products of whole numbers, so no rounding decides.
    faster = (F.col("gain") * F.col("known_days") > times * F.col("moved") * F.col("days")) & (F.col("gain") > times * F.col("days"))
    return judged.where(faster).select(
        "tconst", "day", "votes", (F.col("gain") / F.col("days")).alias("gain_per_day"), (F.col("moved") / F.col("known_days")).alias("usual_gain")
    )
