"""How many different titles gained votes over any span of months, from stored monthly summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources.paths import exists
from marquee.streaming.feed import daily_vote_gain

#: Summaries of 2^14 numbers estimate distinct counts with a standard error of about 0.7%.
PRECISION = 14
SUMMARIES = "titleType string, active bigint, checksum decimal(38,0), summary binary, month date"


def active_titles(feed_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Months in which titles gained votes: tconst, titleType, month. Titles without a type, or not in
    ``titles``, have none."""
    months = daily_vote_gain(feed_rows).where("vote_gain > 0").select("tconst", F.trunc("day", "month").alias("month")).distinct()
    return months.join(titles.select("tconst", "titleType"), "tconst", "left")


def update_summaries(spark: SparkSession, path: str, active: DataFrame) -> list[date]:
    """Store one summary (a HyperLogLog sketch) per type and month of active titles, a folder per month.

    Only months that are new, or whose active titles have changed, are written, and returned; the others stay
    as they are. A month that no longer has active titles keeps a row without a summary.
    """
    checksum = F.sum(F.xxhash64("tconst").cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum")
    now = active.groupBy("titleType", "month").agg(F.count(F.lit(1)).alias("active"), checksum)
    if exists(spark, path):
        columns = ["titleType", "month", "active", "checksum"]
        known = spark.read.schema(SUMMARIES).parquet(path).where("summary is not null").select(*columns)
        now = now.select(*columns)
        now = now.exceptAll(known).unionByName(known.exceptAll(now))
    # One date for each month that has changed.
    changed = sorted(row.month for row in now.select("month").distinct().collect())
    if changed:
        months = spark.createDataFrame([(month,) for month in changed], "month date")
        summary = F.when(F.count("tconst") > 0, F.hll_sketch_agg("tconst", F.lit(PRECISION))).alias("summary")
        (
            months.join(active, "month", "left").groupBy("titleType", "month")
            .agg(F.count("tconst").alias("active"), checksum, summary)
            .select("titleType", "active", "checksum", "summary", "month")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
        )
    return changed


def reach_of_spans(spark: SparkSession, path: str) -> DataFrame:
    """For every two months of a type with active titles: about how many titles were active between them.

    A span's summary is that of the span a month shorter, merged with its last month's. Only stored
    summaries are read.
    """
    months = spark.read.schema(SUMMARIES).parquet(path).where("summary is not null").select("titleType", "month", "summary")
    firsts = months.select(F.col("titleType").alias("type"), F.col("month").alias("first_month"))
    spans = months.join(firsts, F.col("titleType").eqNullSafe(F.col("type")) & (F.col("first_month") <= F.col("month")))
    growing = Window.partitionBy("titleType", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select(
        "titleType", "first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(F.hll_union_agg("summary").over(growing)).alias("titles")
    )
