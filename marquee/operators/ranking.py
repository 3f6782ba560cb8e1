"""Top-k per group and whole-table ranking that never sorts a large group in one task.

``top_k_per_group`` is a ranking window followed by a filter on the rank; Spark plans that as a
WindowGroupLimit on both sides of the shuffle, so each map task forwards at most k rows (plus
ties) per group and a hot group cannot flood one reducer.

Ranking a whole table with ``Window.orderBy`` (no partition) moves every row into a single task.
The whole-table ranks here are built from small aggregates instead: the number of rows per
distinct score, prefix sums over that short table, and a join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    k: int,
    method: str = "row_number",
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``.

    ``method`` is ``row_number`` (exactly k rows, so ``order_by`` should end in a unique
    tie-break), ``rank`` (ties share a rank and can give more than k rows) or ``dense_rank``
    (k distinct order values).
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, _RANKERS[method]().over(w)).where(F.col(rank_col) <= k)


def _score_order(score: str, descending: bool) -> Column:
    c = F.col(score)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def global_rank(
    df: DataFrame,
    score: str,
    descending: bool = True,
    dense: bool = False,
    rank_col: str = "rank",
) -> DataFrame:
    """Rank every row of ``df`` by ``score`` with SQL ``rank`` (gaps) or ``dense_rank`` semantics.

    rank = 1 + number of rows with a better score; dense rank = 1 + number of better distinct
    scores. NULL scores come after all others and tie with each other. Only the table of distinct
    scores is ordered in one partition, so the score should be count-like: n rows whose scores
    are counts of an underlying table of N rows have at most about sqrt(2 * N) distinct values,
    and adaptive execution broadcasts that short table back when it is small. For a score with
    as many distinct values as rows, sort with ``orderBy`` instead (range partitioning).
    """
    counts = df.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(_score_order(score, descending))
    if dense:
        offsets = counts.select(score, F.row_number().over(order).alias(rank_col))
    else:
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(
            score, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(rank_col)
        )
    return df.join(offsets, on=df[score].eqNullSafe(offsets[score]), how="inner").drop(offsets[score])


def global_row_number(
    df: DataFrame,
    score: str,
    key: str,
    descending: bool = True,
    prefix_len: int = 7,
    rank_col: str = "rank",
) -> DataFrame:
    """Number the rows 1..n by ``score`` (descending by default), ties broken by ``key`` ascending.

    ``key`` must be non-NULL and unique. A tie group can be most of the table (for example
    everyone with exactly one credit), so ties are split into buckets by the first
    ``prefix_len`` characters of ``key``; a text prefix preserves text order. Offsets come from
    prefix sums over (score) and (score, bucket) counts, and only each bucket is sorted in one
    task.
    """
    bucket = F.substring(F.col(key), 1, prefix_len)
    keyed = df.withColumn("_bucket", bucket)
    per_bucket = keyed.groupBy(score, "_bucket").agg(F.count(F.lit(1)).alias("_nb"))
    per_score = per_bucket.groupBy(score).agg(F.sum("_nb").alias("_ns"))
    score_before = Window.orderBy(_score_order(score, descending)).rowsBetween(Window.unboundedPreceding, -1)
    score_offsets = per_score.select(score, F.coalesce(F.sum("_ns").over(score_before), F.lit(0)).alias("_os"))
    bucket_before = (
        Window.partitionBy(score).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = per_bucket.select(
        score, "_bucket", F.coalesce(F.sum("_nb").over(bucket_before), F.lit(0)).alias("_ob")
    )
    offsets = bucket_offsets.join(score_offsets, on=score).select(
        F.col(score).alias("_s"), F.col("_bucket").alias("_b"), (F.col("_os") + F.col("_ob")).alias("_offset")
    )
    within = Window.partitionBy(score, "_bucket").orderBy(F.col(key))
    # Null-safe keys keep Spark from pushing an inferred not-NULL filter into only this branch,
    # so all three uses of ``df`` stay identical plans and share one shuffle of it.
    joined = keyed.join(
        offsets, on=keyed[score].eqNullSafe(offsets["_s"]) & keyed["_bucket"].eqNullSafe(offsets["_b"])
    )
    return joined.withColumn(rank_col, (F.col("_offset") + F.row_number().over(within)).cast("int")).drop(
        "_bucket", "_offset", "_s", "_b"
    )
