"""Weighted PageRank over memberships, without building links between members."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import _run_folder, _store
from marquee.session import observation
from marquee.sources.paths import remove_own_folder


def weighted_pagerank(pairs: DataFrame, damping: float = 0.85, tolerance: float = 2e-3, max_rounds: int = 100) -> DataFrame:
    """PageRank of members linked by shared groups: m, rank (columns g and m as input, each pair once).

    A group of k members links any two of them with weight 1 / (k - 1), so every group of two or more adds 1
    to each member's total. Hence a member's share of its own rank can be summed per group and handed
    out from there: the work per round is the number of memberships, however large the groups.

    Rounds are those of Chebyshev's iteration, which needs about a third of the rounds that plain repetition
    does, and end when no rank changes by more than ``tolerance`` of itself; what is left to change is about as
    much. They start from the number of groups, which ranks come close to. Members without links share the rank
    that nobody hands them, which is known beforehand.

    Memberships are kept for the run in two orders, by member and by group, so rounds only move ranks.
    """
    run = _run_folder(pairs, "influence")
    sizes = pairs.groupBy("g").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    links = _store(pairs.join(sizes, "g").select("g", "m", (1 / (F.col("size") - 1)).alias("weight")), f"{run}/links")
    degrees = links.groupBy("m").agg(F.count(F.lit(1)).alias("groups"), F.sum("weight").alias("own"))
    members = pairs.select("m").distinct().join(degrees, "m", "left")
    seen = observation("influence-start")
    state = _store(members, f"{run}/members", seen, F.count(F.lit(1)).alias("all"), F.count("groups").alias("linked"), F.sum("groups").alias("ends"))
    total, linked = seen.get["all"], seen.get["linked"]
    if not total:
        return state.select("m", F.lit(None).cast("double").alias("rank"))
    # Everyone's rank before links: the random jumps, and the ranks of those without links shared out.
    base = (1 - damping) / total / (1 - damping * (total - linked) / total)
    alone = state.where("groups is null").select("m", F.lit(base).alias("rank"))
    state = state.where("groups is not null").select("*", (base + damping * F.col("groups") / max(seen.get["ends"] or 0, 1)).alias("rank"), F.lit(0.0).alias("before"))
    step = 1.0
    parts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_member = links.repartition(parts, "m").persist(StorageLevel.MEMORY_AND_DISK)
    by_group = links.select("g", "m").repartition(parts, "g").persist(StorageLevel.MEMORY_AND_DISK)
    for turn in range(max_rounds if linked else 0):
        part = (F.col("rank") / F.col("groups")).alias("part")
        sums = by_member.join(state.select("m", part), "m").groupBy("g").agg(F.sum("part").alias("sum"), F.first("weight").alias("weight"))
        handed = sums.select("g", (F.col("weight") * F.col("sum")).alias("handed"))
        given = by_group.join(handed, "g").groupBy("m").agg(F.sum("handed").alias("given"))
        # A group's sum holds the member's own part, which isn't handed back to it.
        plain = base + damping * (F.col("given") - F.col("rank") / F.col("groups") * F.col("own"))
        rank = step * (plain - F.col("before")) + F.col("before")
        changed = observation(f"influence-{turn}")
        state = _store(
            state.join(given, "m").select("m", "groups", "own", rank.alias("rank"), F.col("rank").alias("before")), f"{run}/round-{turn}",
            changed, F.max(F.abs(F.col("rank") - F.col("before")) / F.abs("rank")).alias("most"),
        )
        if turn:
            remove_own_folder(pairs.sparkSession, f"{run}/round-{turn - 1}")
        if changed.get["most"] <= tolerance:
            break
        step = 1 / (1 - damping**2 / 2) if turn == 0 else 1 / (1 - damping**2 * step / 4)
    by_member.unpersist()
    by_group.unpersist()
    return state.select("m", "rank").unionByName(alone)
