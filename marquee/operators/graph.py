"""Graph algorithms over memberships: rows (group, member) such as (title, person) credits.

Two members are linked when they share a group. The algorithms never build the member-member
edge list (a title with k people would give k^2 edges); they hop member -> group -> member with
joins and aggregates, and cut lineage between rounds by writing each round as a table in the
session's checkpoint folder.
"""

from __future__ import annotations

import itertools
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group
from marquee.session import observation, work_path
from marquee.sources.paths import remove_own_folder


def distinct_memberships(df: DataFrame, group: str, member: str) -> DataFrame:
    """(g, m) pairs, each once, with NULLs removed."""
    return df.select(F.col(group).alias("g"), F.col(member).alias("m")).where(
        F.col("g").isNotNull() & F.col("m").isNotNull()
    ).distinct()


def _store(df: DataFrame, path: str, observation: Observation | None = None, *metrics: Column) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and read it back, cutting the lineage.

    With an ``observation``, ``metrics`` are computed during the same write.
    """
    if observation is not None:
        df = df.observe(observation, *metrics)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _run_folder(pairs: DataFrame, name: str) -> str:
    return work_path(pairs.sparkSession, "iterations", f"{name}-{uuid.uuid4().hex}")


def pairs_within(members: DataFrame) -> DataFrame:
    """Every two members of each group, once: the columns of ``members``, its m as a, and b > a."""
    return members.withColumnRenamed("m", "a").join(members.select("g", F.col("m").alias("b")), "g").where("a < b")


def _pairs_in_wide_groups(kept: DataFrame, near: DataFrame, t: int, wide: int) -> DataFrame:
    """Members who may share ``t`` groups, once for each group of over ``wide`` members that they share: g, a, b.

    Such groups never pair all their members. Prefix filtering (Chaudhuri et al. 2006): order all
    groups globally by size, smallest first; if two members share t groups, then the groups of
    each member without its t-1 largest ones (its prefix) have a group in common. So only two kinds
    of pairs count: those that share a smaller group (``near``), and those that share a wide group of their
    prefixes. A giant group is always among its members' largest. The t-1 largest groups of each member come from a top-k per
    member, which keeps at most t-1 rows per member on each side of the shuffle, so a member in a
    third of all groups is not sorted in one task.
    """
    large = kept.where(F.col("_size") > wide)
    prefix = large
    if t > 1:
        order_key = F.struct("_size", "g")
        largest = top_k_per_group(kept, ["m"], [F.col("_size").desc(), F.col("g").desc()], t - 1, rank_col="_r")
        cutoff = largest.groupBy("m").agg(F.min(order_key).alias("_cut"), F.count(F.lit(1)).alias("_n"))
        prefix = large.join(cutoff, "m").where((F.col("_n") >= t - 1) & (order_key < F.col("_cut")))
    degree = large.groupBy("m").agg(F.count(F.lit(1)).alias("_d"))
    candidates = near.select("a", "b").unionByName(pairs_within(prefix.select("g", "m")).select("a", "b")).distinct()
    oriented = (
        candidates
        .join(degree.select(F.col("m").alias("a"), F.col("_d").alias("_da")), on="a")
        .join(degree.select(F.col("m").alias("b"), F.col("_d").alias("_db")), on="b")
        .select(
            "a", "b",
            F.when(F.col("_da") <= F.col("_db"), F.col("a")).otherwise(F.col("b")).alias("_walk"),
            F.when(F.col("_da") <= F.col("_db"), F.col("b")).otherwise(F.col("a")).alias("_other"),
        )
    )
    walked = oriented.join(large.select("g", F.col("m").alias("_walk")), on="_walk")
    return walked.join(large.select("g", F.col("m").alias("_other")), on=["g", "_other"], how="left_semi").select("g", "a", "b")


def shared_group_pairs(pairs: DataFrame, min_shared: int, wide: int = 64, with_groups: bool = False) -> DataFrame:
    """Unordered member pairs (a < b) sharing at least ``min_shared`` groups: a, b, shared.

    ``with_groups`` adds the shared groups as a sorted array, groups. Exact. Groups of at most ``wide``
    members pair them all, which is at most ``wide`` / 2 pairs per membership; in larger groups only members
    who may share enough groups are paired, so a group holding a large share of all rows doesn't give
    quadratically many.

    Members in fewer than ``min_shared`` groups, and groups left with one member, are removed first, and
    the remaining memberships are written once as a table in the checkpoint folder.
    """
    t = max(min_shared, 1)
    active = pairs.groupBy("m").agg(F.count(F.lit(1)).alias("_deg")).where(F.col("_deg") >= t)
    kept = pairs.join(active.select("m"), on="m", how="left_semi")
    sizes = kept.groupBy("g").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= 2)
    seen = observation("pairs")
    kept = _store(
        kept.join(sizes, on="g").select("g", "m", "_size"), f"{_run_folder(pairs, 'pairs')}/kept", seen, F.max("_size").alias("widest")
    )
    together = pairs_within(kept.where(F.col("_size") <= wide).select("g", "m")).select("g", "a", "b")
    if (seen.get["widest"] or 0) > wide:
        together = together.unionByName(_pairs_in_wide_groups(kept, together, t, wide))
    found = [F.count(F.lit(1)).alias("shared")]
    if with_groups:
        found.append(F.sort_array(F.collect_list("g")).alias("groups"))
    return together.groupBy("a", "b").agg(*found).where(F.col("shared") >= t)


def edge_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component: m, label.

    ``edges`` has columns a and b. Alternates two steps (Kiveris et al. 2014): each node hands its
    smallest neighbour first to its larger neighbours, then to its smaller ones, until every
    component is a star around its smallest node. The number of rounds grows with the logarithm of
    the longest path, whatever the order of the ids. A node's smallest neighbour is a map-side
    aggregate, so a node in a third of all edges is no single task's work; each round is written
    once as a table in the checkpoint folder, and a fingerprint of the edges taken during that
    write tells when nothing changes any more.
    """
    spark = edges.sparkSession
    run = _run_folder(edges, "components")
    links = edges.select("a", "b").where(F.col("a") != F.col("b"))
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    last, r = None, 0
    while True:
        seen = observation(f"components-{r}")
        mark = F.struct(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")).alias("h"))
        links = _store(links, f"{run}/links-{r}", seen, mark.alias("mark"))
        if r:
            remove_own_folder(spark, f"{run}/links-{r - 1}")
        mark = tuple(seen.get["mark"])
        if mark == last or not mark[0]:
            break
        last, r = mark, r + 1
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = small.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct()
    return links.select(F.col("u").alias("m"), F.col("v").alias("label")).unionByName(
        links.select(F.col("v").alias("m"), F.col("v").alias("label")).distinct()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label every member with the smallest member id of its connected component: m, label.

    A group's members are linked to its smallest member, which connects them without pairing them.
    """
    pairs = _store(pairs.select("g", "m"), f"{_run_folder(pairs, 'components')}/pairs")
    first = pairs.groupBy("g").agg(F.min("m").alias("b"))
    labels = edge_components(pairs.select("g", F.col("m").alias("a")).join(first, "g").select("a", "b"))
    alone = pairs.select("m").distinct().join(labels, "m", "left_anti")
    return labels.unionByName(alone.select("m", F.col("m").alias("label")))


def hop_distances(pairs: DataFrame, source: str) -> DataFrame:
    """Fewest links from ``source`` to every reachable member: m, distance (source has 0).

    Breadth-first: each round takes the groups of the members reached last round and their
    members not reached before, written once as that round's Parquet table. Empty when the
    source is in no group.
    """
    run = _run_folder(pairs, "hops")
    pairs = _store(pairs.select("g", "m"), f"{run}/pairs")
    frontier = _store(
        pairs.where(F.col("m") == source).select("m").distinct().withColumn("distance", F.lit(0)),
        f"{run}/reached-0",
    )
    rounds = [frontier]
    reached = frontier
    for depth in itertools.count(1):
        groups = pairs.join(frontier.select("m"), on="m", how="left_semi").select("g").distinct()
        new = (
            pairs.join(groups, on="g", how="left_semi").select("m").distinct()
            .join(reached.select("m"), on="m", how="left_anti")
            .withColumn("distance", F.lit(depth))
        )
        found = observation(f"hops-{depth}")
        frontier = _store(new, f"{run}/reached-{depth}", found, F.count(F.lit(1)).alias("new"))
        if found.get["new"] == 0:
            break
        rounds.append(frontier)
        reached = reduce(DataFrame.unionByName, rounds)
    return reached.select("m", F.col("distance").cast("int").alias("distance"))
