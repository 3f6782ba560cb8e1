"""Mixing sources to target weights by repeating and leaving out documents.

A source's target is its weight's share of all words, but at most a few times what it has; what is
cut off is shared again among the others. Target over size is the source's repetition rate: each
document is taken as often as the rate's whole part says, and once more with the probability of the
rest. The draws come from hashes, so reruns agree; they are spread evenly over a source's documents in
order of size, which keeps the words taken close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import spaced_words

GROUP = 50_000


def source_targets(sizes: DataFrame, n_weights: int = 3, most: int = 3) -> DataFrame:
    """``source``, ``source_size``, ``source_docs`` and ``target`` from rows with source and size.

    Sources in order of code points, the missing one last, weigh 1, 2, ... ``n_weights``, and again.
    All targets together are the sum of all sizes; none exceeds ``most`` times its source's size.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    # The windows run over one row per source.
    weight = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % n_weights + 1
    sources = sources.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    all_of = Window.partitionBy()
    # In order of cap by weight, the sources cut off come first. If all before one are cut off, the
    # others get 'level' words for each unit of weight; it is highest where that is just right.
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_of) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    shared = F.sum("weight").over(all_of) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = sources.withColumn("level", left / shared)
    target = F.least(F.col("cap").cast("double"), F.max("level").over(all_of) * F.col("weight"))
    return levels.select("source", "source_size", "source_docs", target.alias("target"))


def _uniform(*columns: Column | str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)


def _planned(docs: DataFrame, seed: int) -> DataFrame:
    """Each row of ``docs`` as ``doc`` and its plan as ``mix``, so that no names of theirs can clash."""
    sized = docs.select(F.struct("*").alias("doc"), "source", "doc_id", F.size(spaced_words(F.col("text"))).cast("long").alias("size"))
    targets = source_targets(sized.select("source", "size")).withColumnRenamed("source", "target_source")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A source's documents are ordered in groups of bounded size, however many it has.
    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("source_docs") / GROUP))
    placed = joined.withColumn("group", group).withColumn("rate", rate)
    place = F.row_number().over(Window.partitionBy("source", "group").orderBy(F.desc("size"), F.xxhash64(F.lit(seed), "doc_id"), "doc_id"))
    part = F.col("rate") - F.floor("rate")
    start = _uniform(F.lit(seed), F.coalesce("source", F.lit("")), F.col("source").isNull(), "group")
    once_more = F.floor(F.col("place") * part + start) - F.floor((F.col("place") - 1) * part + start)
    copies = (F.floor("rate") + once_more).cast("int")
    return placed.withColumn("place", place).select("doc", F.struct("size", "source_size", "target", copies.alias("copies")).alias("mix"))


def plan_mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """All columns of ``docs`` and, under ``mix``: size, source_size, target and copies.

    Missing and empty texts have size 0 and count as documents of their source; rows without a source
    form one of their own; repeated rows are drawn one by one.
    """
    if "mix" in map(str.lower, docs.columns):
        raise ValueError("the documents already have a column mix")
    return _planned(docs, seed).select("doc.*", "mix")


def mixed(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: every document as often as planned, with its own columns."""
    planned = _planned(docs, seed).where("mix.copies > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1), "mix.copies"))).select("doc.*")
