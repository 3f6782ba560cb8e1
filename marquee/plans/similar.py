"""Titles alike by the people who made them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions import list_items
from marquee.operators.graph import _run_folder, _store
from marquee.plans.cleaning import clean_titles
from marquee.session import observation


def _numbered(ids: DataFrame, path: str) -> DataFrame:
    """The ids (column tconst, each once) with whole numbers from 0 in their order: tconst, number."""
    placed = _store(ids.orderBy("tconst").select("tconst", F.monotonically_increasing_id().alias("at")), path)
    # The upper bits of ``at`` count partitions, the lower 33 rows.
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = F.broadcast(sizes.select("part", F.coalesce(before, F.lit(0)).alias("start")))
    return placed.withColumn("part", part).join(starts, "part").select("tconst", (F.col("start") + row).cast("int").alias("number"))


def _best(title: np.ndarray, weight: np.ndarray, sizes: np.ndarray, others: np.ndarray, k: int) -> pa.RecordBatch:
    """Adds up the weights of each title's partners and keeps the ``k`` heaviest, by number if equal."""
    title, weight = np.repeat(title.astype(np.int64), sizes), np.repeat(weight, sizes)
    apart = title != others
    pair, weight = (title[apart] << 32) | others[apart], weight[apart]
    order = np.lexsort((weight, pair))
    pair, weight = pair[order], weight[order]
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    pair, total = pair[first], np.add.reduceat(weight, first) if len(first) else weight
    order = np.lexsort((pair, -total, pair >> 32))
    pair, total = pair[order], total[order]
    starts = np.flatnonzero(np.diff(pair >> 32, prepend=-1))
    rank = np.arange(len(pair)) - np.repeat(starts, np.diff(starts, append=len(pair))) + 1
    kept = rank <= k
    return pa.RecordBatch.from_arrays(
        [pa.array((pair[kept] >> 32).astype(np.int32)), pa.array(rank[kept].astype(np.int32)),
         pa.array((pair[kept] & 0xFFFFFFFF).astype(np.int32)), pa.array(total[kept])],
        ["number", "rank", "other", "similarity"],
    )


def _best_partners(k: int):
    """Reads rows (number, weight, others) in order of number; a title may go on in the next batch."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.Table) -> pa.RecordBatch:
            others = rows["others"].combine_chunks()
            return _best(
                rows["number"].to_numpy(), rows["weight"].to_numpy(), others.value_lengths().to_numpy(), others.flatten().to_numpy(), k
            )

        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            numbers = rows["number"].to_numpy()
            done = int(np.searchsorted(numbers, numbers[-1])) if len(numbers) else 0
            if done:
                yield found(rows.slice(0, done))
            held = rows.slice(done)
        if held is not None and held.num_rows:
            yield found(held)

    return best


def similar_titles(cat: Catalog, k: int = 10, tolerance: float = 0.01) -> DataFrame:
    """For each cleaned title, up to ``k`` titles that share the most people with it, best first.

    A person weighs 1 / the number of titles they worked on; two titles are as similar as the people
    they share weigh together. Each title leaves out its busiest people as long as they weigh no more
    than ``tolerance`` together, so a similarity is at most that much too low. Whoever is left in a title of
    n people worked on at most n / ``tolerance`` titles: a person with a tenth of all credits pairs nothing,
    and the pairs per title don't grow with the catalog.

    A title receives each person's titles as one list of numbers and adds them up in place, so pairs of
    titles are never rows of their own.
    """
    run = _run_folder(cat.titles, "similar")
    titles = _numbered(clean_titles(cat.titles).select("tconst").where("tconst is not null").distinct(), f"{run}/titles")
    credits = cat.principals.select("tconst", "nconst")
    for column in ("directors", "writers"):
        credits = credits.unionByName(cat.crew.select("tconst", F.explode(list_items(column)).alias("nconst")))
    credits = _store(credits.where(F.col("nconst").isNotNull()).join(titles, "tconst").select("number", "nconst").distinct(), f"{run}/credits")
    worked = credits.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles"))
    lightest_first = Window.partitionBy("number").orderBy(F.col("titles").desc(), "nconst").rowsBetween(Window.unboundedPreceding, 0)
    seen = observation("similar")
    told = _store(
        credits.join(worked, "nconst").withColumn("up_to", F.sum(1 / F.col("titles")).over(lightest_first))
        .where(F.col("up_to") > tolerance * 0.999).select("number", "nconst", "titles"),
        f"{run}/told", seen, F.max("titles").alias("busiest"),
    )
    lists = credits.join(worked.where(F.col("titles").between(2, seen.get["busiest"] or 0)).select("nconst"), "nconst").groupBy("nconst").agg(
        F.collect_list("number").alias("others")
    )
    shared = told.where("titles > 1").join(lists, "nconst").select("number", (1 / F.col("titles")).alias("weight"), "others")
    best = shared.repartition("number").sortWithinPartitions("number").mapInArrow(
        _best_partners(k), "number int, rank int, other int, similarity double"
    )
    named = best.join(titles, "number").select("tconst", "rank", F.col("other").alias("number"), "similarity")
    return named.join(titles.withColumnRenamed("tconst", "similar_tconst"), "number").select("tconst", "rank", "similar_tconst", "similarity")
