"""Closed frequent itemsets: groups of members that keep sharing the same groups."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import _run_folder, _store, shared_group_pairs


def closed_sets(masks: list[int], whole: int, support: int) -> Iterator[tuple[list[int], int]]:
    """Every set of items that can't grow without losing a basket, with the baskets that hold it all.

    ``masks`` has the baskets of each item as the bits of a number, and ``whole`` all baskets. Each set is
    reached once: from its part before the item that was added last (prefix-preserving extension).
    """
    holders = lambda baskets: [i for i, mask in enumerate(masks) if mask & baskets == baskets]
    waiting = [(whole, holders(whole), -1)]
    while waiting:
        baskets, items, last = waiting.pop()
        yield items, baskets
        inside = set(items)
        for i in range(last + 1, len(masks)):
            if i not in inside and (fewer := baskets & masks[i]).bit_count() >= support:
                grown = holders(fewer)
                if all(j in inside for j in grown if j < i):
                    waiting.append((fewer, grown, i))


def recurring_sets(pairs: DataFrame, min_size: int = 3, min_shared: int = 3) -> DataFrame:
    """Sets of at least ``min_size`` members that share at least ``min_shared`` groups and can't grow without
    losing one: members (sorted array), shared. ``pairs`` has columns g and m, each pair once.

    Each set belongs to its member in the fewest groups, who only looks at members in more groups that share
    enough with it. So somebody in a third of all groups looks at hardly anybody, and no task gets more than
    one member's shared groups. What a member finds may still grow by members in fewer groups: of all sets
    found with the same groups, the largest is the one that can't.
    """
    run = _run_folder(pairs, "itemsets")
    pairs = _store(pairs.select("g", "m"), f"{run}/pairs")
    alike = shared_group_pairs(pairs, min_shared, with_groups=True)
    busy = pairs.groupBy("m").agg(F.count(F.lit(1)).alias("n"))
    place = lambda side: busy.select(F.col("m").alias(side), F.struct("n", "m").alias(f"{side}_place"))
    others = alike.join(place("a"), "a").join(place("b"), "b").select(
        F.least("a_place", "b_place")["m"].alias("m"), F.greatest("a_place", "b_place")["m"].alias("other"), "groups"
    )
    tables = others.groupBy("m").agg(F.sort_array(F.collect_list(F.struct("other", "groups"))).alias("others")).where(F.size("others") >= min_size - 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, table in zip(batch.column(0), batch.column(1)):
                owner, table = owner.as_py(), table.as_py()
                groups = sorted({group for row in table for group in row["groups"]})
                bit = {group: 1 << i for i, group in enumerate(groups)}
                masks = [sum(bit[group] for group in row["groups"]) for row in table]
                sets, shared = [], []
                for items, baskets in closed_sets(masks, (1 << len(groups)) - 1, min_shared):
                    if len(items) >= min_size - 1:
                        sets.append(sorted([owner, *(table[i]["other"] for i in items)]))
                        shared.append([group for i, group in enumerate(groups) if baskets >> i & 1])
                    if len(sets) == 1000:
                        yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(shared)], names=["members", "groups"])
                        sets, shared = [], []
                if sets:
                    yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array(shared)], names=["members", "groups"])

    kind = pairs.schema
    found = tables.mapInArrow(find, f"members array<{kind['m'].dataType.simpleString()}>, groups array<{kind['g'].dataType.simpleString()}>")
    return found.groupBy("groups").agg(F.max_by("members", F.size("members")).alias("members")).select("members", F.size("groups").cast("long").alias("shared"))
