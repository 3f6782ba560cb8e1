"""Overlap of intervals by halving: a line of whole numbers is split in two again and again.

An interval is covered by a few of the pieces (nodes), at most two of each size; a point lies in one
piece of each size. A point is in an interval exactly if they have one node in common. So overlaps can
be counted and ranked with equality joins on nodes, and a long interval costs hardly more than a short one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = 20


def nodes_around(point: Column) -> Column:
    """The nodes that hold a point from 0 to 2^20 - 1."""
    return F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), lambda k: F.struct(k.alias("level"), F.floor(point / F.pow(F.lit(2), k)).alias("node")))


def nodes_covering(start: Column, end: Column) -> Column:
    """The fewest nodes that together hold exactly the points from start to end; none if end < start."""

    def ends(k: Column) -> Column:
        low, high = F.ceil(start / F.pow(F.lit(2), k)), F.floor((end + 1) / F.pow(F.lit(2), k)) - 1
        node = lambda place, needed: F.when(needed & (low <= high), F.struct(k.alias("level"), place.alias("node")))
        return F.array(node(low, F.pmod(low, F.lit(2)) == 1), node(high, F.pmod(high, F.lit(2)) == 0))

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), ends)))
