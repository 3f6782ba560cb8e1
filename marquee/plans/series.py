"""How series compare over the years: rivals on air at the same time, and how long series run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions import list_items
from marquee.operators.intervals import nodes_around, nodes_covering
from marquee.operators.ranking import top_k_per_group
from marquee.plans.cleaning import clean_titles

SERIES_TYPES = ("tvSeries", "tvMiniSeries")


def _series(cat: Catalog) -> DataFrame:
    """Cleaned series with a start year and no end before it."""
    return clean_titles(cat.titles).where(
        F.col("titleType").isin(*SERIES_TYPES) & F.col("startYear").isNotNull() & (F.col("endYear").isNull() | (F.col("endYear") >= F.col("startYear")))
    )


def rival_series(cat: Catalog) -> DataFrame:
    """Per series and genre: how many other series of the genre were on air in a common year, and the one
    with the most votes (ties by id; NULL if none has votes). Series without an end year are still on air.

    Two series are rivals if one starts while the other is on air. Both cases are counted over nodes of
    years, so the work per series doesn't depend on how long it runs or how many rivals it has.
    """
    series = _series(cat).join(cat.ratings.select("tconst", "numVotes"), "tconst", "left")
    # Years are numbered in order, which keeps overlaps as they are; still running is after all years.
    years = series.select(F.explode(F.array("startYear", "endYear")).alias("year")).where("year is not null").distinct()
    numbered = years.select("year", F.row_number().over(Window.orderBy("year")).alias("number"))
    # One row per different year.
    starts, ends = (numbered.withColumnsRenamed({"year": column, "number": name}) for column, name in (("startYear", "start"), ("endYear", "end")))
    placed = series.join(starts, "startYear").join(ends, "endYear", "left").select(
        "tconst", "start", F.coalesce("end", F.lit(2**20 - 1)).alias("end"), F.explode(F.array_distinct(list_items("genres"))).alias("genre"),
        F.when(F.col("numVotes").isNotNull(), F.struct((-F.col("numVotes")).alias("votes"), "tconst")).alias("popular"),
    )
    start, end = F.col("start"), F.col("end")
    # Others that start in a series' years, and others that started before and run on into its first year.
    offers = (("starting", nodes_around(start)), ("running", nodes_covering(start + 1, end)))
    wishes = (("starting", nodes_covering(start, end)), ("running", nodes_around(start)))
    spread = lambda cases: reduce(DataFrame.unionByName, [
        placed.select("genre", "tconst", "popular", F.lit(case).alias("case"), F.explode(nodes).alias("at")) for case, nodes in cases
    ]).select("genre", "tconst", "popular", "case", "at.level", "at.node")
    place = ["genre", "case", "level", "node"]
    counts = spread(offers).groupBy(*place).agg(F.count(F.lit(1)).alias("series"))
    # A series is among its own rivals here, so the best two of each node are kept.
    best = top_k_per_group(spread(offers).where("popular is not null"), place, [F.col("popular")], 2).groupBy(*place).agg(F.collect_list("popular").alias("best"))
    found = spread(wishes).join(counts.join(best, place, "left"), place)
    rival = F.array_min(F.filter("best", lambda other: other["tconst"] != F.col("tconst")))
    return found.groupBy("tconst", "genre").agg((F.sum("series") - 1).alias("rivals"), F.min(rival).alias("top")).select(
        "tconst", "genre", "rivals", F.col("top.tconst").alias("top_rival")
    )


def series_survival(cat: Catalog, this_year: int = 2026) -> DataFrame:
    """The chance that a series still runs after a number of years (Kaplan-Meier), per series type.

    Series still on air count as observed up to ``this_year``, never as ended: they leave the series at risk
    at their age without lowering the chance. One row per type and age at which a series ended or was last
    observed.
    """
    ended = F.coalesce(F.col("endYear") <= this_year, F.lit(False))
    ages = _series(cat).where(F.col("startYear") <= this_year).groupBy(
        "titleType", (F.when(ended, F.col("endYear")).otherwise(this_year) - F.col("startYear")).alias("age")
    ).agg(F.count(F.lit(1)).alias("leaving"), F.count_if(ended).alias("ended"))
    by_age = Window.partitionBy("titleType").orderBy("age")
    risk = ages.withColumn("at_risk", F.sum("leaving").over(Window.partitionBy("titleType").orderBy(F.desc("age"))))
    return risk.select(
        "titleType", "age", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_age).alias("survival")
    )
