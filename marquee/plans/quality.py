"""Data-quality checks on the raw catalog: dangling references, unrated titles, and people whose
names collide after normalisation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions import list_items, name_key
from marquee.plans.cleaning import clean_titles

# Every cross-table reference of the catalog: (link name, child table, child column, is a list,
# parent kind). Title ids must exist in titles.tconst, person ids in people.nconst.
REFERENCES = (
    ("ratings.tconst", "ratings", "tconst", False, "title"),
    ("akas.titleId", "akas", "titleId", False, "title"),
    ("principals.tconst", "principals", "tconst", False, "title"),
    ("crew.tconst", "crew", "tconst", False, "title"),
    ("episodes.tconst", "episodes", "tconst", False, "title"),
    ("episodes.parentTconst", "episodes", "parentTconst", False, "title"),
    ("people.knownForTitles", "people", "knownForTitles", True, "title"),
    ("principals.nconst", "principals", "nconst", False, "person"),
    ("crew.directors", "crew", "directors", True, "person"),
    ("crew.writers", "crew", "writers", True, "person"),
)


def validate_catalog_references(cat: Catalog) -> DataFrame:
    """Per reference link: how many non-NULL ids (list elements counted one by one, repeats
    included) were checked and how many name no existing row.

    All links are checked in one pass. References are first counted per (link, id), which
    combines map-side, so the join to the union of title and person ids moves one row per
    distinct id rather than every reference, and an id referenced by a third of all rows is
    one row like any other.
    """
    refs = reduce(DataFrame.unionByName, [
        cat.table(table).select(
            F.lit(link).alias("link"),
            F.lit(kind).alias("kind"),
            (F.explode(list_items(column)) if is_list else F.col(column)).alias("id"),
        ).where(F.col("id").isNotNull())
        for link, table, column, is_list, kind in REFERENCES
    ]).groupBy("link", "kind", "id").agg(F.count(F.lit(1)).alias("_refs"))
    ids = cat.titles.select(F.lit("title").alias("kind"), F.col("tconst").alias("id")).unionByName(
        cat.people.select(F.lit("person").alias("kind"), F.col("nconst").alias("id"))
    ).distinct().withColumn("_found", F.lit(True))
    links = refs.sparkSession.createDataFrame([(r[0],) for r in REFERENCES], "link string")
    counts = (
        refs.join(ids, on=["kind", "id"], how="left")
        .groupBy("link")
        .agg(
            F.sum("_refs").alias("checked"),
            F.sum(F.when(F.col("_found").isNull(), F.col("_refs")).otherwise(0)).alias("orphans"),
        )
    )
    return links.join(counts, on="link", how="left").select(
        "link",
        F.coalesce("checked", F.lit(0)).cast("long").alias("checked"),
        F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"),
    )


def titles_without_ratings(cat: Catalog) -> DataFrame:
    """Cleaned titles with no ratings row at all (a row with a NULL rating still counts)."""
    return (
        clean_titles(cat.titles).join(cat.ratings.select("tconst"), on="tconst", how="left_anti")
        .select("tconst", "titleType", "primaryTitle", "startYear")
    )


def duplicate_person_names(cat: Catalog) -> DataFrame:
    """Groups of two or more different people whose names match after normalisation.

    The key is the name in Unicode NFKC form, case-folded, with outer white space removed and
    inner runs of white space reduced to one space: case and spacing do not matter, accents and
    suffixes such as "Jr." do. Each group lists its ids in ascending order.
    """
    keyed = cat.people.where(F.col("primaryName").isNotNull()).select(
        name_key("primaryName").alias("name_key"), "nconst"
    )
    return (
        keyed.groupBy("name_key")
        .agg(F.sort_array(F.collect_set("nconst")).alias("nconsts"))
        .select("name_key", F.size("nconsts").cast("long").alias("people"), "nconsts")
        .where(F.col("people") >= 2)
    )
