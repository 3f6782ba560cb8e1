"""One complete document per title, gathered from all seven tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions import list_items

CAST_CATEGORIES = ("actor", "actress", "self")


def _people(cat: Catalog) -> DataFrame:
    """Per title, everyone it names: ``named`` holds (role, place, person, name, characters) in order.

    Crew lists and credits are looked up in one join with people, which moves ids and names only. Sets
    drop exact repeats of credit rows before the shuffle; ``row`` keeps rows apart that differ elsewhere.
    """
    crew = [
        cat.crew.select("tconst", F.posexplode(F.array_distinct(list_items(column))).alias("place", "nconst")).select(
            "tconst", F.lit(column).alias("role"), F.col("place").cast("long").alias("place"), "nconst",
            F.lit(None).cast("string").alias("characters"), F.lit("").alias("row"),
        )
        for column in ("directors", "writers")
    ]
    cast = cat.principals.where(F.col("category").isin(*CAST_CATEGORIES)).select(
        "tconst", F.lit("cast").alias("role"), F.col("ordering").try_cast("long").alias("place"), "nconst", "characters",
        F.to_json(F.struct("ordering", "category", "job")).alias("row"),
    )
    names = cat.people.select("nconst", F.col("primaryName").alias("name"))
    entries = crew[0].unionByName(crew[1]).unionByName(cast).join(names, "nconst", "left")
    entry = F.struct("role", "place", "nconst", "name", "characters", "row")
    return entries.groupBy("tconst").agg(F.sort_array(F.collect_set(entry)).alias("named"))


def _named(role: str, *fields: str) -> Column:
    of_role = F.filter("named", lambda x: x["role"] == role)
    return F.coalesce(F.transform(of_role, lambda x: F.struct(*[x[f].alias(f) for f in fields])), F.array())


def title_documents(cat: Catalog) -> DataFrame:
    """Each title with its rating, directors, writers, cast, alternative titles and, for an episode, its series.

    Reads the raw tables and leaves values as they are. Lists without entries are empty, never NULL;
    cast and alternative titles follow the number in ``ordering``; exact repeated rows count once; people
    missing from the people table stay listed without a name. A document holds what belongs to one
    title, so its size doesn't grow with the catalog.
    """
    aka = F.struct(F.col("ordering").try_cast("long").alias("place"), *[c for c in cat.akas.columns if c != "titleId"])
    akas = cat.akas.withColumnRenamed("titleId", "tconst").groupBy("tconst").agg(F.sort_array(F.collect_set(aka)).alias("other"))
    series = cat.titles.select(F.col("tconst").alias("parentTconst"), F.col("primaryTitle").alias("seriesTitle"))
    episodes = cat.episodes.join(series, "parentTconst", "left").select(
        "tconst", F.struct("parentTconst", "seriesTitle", "seasonNumber", "episodeNumber").alias("episode")
    )
    joined = cat.titles
    for part in (cat.ratings, _people(cat), akas, episodes):
        joined = joined.join(part, "tconst", "left")
    return joined.select(
        "tconst", "titleType", "primaryTitle", "startYear",
        F.coalesce(list_items("genres"), F.array().cast("array<string>")).alias("genres"), "averageRating", "numVotes",
        _named("directors", "nconst", "name").alias("directors"), _named("writers", "nconst", "name").alias("writers"),
        _named("cast", "nconst", "name", "characters").alias("cast"),
        F.coalesce(F.transform("other", lambda x: F.struct(x["title"].alias("title"), x["region"].alias("region"), x["language"].alias("language"))), F.array()).alias("akas"),
        "episode",
    )
