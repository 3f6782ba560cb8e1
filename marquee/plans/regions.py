"""Questions over alternative titles: languages, regions, and the most voted titles per region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import AKAS_SCHEMA, Catalog
from marquee.functions import has_genre
from marquee.operators.ranking import top_k_per_group
from marquee.plans.cleaning import clean_akas, clean_titles

AKA_COLUMNS = tuple(f.name for f in AKAS_SCHEMA.fields)


def acclaimed_genre_regions(
    cat: Catalog, genre: str = "Drama", after_year: int = 2010, min_rating: float = 8.5
) -> DataFrame:
    """Recent movies of a genre rated above ``min_rating``, once per alternative title with a region.

    A movie with several akas in one region, or repeated aka rows, gives one row for each.
    """
    movies = clean_titles(cat.titles).where(
        (F.col("titleType") == "movie") & has_genre("genres", genre) & (F.col("startYear") > after_year)
    )
    rated = movies.join(cat.ratings.where(F.col("averageRating") > min_rating), on="tconst")
    akas = clean_akas(cat.akas).select(F.col("titleId").alias("tconst"), "region")
    return rated.join(akas, on="tconst").select("primaryTitle", "averageRating", "region")


def akas_in_language(cat: Catalog, language: str) -> DataFrame:
    """Alternative titles (with a region) in exactly ``language``, all columns."""
    return clean_akas(cat.akas).where(F.col("language") == language)


def ukrainian_akas(cat: Catalog, language: str = "uk") -> DataFrame:
    """Alternative titles in Ukrainian."""
    return akas_in_language(cat, language)


def french_akas(cat: Catalog, language: str = "fr") -> DataFrame:
    """French alternative titles that have a title text."""
    return (
        akas_in_language(cat, language).where(F.col("title").isNotNull())
        .select("title", "region", "language", "types")
    )


def multilingual_titles(cat: Catalog, min_languages: int = 3) -> DataFrame:
    """Titles whose alternative titles use at least ``min_languages`` distinct languages.

    Languages are counted per title before the join, so the join sees one row per title.
    """
    langs = (
        clean_akas(cat.akas).groupBy(F.col("titleId").alias("tconst"))
        .agg(F.count_distinct("language").alias("langs"))
        .where(F.col("langs") >= min_languages)
    )
    return (
        clean_titles(cat.titles).join(langs, on="tconst")
        .select("tconst", "primaryTitle", "titleType", "langs")
        .orderBy(F.col("langs").desc(), F.col("primaryTitle").asc())
    )


def popular_title_akas(cat: Catalog, min_votes: int = 100_000) -> DataFrame:
    """Alternative titles of titles with more than ``min_votes`` votes, with the rating first."""
    popular = cat.ratings.where(F.col("numVotes") > min_votes)
    akas = clean_akas(cat.akas)
    return popular.join(akas, popular["tconst"] == akas["titleId"]).select(
        popular["tconst"], "averageRating", "numVotes", *[akas[c] for c in AKA_COLUMNS]
    )


def akas_by_region_language(cat: Catalog) -> DataFrame:
    """Alternative-title rows per (region, language); a NULL language is its own group."""
    return clean_akas(cat.akas).groupBy("region", "language").agg(F.count(F.lit(1)).alias("title_count"))


def most_voted_per_region(cat: Catalog, top_n: int = 3, distinct: bool = False) -> DataFrame:
    """Per region, the aka rows of titles in the top ``top_n`` vote levels (dense rank, no gaps).

    A title repeats once per alternative title it has in that region; ``distinct=True`` keeps
    one row per (title, region) instead.
    """
    akas = clean_akas(cat.akas).select("titleId", "region")
    if distinct:
        akas = akas.dropDuplicates(["titleId", "region"])
    ratings = cat.ratings.select("tconst", "numVotes")
    joined = akas.join(ratings, akas["titleId"] == ratings["tconst"])
    return top_k_per_group(
        joined, ["region"], [F.col("numVotes").desc_nulls_last()], top_n, "dense_rank", rank_col="dense_rank"
    ).select("titleId", "region", "tconst", "numVotes", "dense_rank")


def approx_titles_per_region(cat: Catalog, relative_sd: float = 0.01) -> DataFrame:
    """Approximate number of distinct titles with an alternative title in each region.

    HyperLogLog++ sketches are merged map-side, so a region holding most rows costs no more
    than any other; the expected relative error is ``relative_sd``.
    """
    return clean_akas(cat.akas).groupBy("region").agg(
        F.approx_count_distinct("titleId", rsd=relative_sd).alias("titles_estimate")
    )


def localized_display_title(cat: Catalog, preferred_type: str = "display") -> DataFrame:
    """The display title of each title in each region.

    Among the title's akas in that region (region and title present), prefer those whose types
    mention ``preferred_type``, then the lowest ordering by numeric value, then the title text in
    binary order. The choice is a ``min`` over a struct, an ordinary aggregate that combines
    map-side, so one row per title and region leaves each map task.
    """
    akas = cat.akas.where(F.col("region").isNotNull() & F.col("title").isNotNull())
    preference = F.struct(
        F.when(F.coalesce(F.col("types").contains(preferred_type), F.lit(False)), 0).otherwise(1).alias("p"),
        F.coalesce(F.col("ordering").try_cast("long"), F.lit(2**62)).alias("o"),
        F.col("title").alias("t"),
    )
    return akas.groupBy("titleId", "region").agg(F.min(preference).alias("_best")).select(
        "titleId", "region", F.col("_best.t").alias("title")
    )
