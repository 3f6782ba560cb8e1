"""Questions answered from the titles table alone: filters, per-year and per-decade counts, genre
combinations and long-running series. All read titles through ``clean_titles``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions import decade, has_genre, list_items
from marquee.plans.cleaning import clean_titles

TITLE_COLUMNS = (
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres",
)


def _titles(cat: Catalog) -> DataFrame:
    return clean_titles(cat.titles)


def long_movies(cat: Catalog, min_runtime: int = 120) -> DataFrame:
    """Movies running longer than ``min_runtime`` minutes (unknown runtimes excluded)."""
    return _titles(cat).where((F.col("titleType") == "movie") & (F.col("runtimeMinutes") > min_runtime))


def early_non_adult_titles(cat: Catalog, before_year: int = 1950) -> DataFrame:
    """Non-adult titles of any type that started before ``before_year``."""
    return _titles(cat).where((F.col("isAdult") == 0) & (F.col("startYear") < before_year))


def titles_with_genre(cat: Catalog, genre: str, exact_genre: bool = False) -> DataFrame:
    """Titles of any type whose genres mention ``genre`` (substring test unless ``exact_genre``)."""
    return _titles(cat).where(has_genre("genres", genre, exact=exact_genre))


def comedy_titles(cat: Catalog, genre: str = "Comedy", exact_genre: bool = False) -> DataFrame:
    """Titles of any type whose genres mention Comedy."""
    return titles_with_genre(cat, genre, exact_genre)


def documentary_titles(cat: Catalog, genre: str = "Documentary", exact_genre: bool = False) -> DataFrame:
    """Titles of any type whose genres mention Documentary."""
    return titles_with_genre(cat, genre, exact_genre)


def titles_per_year(cat: Catalog) -> DataFrame:
    """Number of titles per known start year, in year order."""
    return (
        _titles(cat).where(F.col("startYear").isNotNull())
        .groupBy("startYear").agg(F.count(F.lit(1)).alias("count"))
        .orderBy("startYear")
    )


def runtime_by_genre_set(cat: Catalog, split_genres: bool = False) -> DataFrame:
    """Mean runtime per genre combination (the unsplit genres text), longest first.

    With ``split_genres=True`` the mean is per single genre instead (column ``genres`` then holds
    one genre); a title counts once for each genre it lists.
    """
    titles = _titles(cat).where(F.col("runtimeMinutes").isNotNull())
    if split_genres:
        titles = titles.withColumn("genres", F.explode(list_items("genres")))
    return (
        titles.groupBy("genres").agg(F.avg("runtimeMinutes").alias("avg_runtime"))
        .orderBy(F.col("avg_runtime").desc())
    )


def recent_shorts(cat: Catalog, from_year: int = 2015, max_runtime: int = 40) -> DataFrame:
    """Short films from ``from_year`` on that run under ``max_runtime`` minutes."""
    return _titles(cat).where(
        (F.col("titleType") == "short")
        & (F.col("startYear") >= from_year)
        & (F.col("runtimeMinutes") < max_runtime)
    )


def titles_per_decade(cat: Catalog) -> DataFrame:
    """Number of titles per decade of start year (1996 counts in 1990), in decade order."""
    return (
        _titles(cat).where(F.col("startYear").isNotNull())
        .groupBy(decade("startYear").alias("decade")).agg(F.count(F.lit(1)).alias("count"))
        .orderBy("decade")
    )


def movies_of_year(cat: Catalog, year: int = 2020) -> DataFrame:
    """Movies that started in exactly ``year``."""
    return (
        _titles(cat).where((F.col("titleType") == "movie") & (F.col("startYear") == year))
        .select("primaryTitle", "startYear", "runtimeMinutes", "genres")
    )


def animated_movies(cat: Catalog, genre: str = "Animation") -> DataFrame:
    """Animated movies, newest first; movies with no start year come last."""
    return (
        _titles(cat).where((F.col("titleType") == "movie") & has_genre("genres", genre))
        .select("primaryTitle", "startYear", "genres", "runtimeMinutes")
        .orderBy(F.col("startYear").desc_nulls_last())
    )


def long_running_series(cat: Catalog, min_span: int = 5) -> DataFrame:
    """TV series whose run spans at least ``min_span`` years, newest first.

    ``num_seasons`` is the span endYear - startYear in years; the dumps carry no season count for
    a series, and series with no end year are left out.
    """
    span = F.col("endYear") - F.col("startYear")
    return (
        _titles(cat).where((F.col("titleType") == "tvSeries") & (span >= min_span))
        .select("primaryTitle", "startYear", "endYear", span.alias("num_seasons"))
        .orderBy(F.col("startYear").desc())
    )


def titles_by_genre_and_type(cat: Catalog) -> DataFrame:
    """Titles per single genre and title type; a genre listed twice in one title counts twice."""
    return (
        _titles(cat).where(F.col("titleType").isNotNull())
        .select(F.explode(list_items("genres")).alias("genre"), "titleType")
        .groupBy("genre", "titleType").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("genre").asc(), F.col("count").desc())
    )


def titles_by_runtime_and_genre(
    cat: Catalog, min_runtime: int = 120, max_runtime: int = 180, genres: tuple[str, ...] = ("Drama", "Thriller")
) -> DataFrame:
    """Titles of any type running ``min_runtime``..``max_runtime`` minutes that mention any of ``genres``."""
    mentions = F.lit(False)
    for g in genres:
        mentions = mentions | has_genre("genres", g)
    return _titles(cat).where(F.col("runtimeMinutes").between(min_runtime, max_runtime) & mentions)


def genre_pairs(cat: Catalog) -> DataFrame:
    """How often two genres are listed together: per unordered pair (genre_a < genre_b in binary
    order), the number of cleaned titles listing both, of any type.

    Pairs come from one title's own short genre list (each distinct genre once), never from
    joining titles to each other.
    """
    genres = F.array_sort(F.array_distinct(list_items("genres")))
    pairs = F.transform(
        F.sequence(F.lit(0), F.size(genres) - 1),
        lambda i: F.transform(F.slice(genres, i + 2, F.size(genres)), lambda b: F.struct(genres[i].alias("a"), b.alias("b"))),
    )
    return (
        _titles(cat).select(F.explode(F.flatten(pairs)).alias("p"))
        .groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
        .agg(F.count(F.lit(1)).alias("titles"))
    )
