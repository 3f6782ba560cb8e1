"""Questions that join titles to ratings: thresholds, per-type and per-decade means, and the best
or most voted titles per year or genre combination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions import decade, exact_mean, round_half_up_mean, tenths
from marquee.operators.ranking import top_k_per_group
from marquee.plans.cleaning import clean_titles
from marquee.plans.titles import TITLE_COLUMNS

RATED_COLUMNS = TITLE_COLUMNS + ("averageRating", "numVotes")


def rated_titles(cat: Catalog, condition: Column | None = None) -> DataFrame:
    """Cleaned titles joined to their ratings row (inner), optionally filtered: the nine title
    columns, then averageRating and numVotes."""
    joined = clean_titles(cat.titles).join(cat.ratings, on="tconst", how="inner")
    if condition is not None:
        joined = joined.where(condition)
    return joined.select(*RATED_COLUMNS)


def highly_rated_titles(cat: Catalog, min_rating: float = 8.0) -> DataFrame:
    """Titles of any type rated above ``min_rating``."""
    return rated_titles(cat, F.col("averageRating") > min_rating)


def titles_over_100k_votes(cat: Catalog, min_votes: int = 100_000) -> DataFrame:
    """Titles of any type with more than ``min_votes`` votes."""
    return rated_titles(cat, F.col("numVotes") > min_votes)


def titles_over_50k_votes(cat: Catalog, min_votes: int = 50_000) -> DataFrame:
    """Titles of any type with more than ``min_votes`` votes."""
    return rated_titles(cat, F.col("numVotes") > min_votes)


def top_rated_series(cat: Catalog, min_rating: float = 8.5) -> DataFrame:
    """TV series (mini-series excluded) rated ``min_rating`` or higher."""
    return rated_titles(cat, (F.col("titleType") == "tvSeries") & (F.col("averageRating") >= min_rating))


def rating_by_title_type(cat: Catalog) -> DataFrame:
    """Unweighted mean rating per title type (NULL type is a group), highest first.

    Means are computed exactly (integer tenths summed, divided once), so they do not depend on the
    order rows are added in.
    """
    return (
        rated_titles(cat)
        .groupBy("titleType")
        .agg(exact_mean(F.sum(tenths("averageRating")), F.count("averageRating")).alias("avg_rating"))
        .orderBy(F.col("avg_rating").desc_nulls_last())
    )


def _movies_with_year(cat: Catalog) -> DataFrame:
    return rated_titles(cat, (F.col("titleType") == "movie") & F.col("startYear").isNotNull())


def best_movie_per_year(cat: Catalog) -> DataFrame:
    """The highest-rated movie of each start year (ties by tconst), with no vote minimum."""
    order = [F.col("averageRating").desc_nulls_last(), F.col("tconst").asc()]
    return top_k_per_group(_movies_with_year(cat), ["startYear"], order, 1, "row_number")


def most_voted_movies_per_year(cat: Catalog, top_n: int = 3) -> DataFrame:
    """Movies ranked in the top ``top_n`` by votes within their start year, ties included."""
    return top_k_per_group(
        _movies_with_year(cat), ["startYear"], [F.col("numVotes").desc_nulls_last()], top_n, "rank"
    )


def yearly_vote_chart(cat: Catalog, top_n: int = 3) -> DataFrame:
    """The top ``top_n`` movies by votes of each year as a chart sorted by year, then rank."""
    return (
        most_voted_movies_per_year(cat, top_n)
        .select("startYear", "rank", "primaryTitle", "numVotes", "averageRating")
        .orderBy("startYear", "rank")
    )


def _movies(cat: Catalog) -> DataFrame:
    return rated_titles(cat, F.col("titleType") == "movie")


def _movies_by_genre(cat: Catalog, split_genres: bool) -> DataFrame:
    movies = _movies(cat)
    if split_genres:
        movies = movies.withColumn("genres", F.explode(F.array_distinct(F.split("genres", ","))))
    return movies


def best_movies_per_genre_set(cat: Catalog, top_n: int = 5, split_genres: bool = False) -> DataFrame:
    """Up to ``top_n`` best-rated movies per genre combination (ties by tconst).

    With ``split_genres=True`` the groups are single genres (column ``genres`` holds one genre),
    so a movie can appear once under each of its genres.
    """
    order = [F.col("averageRating").desc_nulls_last(), F.col("tconst").asc()]
    return top_k_per_group(_movies_by_genre(cat, split_genres), ["genres"], order, top_n, "row_number")


def most_voted_per_genre_set(cat: Catalog, split_genres: bool = False) -> DataFrame:
    """The most-voted movie of each genre combination (ties by tconst); single genres with
    ``split_genres=True``."""
    order = [F.col("numVotes").desc_nulls_last(), F.col("tconst").asc()]
    return top_k_per_group(_movies_by_genre(cat, split_genres), ["genres"], order, 1, "row_number")


def movie_rating_by_decade(cat: Catalog, min_movies: int = 50) -> DataFrame:
    """Movie count and mean rating (rounded half-up to 2 places) per decade with enough movies."""
    return (
        _movies_with_year(cat)
        .groupBy(decade("startYear").alias("decade"))
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.sum(tenths("averageRating")).alias("_s"),
            F.count("averageRating").alias("_n"),
        )
        .where(F.col("movie_count") >= min_movies)
        .select("decade", "movie_count", round_half_up_mean(F.col("_s"), F.col("_n")).alias("avg_rating"))
        .orderBy("decade")
    )


def genre_trend_by_decade(cat: Catalog) -> DataFrame:
    """Per decade and single genre: titles, how many are rated, and their exact mean rating.

    Each distinct genre of a title counts once; titles without a start year are left out.
    """
    titles = clean_titles(cat.titles).where(F.col("startYear").isNotNull()).select(
        "tconst", decade("startYear").alias("decade"), "genres"
    )
    ratings = cat.ratings.select("tconst", "averageRating", F.lit(1).alias("_rated"))
    # Join one row per title, then explode: the join moves titles, not (title, genre) rows.
    return (
        titles.join(ratings, on="tconst", how="left")
        .withColumn("genre", F.explode(F.array_distinct(F.split("genres", ","))))
        .groupBy("decade", "genre")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.count("_rated").alias("rated"),
            exact_mean(F.sum(tenths("averageRating")), F.count("averageRating")).alias("avg_rating"),
        )
    )


def rating_rollup_by_type_decade(cat: Catalog) -> DataFrame:
    """Rated title counts and exact mean ratings per (titleType, decade), per titleType, and in
    total. ``level`` is 0, 1 or 2 for those three, telling a subtotal's NULL from a NULL group."""
    rated = rated_titles(cat).select("titleType", decade("startYear").alias("decade"), "averageRating")
    return rated.rollup("titleType", "decade").agg(
        (F.grouping("titleType") + F.grouping("decade")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("titles"),
        exact_mean(F.sum(tenths("averageRating")), F.count("averageRating")).alias("avg_rating"),
    ).select("titleType", "decade", "level", "titles", "avg_rating")


def approx_vote_quantiles_by_type(
    cat: Catalog, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of vote counts per title type (NULL type a group), one row per
    (titleType, quantile). The rank error is at most n / ``accuracy``; groups with no votes give
    NULL values."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_type = rated_titles(cat).groupBy("titleType").agg(
        F.percentile_approx("numVotes", qs, accuracy).alias("_values")
    )
    return per_type.select("titleType", F.posexplode(qs).alias("_i", "quantile"), "_values").select(
        "titleType", "quantile", F.element_at("_values", F.col("_i") + 1).cast("int").alias("value")
    )


def weighted_movie_chart(cat: Catalog, top_n: int = 250, prior_votes: int = 1000) -> DataFrame:
    """The best movies by a rating that counts ``prior_votes`` votes at the mean rating of all movies
    beside a movie's own, so that a handful of votes can't top the chart. Ties go to more votes, then
    to the smaller id."""
    movies = rated_titles(cat, (F.col("titleType") == "movie") & F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())
    typical = movies.select(exact_mean(F.sum(tenths("averageRating")), F.count("averageRating"))).scalar()
    weighted = (F.col("numVotes") * F.col("averageRating") + prior_votes * typical) / (F.col("numVotes") + prior_votes)
    best = movies.withColumn("weighted_rating", weighted).orderBy(F.desc("weighted_rating"), F.desc("numVotes"), "tconst").limit(top_n)
    # The window runs over the chart's rows only.
    place = F.row_number().over(Window.orderBy(F.desc("weighted_rating"), F.desc("numVotes"), "tconst"))
    return best.select(
        place.alias("rank"), "tconst", "primaryTitle", "startYear", "averageRating", "numVotes", "weighted_rating"
    )
