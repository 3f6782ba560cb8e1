"""Questions about people: actors, directors and writers, through credits and crew lists.

Crew lists are comma-separated ids. Per-row list arithmetic (``size``, ``filter``,
``arrays_overlap``) replaces self-joins of exploded lists, so no question materialises
directors x writers for a title. Counting happens before the name lookup, so the people table
joins one row per counted person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions import decade, exact_mean, list_items, tenths
from marquee.operators.ranking import global_row_number, top_k_per_group
from marquee.plans.cleaning import clean_crew, clean_people, clean_titles


def _names(cat: Catalog, key: str) -> DataFrame:
    """Cleaned people as (key, primaryName) for a lookup join on ``key``."""
    return clean_people(cat.people).select(F.col("nconst").alias(key), "primaryName")


def actors_in_top_titles(cat: Catalog, min_rating: float = 9.0, category: str = "actor") -> DataFrame:
    """Actor credits on titles rated ``min_rating`` or higher, with the actor's name.

    One row per credit row; 'actress' and 'self' credits are a different category.
    """
    top = clean_titles(cat.titles).join(cat.ratings.where(F.col("averageRating") >= min_rating), on="tconst")
    credits = cat.principals.where(F.col("category") == category).select("tconst", "nconst")
    people = clean_people(cat.people).select("nconst", "primaryName")
    return (
        top.join(credits, on="tconst").join(people, on="nconst")
        .select("primaryTitle", "averageRating", "primaryName")
    )


def actor_credit_ranking(
    cat: Catalog, category: str = "actor", prefix_len: int = 7, distinct: bool = False
) -> DataFrame:
    """Every named actor numbered 1..n by actor credit rows (most first, ties by id); with
    ``distinct=True``, by distinct titles instead of credit rows.

    People missing from the cleaned people table are dropped before numbering, so they leave no
    gap. Numbering uses whole-table offsets rather than a single-partition window; the counts it
    reads twice are the same (nconst, movie_count) plan, so Spark shares that shuffle, and the
    name is looked up after numbering.
    """
    people = clean_people(cat.people).select("nconst", "primaryName")
    counts = (
        cat.principals.where(F.col("category") == category)
        .groupBy("nconst")
        .agg((F.count_distinct("tconst") if distinct else F.count(F.lit(1))).alias("movie_count"))
        .join(people.select("nconst"), on="nconst", how="left_semi")
    )
    ranked = global_row_number(counts, "movie_count", "nconst", prefix_len=prefix_len)
    return ranked.join(people, on="nconst").select("rank", "primaryName", "movie_count")


def _director_credits(cat: Catalog, titles: DataFrame) -> DataFrame:
    """(title columns, director) pairs: the given titles joined to cleaned crew, directors split."""
    crew = clean_crew(cat.crew).select("tconst", "directors")
    return titles.join(crew, on="tconst").withColumn("director", F.explode(list_items("directors")))


def _rated_movies(cat: Catalog) -> DataFrame:
    return clean_titles(cat.titles).where(F.col("titleType") == "movie").join(cat.ratings, on="tconst")


def directors_with_most_hits(cat: Catalog, min_rating: float = 8.0, top_n: int = 10) -> DataFrame:
    """The ``top_n`` named directors with the most movies rated above ``min_rating`` (ties by id)."""
    hits = _rated_movies(cat).where(F.col("averageRating") > min_rating).select("tconst")
    counts = _director_credits(cat, hits).groupBy("director").agg(F.count(F.lit(1)).alias("count"))
    return (
        counts.join(_names(cat, "director"), on="director")
        .orderBy(F.col("count").desc(), F.col("director").asc())
        .limit(top_n)
        .select("director", "primaryName", "count")
    )


def writer_directors(cat: Catalog) -> DataFrame:
    """People who direct and write the same title: per person, the matching (director entry,
    writer entry) pairs summed over all crew rows. Directors "a,a" with writers "a" give 2."""
    crew = clean_crew(cat.crew).select(
        F.explode(list_items("directors")).alias("person"),
        F.coalesce(list_items("writers"), F.array().cast("array<string>")).alias("_writers"),
    )
    matches = F.size(F.filter("_writers", lambda w: w == F.col("person")))
    return (
        crew.groupBy("person").agg(F.sum(matches).alias("movie_count"))
        .where(F.col("movie_count") > 0)
        .orderBy(F.col("movie_count").desc())
    )


def director_ratings(cat: Catalog, min_movies: int = 5) -> DataFrame:
    """Movie count and exact mean rating per named director with at least ``min_movies`` rated movies."""
    credits = _director_credits(cat, _rated_movies(cat).select("tconst", "averageRating"))
    stats = (
        credits.groupBy("director")
        .agg(
            F.count(F.lit(1)).alias("movieCount"),
            exact_mean(F.sum(tenths("averageRating")), F.count("averageRating")).alias("avgRating"),
        )
        .where(F.col("movieCount") >= min_movies)
    )
    return (
        stats.join(_names(cat, "director"), on="director")
        .select("director", "primaryName", "movieCount", "avgRating")
        .orderBy(F.col("avgRating").desc_nulls_last())
    )


def best_director_per_decade(cat: Catalog, min_movies: int = 3) -> DataFrame:
    """The best-rated named director of each decade among those with ``min_movies`` rated movies in
    it; tied directors are all kept with rank 1.

    Means are exact (integer tenths), so equal sets of ratings tie exactly.
    """
    movies = _rated_movies(cat).where(F.col("startYear").isNotNull()).select(
        "tconst", decade("startYear").alias("decade"), "averageRating"
    )
    stats = (
        _director_credits(cat, movies)
        .groupBy("decade", "director")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            exact_mean(F.sum(tenths("averageRating")), F.count("averageRating")).alias("avgRating"),
        )
        .where(F.col("_n") >= min_movies)
        .join(_names(cat, "director"), on="director")
    )
    return (
        top_k_per_group(stats, ["decade"], [F.col("avgRating").desc_nulls_last()], 1, "rank")
        .select("decade", "director", "primaryName", "avgRating", "rank")
        .orderBy("decade")
    )


def writer_collaborations(cat: Catalog, min_pairings: int = 1, distinct: bool = False) -> DataFrame:
    """Writers with more than ``min_pairings`` (title, director) pairings, counted without
    deduplication: each writer entry adds the number of director entries of its row.

    With ``distinct=True`` each (title, director) pairing counts once per writer, and pairing
    with oneself does not count.
    """
    crew = clean_crew(cat.crew).where(F.col("directors").isNotNull() & F.col("writers").isNotNull())
    if distinct:
        pairings = (
            crew.select("tconst", F.explode(F.array_distinct(list_items("writers"))).alias("writer"),
                        F.array_distinct(list_items("directors")).alias("_ds"))
            .select("writer", F.size(F.array_remove("_ds", F.col("writer"))).alias("_d"))
        )
    else:
        pairings = crew.select(
            F.explode(list_items("writers")).alias("writer"), F.size(list_items("directors")).alias("_d")
        )
    counts = (
        pairings.groupBy("writer").agg(F.sum("_d").alias("director_count"))
        .where(F.col("director_count") > min_pairings)
    )
    return (
        counts.join(_names(cat, "writer"), on="writer")
        .select("writer", "primaryName", "director_count")
        .orderBy(F.col("director_count").desc())
    )


# Group labels of dual_role_comparison; the second uses the not-equal sign U+2260.
SAME_PERSON_LABEL = "Director = Writer"
DIFFERENT_PEOPLE_LABEL = "Director ≠ Writer"


def dual_role_comparison(cat: Catalog) -> DataFrame:
    """Movies where a director also wrote versus movies whose directors and writers are disjoint:
    count, mean rating and mean votes per group."""
    crew = clean_crew(cat.crew).where(F.col("directors").isNotNull() & F.col("writers").isNotNull())
    movies = _rated_movies(cat).join(crew, on="tconst")
    role = F.when(
        F.arrays_overlap(list_items("directors"), list_items("writers")), F.lit(SAME_PERSON_LABEL)
    ).otherwise(F.lit(DIFFERENT_PEOPLE_LABEL))
    return (
        movies.groupBy(role.alias("role_type"))
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            exact_mean(F.sum(tenths("averageRating")), F.count("averageRating")).alias("avg_rating"),
            F.avg("numVotes").alias("avg_votes"),
        )
        .orderBy("role_type")
    )


def director_genre_counts(cat: Catalog, min_titles: int = 3, top_n: int | None = None) -> DataFrame:
    """Every (named director, genre) with at least ``min_titles`` titles of any type; with
    ``top_n``, only each director's ``top_n`` genres by count (ties kept)."""
    titles = clean_titles(cat.titles).select("tconst", "genres")
    counts = (
        _director_credits(cat, titles)
        .withColumn("genre", F.explode(list_items("genres")))
        .groupBy("director", "genre").agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= min_titles)
    )
    if top_n is not None:
        counts = top_k_per_group(counts, ["director"], [F.col("count").desc()], top_n, "rank", rank_col="_r")
    return (
        counts.join(_names(cat, "director"), on="director")
        .select("director", "primaryName", "genre", "count")
        .orderBy(F.col("count").desc())
    )


def titles_by_director(
    cat: Catalog, director_name: str = "Tamsin Whitlock", include_codirected: bool = False
) -> DataFrame:
    """Crew rows whose sole director's name matches ``%director_name%`` (SQL LIKE, case-sensitive;
    ``%`` and ``_`` in the name act as wildcards), with that person's details.

    The whole directors text must equal the person's id, so co-directed titles never match;
    ``include_codirected=True`` matches any listed director instead (a row per matching one).
    """
    people = clean_people(cat.people).where(F.col("primaryName").like(f"%{director_name}%"))
    crew = clean_crew(cat.crew)
    if include_codirected:
        listed = crew.withColumn("_director", F.explode(list_items("directors")))
        return listed.join(people, listed["_director"] == people["nconst"]).select(
            *[listed[c] for c in crew.columns], people["*"]
        )
    return crew.join(people, crew["directors"] == people["nconst"]).select(crew["*"], people["*"])


def credits_by_category(cat: Catalog) -> DataFrame:
    """Credit rows per category (not job); a NULL category is its own group."""
    return cat.principals.groupBy("category").agg(F.count(F.lit(1)).alias("entry_count"))


def top_billed_cast(cat: Catalog, top_n: int = 3, categories: tuple[str, ...] = ("actor", "actress", "self")) -> DataFrame:
    """The first ``top_n`` billed performers of each title, by the numeric value of ``ordering``.

    Exact repeated credit rows count once. Copies of a credit share its (title, ordering), so a
    dense rank gives them the same billing and they collapse after the ranking, on data already
    clustered by title: the credits table is shuffled once, not once to deduplicate and again to
    rank. ``billing`` is 1..top_n in billing order.
    """
    performers = (
        cat.principals.where(F.col("category").isin(*categories))
        .select("tconst", "ordering", "nconst", "category", "characters")
        .withColumn("_order", F.col("ordering").try_cast("long"))
    )
    order = [F.col("_order").asc_nulls_last(), F.col("ordering").asc()]
    ranked = top_k_per_group(performers, ["tconst"], order, top_n, "dense_rank", rank_col="billing")
    return ranked.dropDuplicates(["tconst", "billing", "nconst", "category", "characters"]).select(
        "tconst", "billing", "nconst", "category", "characters"
    )


def person_known_for_titles(cat: Catalog) -> DataFrame:
    """Each person's known-for list resolved to the titles it names; ids naming no title drop out.

    A title listed twice for one person gives one row.
    """
    known = cat.people.select(
        "nconst", "primaryName", F.explode(F.array_distinct(list_items("knownForTitles"))).alias("tconst")
    )
    return known.join(cat.titles.select("tconst", "primaryTitle", "startYear"), on="tconst").select(
        "nconst", "primaryName", "tconst", "primaryTitle", "startYear"
    )


def director_career_summary(cat: Catalog) -> DataFrame:
    """Per director id: titles directed, first and last start year, rated titles and their exact
    mean rating, with the director's name (NULL when the id names nobody).

    Each (title, director) counts once even if a crew list repeats the director.
    """
    crew = clean_crew(cat.crew).select("tconst", "directors")
    titles = clean_titles(cat.titles).select("tconst", "startYear")
    ratings = cat.ratings.select("tconst", "averageRating", F.lit(1).alias("_rated"))
    # Join one row per title, then explode the directors of each.
    stats = (
        crew.join(titles, on="tconst").join(ratings, on="tconst", how="left")
        .withColumn("director", F.explode(F.array_distinct(list_items("directors"))))
        .groupBy("director")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.min("startYear").alias("first_year"),
            F.max("startYear").alias("last_year"),
            F.count("_rated").alias("rated_titles"),
            exact_mean(F.sum(tenths("averageRating")), F.count("averageRating")).alias("avg_rating"),
        )
    )
    names = cat.people.select(F.col("nconst").alias("director"), "primaryName")
    return stats.join(names, on="director", how="left").select(
        "director", "primaryName", "titles", "first_year", "last_year", "rated_titles", "avg_rating"
    )


def people_by_profession(cat: Catalog) -> DataFrame:
    """People per single profession of the cleaned people table; a person listing a profession
    twice counts once for it. Sorted by count descending, then profession."""
    professions = clean_people(cat.people).select(
        "nconst", F.explode(F.array_distinct(list_items("primaryProfession"))).alias("profession")
    )
    return (
        professions.groupBy("profession").agg(F.count(F.lit(1)).alias("people"))
        .orderBy(F.col("people").desc(), F.col("profession"))
    )


def performer_age_by_decade(cat: Catalog) -> DataFrame:
    """Mean age of actors and actresses in the movies of each decade. A credit counts once per movie,
    person and category; birth years that aren't four digits and ages outside 0 to 120 are left out."""
    movies = clean_titles(cat.titles).where((F.col("titleType") == "movie") & F.col("startYear").isNotNull())
    credits = cat.principals.where(F.col("category").isin("actor", "actress")).select("tconst", "nconst", "category").distinct()
    born = F.regexp_extract("birthYear", r"^\s*([0-9]{4})\s*$", 1)
    people = cat.people.select("nconst", born.alias("born")).where(F.col("born") != "")
    aged = (
        credits.join(movies.select("tconst", "startYear"), "tconst").join(people, "nconst")
        .select(decade("startYear").alias("decade"), "category", (F.col("startYear") - F.col("born").cast("int")).alias("age"))
    )
    return aged.where(F.col("age").between(0, 120)).groupBy("decade", "category").agg(
        F.count("age").alias("credits"), F.avg("age").alias("mean_age")
    )
