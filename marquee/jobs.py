"""Entry points: each job takes a SparkSession and the folder holding the catalog's stored tables
(``<folder>/<table>.parquet``) and returns the query's lazy DataFrame.

A data team schedules these directly; the functions they wrap take a :class:`Catalog` and can be
used on any set of DataFrames.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import TABLE_SCHEMAS, Catalog
from marquee.plans import (
    cleaning, documents, duplicates, episodes, network, people, prediction, profiling, quality, quarantine, ratings, reach, regions,
    report, search, series, similar, titles,
)
from marquee.session import stable_key, work_path
from marquee.sources import csv_sink
from marquee.sources.paths import exists, table_stream_location, table_version
from marquee.sources.snapshots import refresh_from_dumps
from marquee.streaming import feed

Job = Callable[[SparkSession, str], DataFrame]


def catalog_job(query: Callable[[Catalog], DataFrame]) -> Job:
    """Wrap a catalog query as a job over the stored tables in a folder."""

    @functools.wraps(query)
    def run(spark: SparkSession, catalog_dir: str) -> DataFrame:
        return query(Catalog.from_parquet(spark, catalog_dir))

    return run


# Cleaning rules.
clean_titles = catalog_job(cleaning.clean_titles_query)
clean_crew = catalog_job(cleaning.clean_crew_query)
clean_episodes = catalog_job(cleaning.clean_episodes_query)
clean_akas = catalog_job(cleaning.clean_akas_query)
clean_people = catalog_job(cleaning.clean_people_query)

# Runtimes, ratings and yearly leaders.
acclaimed_genre_regions = catalog_job(regions.acclaimed_genre_regions)
long_movies = catalog_job(titles.long_movies)
early_non_adult_titles = catalog_job(titles.early_non_adult_titles)
comedy_titles = catalog_job(titles.comedy_titles)
highly_rated_titles = catalog_job(ratings.highly_rated_titles)
titles_over_100k_votes = catalog_job(ratings.titles_over_100k_votes)
titles_per_year = catalog_job(titles.titles_per_year)
runtime_by_genre_set = catalog_job(titles.runtime_by_genre_set)
best_movie_per_year = catalog_job(ratings.best_movie_per_year)
most_voted_movies_per_year = catalog_job(ratings.most_voted_movies_per_year)

# Languages, formats and genre leaders.
ukrainian_akas = catalog_job(regions.ukrainian_akas)
recent_shorts = catalog_job(titles.recent_shorts)
documentary_titles = catalog_job(titles.documentary_titles)
titles_over_50k_votes = catalog_job(ratings.titles_over_50k_votes)
top_rated_series = catalog_job(ratings.top_rated_series)
rating_by_title_type = catalog_job(ratings.rating_by_title_type)
titles_per_decade = catalog_job(titles.titles_per_decade)
best_movies_per_genre_set = catalog_job(ratings.best_movies_per_genre_set)
most_voted_per_genre_set = catalog_job(ratings.most_voted_per_genre_set)

# Releases, localisation and cast.
movies_of_year = catalog_job(titles.movies_of_year)
animated_movies = catalog_job(titles.animated_movies)
french_akas = catalog_job(regions.french_akas)
long_running_series = catalog_job(titles.long_running_series)
multilingual_titles = catalog_job(regions.multilingual_titles)
actors_in_top_titles = catalog_job(people.actors_in_top_titles)
titles_by_genre_and_type = catalog_job(titles.titles_by_genre_and_type)
movie_rating_by_decade = catalog_job(ratings.movie_rating_by_decade)
actor_credit_ranking = catalog_job(people.actor_credit_ranking)
yearly_vote_chart = catalog_job(ratings.yearly_vote_chart)

# Directors and writers.
directors_with_most_hits = catalog_job(people.directors_with_most_hits)
writer_directors = catalog_job(people.writer_directors)
director_ratings = catalog_job(people.director_ratings)
best_director_per_decade = catalog_job(people.best_director_per_decade)
writer_collaborations = catalog_job(people.writer_collaborations)
dual_role_comparison = catalog_job(people.dual_role_comparison)
director_genre_counts = catalog_job(people.director_genre_counts)

# Episodes and regions.
titles_by_runtime_and_genre = catalog_job(titles.titles_by_runtime_and_genre)
episodes_by_region = catalog_job(episodes.episodes_by_region)
episodes_of_matching_series = catalog_job(episodes.episodes_of_matching_series)
titles_by_director = catalog_job(people.titles_by_director)
popular_title_akas = catalog_job(regions.popular_title_akas)
akas_by_region_language = catalog_job(regions.akas_by_region_language)
credits_by_category = catalog_job(people.credits_by_category)
actor_episode_ranking = catalog_job(episodes.actor_episode_ranking)
most_voted_per_region = catalog_job(regions.most_voted_per_region)

# Profiles.
profile_shape = catalog_job(profiling.profile_shape)
profile_missing = catalog_job(profiling.profile_missing)
profile_stats = catalog_job(profiling.profile_stats)
profile_quartiles = catalog_job(profiling.profile_quartiles)
profile_top_values = catalog_job(profiling.profile_top_values)
profile_histogram = catalog_job(profiling.profile_histogram)
profile_density = catalog_job(profiling.profile_density)
profile_cleaning_impact = catalog_job(profiling.profile_cleaning_impact)
preview_rows = catalog_job(profiling.preview_titles)

# Data quality.
validate_catalog_references = catalog_job(quality.validate_catalog_references)
titles_without_ratings = catalog_job(quality.titles_without_ratings)
duplicate_person_names = catalog_job(quality.duplicate_person_names)

# Trends, rollups and summaries.
genre_trend_by_decade = catalog_job(ratings.genre_trend_by_decade)
rating_rollup_by_type_decade = catalog_job(ratings.rating_rollup_by_type_decade)
approx_vote_quantiles_by_type = catalog_job(ratings.approx_vote_quantiles_by_type)
approx_titles_per_region = catalog_job(regions.approx_titles_per_region)
localized_display_title = catalog_job(regions.localized_display_title)
series_season_summary = catalog_job(episodes.series_season_summary)
episode_numbering_gaps = catalog_job(episodes.episode_numbering_gaps)
top_billed_cast = catalog_job(people.top_billed_cast)
person_known_for_titles = catalog_job(people.person_known_for_titles)
director_career_summary = catalog_job(people.director_career_summary)
genre_pairs = catalog_job(titles.genre_pairs)
season_ratings = catalog_job(episodes.season_ratings)
people_by_profession = catalog_job(people.people_by_profession)

# Collaboration network.
co_star_pairs = catalog_job(network.co_star_pairs)
collaboration_components = catalog_job(network.collaboration_components)
degrees_of_separation = catalog_job(network.degrees_of_separation)
person_influence = catalog_job(network.person_influence)
recurring_casts = catalog_job(network.recurring_casts)
collaboration_communities = catalog_job(network.collaboration_communities)


# Rating feed (Structured Streaming).
def _feed_events(spark: SparkSession, catalog_dir: str) -> DataFrame:
    return feed.stored_events(spark, *table_stream_location(spark, catalog_dir, "rating_feed"))


def feed_event_dedup(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Ingest the rating feed as a stream and return each event once with its delivery count."""
    return _feed_events(spark, catalog_dir)


def current_ratings_upsert(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The ratings table with the newest feed snapshot of each title merged in."""
    version = table_version(spark, f"{catalog_dir.rstrip('/')}/ratings.parquet")
    ratings_table = Catalog.from_parquet(spark, catalog_dir).ratings
    return feed.stored_ratings(spark, ratings_table, version, *table_stream_location(spark, catalog_dir, "rating_feed"))


def rating_history_scd2(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Validity-interval history of each title's rating from the feed."""
    return feed.stored_history(spark, *table_stream_location(spark, catalog_dir, "rating_feed"))


def daily_vote_gain(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per title and day, the highest vote count and its gain over the previous day with data."""
    return feed.daily_vote_gain(_feed_events(spark, catalog_dir))


def late_drop_window_counts(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Hourly event-time snapshot counts from a watermarked stream over the feed."""
    return feed.late_drop_window_counts(spark, *table_stream_location(spark, catalog_dir, "rating_feed"))


# Export and the whole report.
def export_csv(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Export the titles table as CSV under the session's work folder and read it back as text."""
    titles = Catalog.from_parquet(spark, catalog_dir).titles
    target = work_path(spark, "exports", stable_key(catalog_dir), "titles")
    csv_sink.export_csv(titles, target)
    return csv_sink.read_csv_text(spark, target, titles.columns)


def catalog_report(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Profile, clean, profile again and answer all 45 questions, writing each answer once as CSV
    under the session's work folder; returns the manifest."""
    out = work_path(spark, "reports", stable_key(catalog_dir))
    return report.catalog_report(Catalog.from_parquet(spark, catalog_dir), out)


# Rating model.
rating_prediction = catalog_job(prediction.rating_prediction)


def title_rating_drift(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per title, the stored rating against the rating feed's newest snapshot."""
    return feed.rating_drift(Catalog.from_parquet(spark, catalog_dir).ratings, _feed_events(spark, catalog_dir))


def feed_arrival_delays(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Per arrival day, how late the rating feed's deliveries arrived."""
    return feed.arrival_delays(Catalog.from_parquet(spark, catalog_dir).rating_feed)


weighted_movie_chart = catalog_job(ratings.weighted_movie_chart)
performer_age_by_decade = catalog_job(people.performer_age_by_decade)


def votes_gained_by_month(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Votes gained per title type and month, from the rating feed."""
    cat = Catalog.from_parquet(spark, catalog_dir)
    return feed.votes_gained_by_month(cat.rating_feed, cat.titles)


# Whole-catalog products.
title_documents = catalog_job(documents.title_documents)
similar_titles = catalog_job(similar.similar_titles)
report_previews = catalog_job(report.report_previews)


def quarantine_bad_rows(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Set rows with impossible values aside under the session's work folder and store the others there."""
    out = work_path(spark, "checked", stable_key(catalog_dir))
    return quarantine.quarantine_bad_rows(Catalog.from_parquet(spark, catalog_dir), out)


def daily_dump_refresh(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Apply three days' full dumps of titles and ratings to the stored tables, oldest first.

    ``<table>.parquet`` is the first day's dump, ``<table>_day2.parquet`` and ``<table>_day3.parquet`` the
    next two. Returns how many rows each day inserted, updated, deleted and left alone, per table.
    """
    summaries = []
    for table in ("titles", "ratings"):
        read = spark.read.schema(TABLE_SCHEMAS[table]).parquet
        dumps = [read(f"{catalog_dir.rstrip('/')}/{table}{day}.parquet") for day in ("", "_day2", "_day3")]
        root = work_path(spark, "snapshots", stable_key(catalog_dir), table)
        summaries.append(refresh_from_dumps(spark, root, dumps, ["tconst"]).select(F.lit(table).alias("table_name"), "*"))
    return summaries[0].unionByName(summaries[1])


# Likely duplicates, search, and series over the years.
duplicate_titles = catalog_job(duplicates.duplicate_titles)
rival_series = catalog_job(series.rival_series)
series_survival = catalog_job(series.series_survival)


def title_search(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The ten best titles for each of a few phrases, from a word index that is written once per version
    of the tables."""
    versions = [table_version(spark, f"{catalog_dir.rstrip('/')}/{table}.parquet") for table in ("titles", "akas", "ratings")]
    index = work_path(spark, "search", stable_key(catalog_dir, *versions))
    if not exists(spark, f"{index}/totals/_SUCCESS"):
        search.write_index(Catalog.from_parquet(spark, catalog_dir), index)
    return search.search(spark, index, search.PHRASES)


def rating_after_30_days(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Each title's rating when the rating feed first showed it and 30 days later."""
    return feed.rating_after(Catalog.from_parquet(spark, catalog_dir).rating_feed)


def vote_surges(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """Days on which a title's votes suddenly grew far faster than usual for it, from the rating feed."""
    return feed.vote_surges(feed.stored_daily_votes(spark, *table_stream_location(spark, catalog_dir, "rating_feed")))


def monthly_reach(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """About how many titles of each type gained votes over any span of months, from stored summaries."""
    cat = Catalog.from_parquet(spark, catalog_dir)
    summaries = work_path(spark, "monthly_reach", stable_key(catalog_dir))
    reach.update_summaries(spark, summaries, reach.active_titles(cat.rating_feed, cat.titles))
    return reach.reach_of_spans(spark, summaries)
