"""The whole batch job: profile the catalog, clean it, profile it again, answer every question and
export each answer once as CSV, returning a manifest of what was written.

Every answer is written exactly once; its row count is observed during that write, so no answer
is computed twice. Answers are submitted from a few threads at a time, so small answers do not
leave the cluster idle while a large one finishes. A failing question fails the whole report.
Outputs are replaced on every run, so a rerun after a stop gives the same files and manifest.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import CATALOG_TABLES, Catalog
from marquee.plans import episodes, people, profiling, ratings, regions, titles
from marquee.plans.cleaning import cleaned
from marquee.sources.csv_sink import export_csv

Question = Callable[[Catalog], DataFrame]

# The 45 questions, in the order the report answers them.
QUESTIONS: dict[str, Question] = {
    "acclaimed_genre_regions": regions.acclaimed_genre_regions,
    "long_movies": titles.long_movies,
    "early_non_adult_titles": titles.early_non_adult_titles,
    "comedy_titles": titles.comedy_titles,
    "highly_rated_titles": ratings.highly_rated_titles,
    "titles_over_100k_votes": ratings.titles_over_100k_votes,
    "titles_per_year": titles.titles_per_year,
    "runtime_by_genre_set": titles.runtime_by_genre_set,
    "best_movie_per_year": ratings.best_movie_per_year,
    "most_voted_movies_per_year": ratings.most_voted_movies_per_year,
    "ukrainian_akas": regions.ukrainian_akas,
    "recent_shorts": titles.recent_shorts,
    "documentary_titles": titles.documentary_titles,
    "titles_over_50k_votes": ratings.titles_over_50k_votes,
    "top_rated_series": ratings.top_rated_series,
    "rating_by_title_type": ratings.rating_by_title_type,
    "titles_per_decade": titles.titles_per_decade,
    "best_movies_per_genre_set": ratings.best_movies_per_genre_set,
    "most_voted_per_genre_set": ratings.most_voted_per_genre_set,
    "movies_of_year": titles.movies_of_year,
    "animated_movies": titles.animated_movies,
    "french_akas": regions.french_akas,
    "long_running_series": titles.long_running_series,
    "multilingual_titles": regions.multilingual_titles,
    "actors_in_top_titles": people.actors_in_top_titles,
    "titles_by_genre_and_type": titles.titles_by_genre_and_type,
    "movie_rating_by_decade": ratings.movie_rating_by_decade,
    "actor_credit_ranking": people.actor_credit_ranking,
    "yearly_vote_chart": ratings.yearly_vote_chart,
    "directors_with_most_hits": people.directors_with_most_hits,
    "writer_directors": people.writer_directors,
    "director_ratings": people.director_ratings,
    "best_director_per_decade": people.best_director_per_decade,
    "writer_collaborations": people.writer_collaborations,
    "dual_role_comparison": people.dual_role_comparison,
    "director_genre_counts": people.director_genre_counts,
    "titles_by_runtime_and_genre": titles.titles_by_runtime_and_genre,
    "episodes_by_region": episodes.episodes_by_region,
    "episodes_of_matching_series": episodes.episodes_of_matching_series,
    "titles_by_director": people.titles_by_director,
    "popular_title_akas": regions.popular_title_akas,
    "akas_by_region_language": regions.akas_by_region_language,
    "credits_by_category": people.credits_by_category,
    "actor_episode_ranking": episodes.actor_episode_ranking,
    "most_voted_per_region": regions.most_voted_per_region,
}

# The profiles written for each stage of the report.
PROFILES: dict[str, Question] = {
    "shape": profiling.profile_shape,
    "missing": profiling.profile_missing,
    "stats": profiling.profile_stats,
    "quartiles": profiling.profile_quartiles,
    "top_values": profiling.profile_top_values,
    "histogram": profiling.profile_histogram,
    "density": profiling.profile_density,
}


def _write_all(jobs: list[tuple[str, str, DataFrame]], parallelism: int) -> list[tuple[str, str, int]]:
    def run(job):
        name, path, df = job
        return name, path, export_csv(df, path)

    if parallelism <= 1:
        return [run(j) for j in jobs]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(run, jobs))


def catalog_report(
    cat: Catalog, output_root: str, parallelism: int = 8, questions: dict[str, Question] | None = None,
    persist: bool = False,
) -> DataFrame:
    """Run the whole report over ``cat`` and write everything under ``output_root``.

    Profiles go to ``profiles/raw/<name>`` and ``profiles/cleaned/<name>``; each question's answer
    to ``questions/<name>``. Questions read the cleaned titles, crew, akas and people and the raw
    ratings, principals and episodes. Returns one row per question: question, output_path and
    row_count, in question order; the same rows are written to ``manifest``.

    With ``persist=True`` the seven tables are kept in memory (spilling to disk) for the run and
    released at its end: worth it when the catalog is read from text dumps, which would
    otherwise be parsed again by every profile and question. Stored Parquet tables are cheaper
    to scan again than to cache. The join of cleaned titles and ratings, shared by many
    questions, is always cached for the run.
    """
    root = output_root.rstrip("/")
    questions = QUESTIONS if questions is None else questions
    kept = []
    if persist:
        kept = [cat.table(name).persist(StorageLevel.MEMORY_AND_DISK) for name in CATALOG_TABLES]
        cat = cat.replace(**dict(zip(CATALOG_TABLES, kept)))
    try:
        clean = cleaned(cat, episodes=False)
        # Many questions start from cleaned titles joined to ratings; cached for the run, the
        # join is computed once and Spark substitutes it wherever a question's plan contains it.
        kept.append(ratings.rated_titles(clean).persist(StorageLevel.MEMORY_AND_DISK))
        profile_jobs = [
            (f"{stage}/{name}", f"{root}/profiles/{stage}/{name}", profile(c))
            for stage, c in (("raw", cat), ("cleaned", cleaned(cat, episodes=True)))
            for name, profile in PROFILES.items()
        ]
        question_jobs = [(name, f"{root}/questions/{name}", ask(clean)) for name, ask in questions.items()]
        # Profiles and answers are independent writes; one pool keeps the cluster busy throughout.
        written = _write_all(profile_jobs + question_jobs, parallelism)
        manifest = written[len(profile_jobs):]
    finally:
        for df in kept:
            df.unpersist()
    spark: SparkSession = cat.titles.sparkSession
    result = spark.createDataFrame(manifest, "question string, output_path string, row_count bigint")
    export_csv(result.coalesce(1), f"{root}/manifest")
    return result


def report_previews(cat: Catalog, table_rows: int = 5, answer_rows: int = 10, parallelism: int = 8) -> DataFrame:
    """First rows and row count of every table, raw and cleaned, and of every question's answer.

    One row per shown row: stage (raw, cleaned or answer), section, row_number, row_json and the
    section's total_rows. Sorted answers show their first rows; an empty section shows none. Only the
    shown rows, a few hundred in all, pass through the driver.
    """
    after, asked = cleaned(cat, episodes=True), cleaned(cat, episodes=False)
    tables = [(stage, name, c.table(name)) for stage, c in (("raw", cat), ("cleaned", after)) for name in CATALOG_TABLES]

    def shown(stage: str, name: str, df: DataFrame, n: int) -> list[tuple[str, str, int, str, int]]:
        first = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row")).limit(n).collect()
        total = df.count() if len(first) == n else len(first)
        return [(stage, name, i, r.row, total) for i, r in enumerate(first, 1)]

    def answered(name: str) -> list[tuple[str, str, int, str, int]]:
        # Kept for its count and its first rows, so no answer is computed twice.
        answer = QUESTIONS[name](asked).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return shown("answer", name, answer, answer_rows)
        finally:
            answer.unpersist()

    # As in the report, questions about rated titles share one join.
    rated = ratings.rated_titles(asked).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            of_tables = pool.map(lambda table: shown(*table, table_rows), tables)
            rows = [row for found in (*of_tables, *pool.map(answered, QUESTIONS)) for row in found]
    finally:
        rated.unpersist()
    schema = "stage string, section string, row_number int, row_json string, total_rows bigint"
    return cat.titles.sparkSession.createDataFrame(rows, schema)
