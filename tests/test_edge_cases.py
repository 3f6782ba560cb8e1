"""Hand-built edge cases: thresholds, exact ties, missing people, repeated list entries, NULL-only
groups, malformed dump lines, and empty or constant columns. All rows are made up for the tests."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from marquee.catalog import TABLE_SCHEMAS, Catalog
from marquee.operators.ranking import top_k_per_group
from marquee.plans import people, profiling, ratings, titles
from marquee.plans.profiling import missing_counts
from marquee.sources import tsv


def _table(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _movie(tconst, year, genres="Drama", kind="movie", title=None, adult=0):
    return {"tconst": tconst, "titleType": kind, "primaryTitle": title or tconst, "originalTitle": title or tconst,
            "isAdult": adult, "startYear": year, "genres": genres}


def test_decade_needs_fifty_rated_movies(spark):
    rows = [_movie(f"tt{i:07d}", 1990 + i % 10) for i in range(49)] + [_movie(f"tt{100 + i:07d}", 2000) for i in range(50)]
    rated = [{"tconst": r["tconst"], "averageRating": 7.0, "numVotes": 10} for r in rows]
    cat = Catalog.of(titles=_table(spark, "titles", rows), ratings=_table(spark, "ratings", rated))
    assert [tuple(r) for r in ratings.movie_rating_by_decade(cat).collect()] == [(2000, 50, 7.0)]


def test_equal_means_tie_whatever_the_order(spark):
    movies = [_movie(f"tt{i}", 2001) for i in range(6)]
    scores = [8.1, 8.2, 8.3, 8.3, 8.2, 8.1]
    cat = Catalog.of(
        titles=_table(spark, "titles", movies),
        ratings=_table(spark, "ratings", [{"tconst": f"tt{i}", "averageRating": s, "numVotes": 5} for i, s in enumerate(scores)]),
        crew=_table(spark, "crew", [{"tconst": f"tt{i}", "directors": "nm1" if i < 3 else "nm2"} for i in range(6)]),
        people=_table(spark, "people", [{"nconst": n, "primaryName": n, "primaryProfession": "director"} for n in ("nm1", "nm2")]),
    )
    got = sorted((r.director, r.avgRating, r.rank) for r in people.best_director_per_decade(cat).collect())
    assert got == [("nm1", 8.2, 1), ("nm2", 8.2, 1)]


def test_ranking_methods_on_ties(spark):
    df = spark.createDataFrame([("g", v, f"t{i}") for i, v in enumerate([9, 9, 8, 8, 7])], "g string, v int, id string")
    order = [F.col("v").desc(), F.col("id")]
    assert top_k_per_group(df, ["g"], order, 3, "row_number").count() == 3
    assert top_k_per_group(df, ["g"], [F.col("v").desc()], 3, "rank").count() == 4
    assert top_k_per_group(df, ["g"], [F.col("v").desc()], 3, "dense_rank").count() == 5


def test_missing_or_unnamed_leader_leaves_no_gap(spark):
    credits = [{"tconst": f"tt{i}", "ordering": "1", "nconst": "nm9", "category": "actor"} for i in range(5)]
    credits += [{"tconst": f"tt{i}", "ordering": "2", "nconst": "nm2", "category": "actor"} for i in range(3)]
    credits += [{"tconst": f"tt{i}", "ordering": "3", "nconst": "nm3", "category": "actor"} for i in range(4)]
    named = [{"nconst": "nm2", "primaryName": "Runner Up", "primaryProfession": "actor"},
             {"nconst": "nm3", "primaryName": "No Profession", "primaryProfession": None}]
    cat = Catalog.of(principals=_table(spark, "principals", credits), people=_table(spark, "people", named))
    assert [tuple(r) for r in people.actor_credit_ranking(cat).collect()] == [(1, "Runner Up", 3)]


def test_crew_list_arithmetic(spark):
    crew = [{"tconst": "tt1", "directors": "nm1,nm1", "writers": "nm1"},
            {"tconst": "tt2", "directors": "nm5", "writers": "nm6"},
            {"tconst": "tt3", "directors": "nm5", "writers": "nm6"}]
    named = [{"nconst": n, "primaryName": n, "primaryProfession": "writer"} for n in ("nm1", "nm5", "nm6")]
    cat = Catalog.of(crew=_table(spark, "crew", crew), people=_table(spark, "people", named))
    assert [tuple(r) for r in people.writer_directors(cat).collect()] == [("nm1", 2)]
    collabs = {r.writer: r.director_count for r in people.writer_collaborations(cat).collect()}
    assert collabs == {"nm6": 2, "nm1": 2}


def test_codirected_titles_need_the_option(spark):
    crew = [{"tconst": "tt1", "directors": "nm1,nm2"}]
    named = [{"nconst": "nm1", "primaryName": "Ada Example", "primaryProfession": "director"}]
    cat = Catalog.of(crew=_table(spark, "crew", crew), people=_table(spark, "people", named))
    assert people.titles_by_director(cat, director_name="Ada Example").count() == 0
    assert people.titles_by_director(cat, director_name="Ada Example", include_codirected=True).count() == 1


def test_genre_substring_unless_exact(spark):
    cat = Catalog.of(titles=_table(spark, "titles", [_movie("tt1", 2000, genres="Musical")]))
    assert titles.titles_with_genre(cat, "Music").count() == 1
    assert titles.titles_with_genre(cat, "Music", exact_genre=True).count() == 0


def test_all_null_ratings_give_null_means(spark):
    cat = Catalog.of(
        titles=_table(spark, "titles", [_movie(f"tt{i}", 2000) for i in range(5)]),
        ratings=_table(spark, "ratings", [{"tconst": f"tt{i}", "averageRating": None, "numVotes": 5} for i in range(5)]),
        crew=_table(spark, "crew", [{"tconst": f"tt{i}", "directors": "nm1"} for i in range(5)]),
        people=_table(spark, "people", [{"nconst": "nm1", "primaryName": "A", "primaryProfession": "director"}]),
    )
    assert [tuple(r) for r in ratings.rating_by_title_type(cat).collect()] == [("movie", None)]
    assert [tuple(r) for r in people.director_ratings(cat).collect()] == [("nm1", "A", 5, None)]


def test_malformed_dump_lines(spark, scratch_root):
    header = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres"
    lines = [
        header,
        "tt1\tmovie\tA\tA\t0\tbad\t\\N\t\t",
        "tt2\tmovie\tShort row",
        "tt3\tmovie\tB\tB\t0\t2000\t\\N\t90\tDrama\textra",
        'tt4\tmovie\t"Open\t"Open\t0\t2001\t\\N\t80\tComedy',
    ]
    path = os.path.join(scratch_root, "malformed", "titles.tsv.gz")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    rows = {r.tconst: tuple(r) for r in tsv.read_titles_dump(spark, path).collect()}
    assert rows["tt1"] == ("tt1", "movie", "A", "A", 0, None, None, None, None)
    assert rows["tt2"] == ("tt2", "movie", "Short row", None, None, None, None, None, None)
    assert rows["tt3"] == ("tt3", "movie", "B", "B", 0, 2000, None, 90, "Drama")
    assert rows["tt4"] == ("tt4", "movie", '"Open', '"Open', 0, 2001, None, 80, "Comedy")
    quoted = {r.tconst: tuple(r) for r in tsv.read_dump(spark, "titles", path, quote='"').collect()}
    assert quoted.get("tt4") != rows["tt4"]


def test_missing_counts_text_values(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",)], "s string")
    assert [tuple(r) for r in missing_counts(df, "t").collect()] == [("t", "s", 2, 3)]


@pytest.mark.parametrize("shape", ["empty", "all_null", "constant"])
def test_profiles_survive_degenerate_tables(spark, shape):
    values = {"empty": [], "all_null": [(None, None)] * 3, "constant": [(7.0, 3)] * 3}[shape]
    rated = spark.createDataFrame([(f"tt{i}", a, v) for i, (a, v) in enumerate(values)], TABLE_SCHEMAS["ratings"])
    titles_df = spark.createDataFrame([], TABLE_SCHEMAS["titles"])
    cat = Catalog.of(ratings=rated, titles=titles_df)
    columns = {"ratings": ("averageRating", "numVotes")}
    for frame in (
        profiling.profile_stats(cat, columns), profiling.profile_quartiles(cat, columns),
        profiling.profile_histogram(cat, columns), profiling.profile_density(cat, columns),
        profiling.profile_missing(cat, ("ratings",)),
    ):
        frame.collect()
    hist = profiling.profile_histogram(cat, columns).collect()
    assert len(hist) == (60 if shape == "constant" else 0)
    assert profiling.profile_density(cat, columns).count() == 0


def test_profile_any_dataframe(spark):
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, 3.5), (2, "", None)], "n int, s string, x double")
    profiles = profiling.profile(df, "sample", ["n", "s", "x"])
    assert set(profiles) == {"shape", "missing", "preview", "stats", "quartiles", "histogram", "density", "top_values"}
    assert {r.column_name: r.missing_count for r in profiles["missing"].collect()} == {"n": 0, "s": 2, "x": 1}
    assert sum(r["count"] for r in profiles["histogram"].where("column_name = 'n'").collect()) == 2
    for frame in profiles.values():
        frame.collect()


def test_dump_folder_uses_public_file_names(spark, tiny_dir, scratch_root):
    from marquee.catalog import CATALOG_TABLES, DUMP_FILE_NAMES

    folder = os.path.join(scratch_root, "dump-folder")
    parquet = Catalog.from_parquet(spark, tiny_dir)
    for name in CATALOG_TABLES:
        tsv.write_dump(parquet.table(name), os.path.join(folder, DUMP_FILE_NAMES[name]))
    dumps = Catalog.from_dump_folder(spark, folder)
    for name in CATALOG_TABLES:
        assert dumps.table(name).count() == parquet.table(name).count()


def test_billing_and_display_title_use_numeric_ordering(spark):
    from marquee.plans import regions

    credits = [{"tconst": "tt1", "ordering": o, "nconst": f"nm{o}", "category": "actor"} for o in ("10", "9", "2", "1")]
    credits.append({"tconst": "tt1", "ordering": "1", "nconst": "nm1", "category": "actor"})  # an exact copy
    credits.append({"tconst": "tt1", "ordering": "3", "nconst": "nm3", "category": "director"})
    cat = Catalog.of(principals=_table(spark, "principals", credits))
    got = [(r.billing, r.nconst) for r in people.top_billed_cast(cat).orderBy("billing").collect()]
    assert got == [(1, "nm1"), (2, "nm2"), (3, "nm9")]

    akas = [{"titleId": "tt1", "ordering": "10", "title": "Ten", "region": "US", "types": None},
            {"titleId": "tt1", "ordering": "9", "title": "Nine", "region": "US", "types": None},
            {"titleId": "tt1", "ordering": "12", "title": "Shown", "region": "DE", "types": "display"},
            {"titleId": "tt1", "ordering": "2", "title": "Zwei", "region": "DE", "types": None},
            {"titleId": "tt1", "ordering": "1", "title": None, "region": "DE", "types": "display"}]
    cat = Catalog.of(akas=_table(spark, "akas", akas))
    got = {(r.region, r.title) for r in regions.localized_display_title(cat).collect()}
    assert got == {("US", "Nine"), ("DE", "Shown")}
