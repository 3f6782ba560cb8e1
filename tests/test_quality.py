"""Data-quality checks against brute-force answers on small or given tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from marquee.catalog import Catalog
from marquee.plans import quality
from marquee.plans.cleaning import CLEANING_RULES, cleaned


def test_name_key_groups_case_and_spacing(spark):
    # Made-up people for the test.
    people = spark.createDataFrame(
        [("nm2", "Ann  Lee"), ("nm1", " ann lee "), ("nm3", "Ann Lee Jr."), ("nm4", "Añn Lee"), ("nm5", None)],
        "nconst string, primaryName string",
    )
    got = [tuple(r) for r in quality.duplicate_person_names(Catalog.of(people=people)).collect()]
    assert got == [("ann lee", 2, ["nm1", "nm2"])]


def test_validate_references_small(spark):
    # Made-up catalog: one orphan of each kind, repeated list elements counted each time.
    cat = Catalog.of(
        titles=spark.createDataFrame([("tt1",), ("tt2",)], "tconst string"),
        people=spark.createDataFrame([("nm1", "tt1,tt9,tt1"), ("nm2", None)], "nconst string, knownForTitles string"),
        ratings=spark.createDataFrame([("tt1",), ("tt8",)], "tconst string"),
        akas=spark.createDataFrame([("tt2",), ("tt2",), (None,)], "titleId string"),
        principals=spark.createDataFrame([("tt1", "nm1"), ("tt3", "nm7")], "tconst string, nconst string"),
        crew=spark.createDataFrame([("tt1", "nm1,nm1,nm5", None)], "tconst string, directors string, writers string"),
        episodes=spark.createDataFrame([("tt2", "tt1")], "tconst string, parentTconst string"),
    )
    got = {r.link: (r.checked, r.orphans) for r in quality.validate_catalog_references(cat).collect()}
    assert got == {
        "ratings.tconst": (2, 1), "akas.titleId": (2, 0), "principals.tconst": (2, 1), "crew.tconst": (1, 0),
        "episodes.tconst": (1, 0), "episodes.parentTconst": (1, 0), "people.knownForTitles": (3, 1),
        "principals.nconst": (2, 1), "crew.directors": (3, 1), "crew.writers": (0, 0),
    }


def test_cleaning_is_idempotent(spark, data_root):
    cat = Catalog.from_parquet(spark, os.path.join(data_root, "odd"))
    once = cleaned(cat)
    twice = cleaned(once)
    for name in CLEANING_RULES:
        assert once.table(name).count() == twice.table(name).count()
        assert once.table(name).exceptAll(twice.table(name)).count() == 0
