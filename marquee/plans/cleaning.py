"""The five row-filter cleaning rules. Each keeps rows, never changes or deduplicates them, and is
idempotent, so applying a rule to an already cleaned table changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog


def clean_titles(titles: DataFrame) -> DataFrame:
    """Titles that have genres and an adult flag of exactly 0 or 1 (NULL or a shifted year is dropped)."""
    return titles.where(F.col("genres").isNotNull() & F.col("isAdult").isin(0, 1))


def clean_crew(crew: DataFrame) -> DataFrame:
    """Crew rows naming at least one director or writer."""
    return crew.where(F.col("directors").isNotNull() | F.col("writers").isNotNull())


def clean_episodes(episodes: DataFrame) -> DataFrame:
    """Episode rows whose four fields are all present; numbering is not parsed here."""
    return episodes.dropna(how="any", subset=["tconst", "parentTconst", "seasonNumber", "episodeNumber"])


def clean_akas(akas: DataFrame) -> DataFrame:
    """Alternative titles that have a region."""
    return akas.where(F.col("region").isNotNull())


def clean_people(people: DataFrame) -> DataFrame:
    """People who have a primary profession."""
    return people.where(F.col("primaryProfession").isNotNull())


CLEANING_RULES = {
    "titles": clean_titles,
    "crew": clean_crew,
    "episodes": clean_episodes,
    "akas": clean_akas,
    "people": clean_people,
}


def cleaned(cat: Catalog, episodes: bool = True) -> Catalog:
    """The catalog with every cleaning rule applied; ratings and principals are never cleaned.

    The questions read raw episodes, so ``episodes=False`` leaves that table as it is.
    """
    rules = {name: rule for name, rule in CLEANING_RULES.items() if episodes or name != "episodes"}
    return cat.replace(**{name: rule(cat.table(name)) for name, rule in rules.items()})


# The registered cleaning queries: each returns one cleaned table of the catalog.
def clean_titles_query(cat: Catalog) -> DataFrame:
    """Cleaned titles: genres present and an adult flag of 0 or 1."""
    return clean_titles(cat.titles)


def clean_crew_query(cat: Catalog) -> DataFrame:
    """Cleaned crew: rows naming at least one director or writer."""
    return clean_crew(cat.crew)


def clean_episodes_query(cat: Catalog) -> DataFrame:
    """Cleaned episodes: rows with all four fields present."""
    return clean_episodes(cat.episodes)


def clean_akas_query(cat: Catalog) -> DataFrame:
    """Cleaned alternative titles: rows with a region."""
    return clean_akas(cat.akas)


def clean_people_query(cat: Catalog) -> DataFrame:
    """Cleaned people: rows with a primary profession."""
    return clean_people(cat.people)
