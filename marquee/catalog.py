"""Table specs and the :class:`Catalog`, a lazily loaded set of the catalog's tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _text(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


# Declared column order and types of each table, matching its public tab-separated dump.
TITLES_SCHEMA = T.StructType(
    _text("tconst", "titleType", "primaryTitle", "originalTitle")
    + [T.StructField(n, T.IntegerType(), True) for n in ("isAdult", "startYear", "endYear", "runtimeMinutes")]
    + _text("genres")
)
RATINGS_SCHEMA = T.StructType(
    _text("tconst")
    + [T.StructField("averageRating", T.DoubleType(), True), T.StructField("numVotes", T.IntegerType(), True)]
)
AKAS_SCHEMA = T.StructType(
    _text("titleId", "ordering", "title", "region", "language", "types", "attributes", "isOriginalTitle")
)
PRINCIPALS_SCHEMA = T.StructType(_text("tconst", "ordering", "nconst", "category", "job", "characters"))
CREW_SCHEMA = T.StructType(_text("tconst", "directors", "writers"))
PEOPLE_SCHEMA = T.StructType(
    _text("nconst", "primaryName", "birthYear", "deathYear", "primaryProfession", "knownForTitles")
)
EPISODES_SCHEMA = T.StructType(_text("tconst", "parentTconst", "seasonNumber", "episodeNumber"))
RATING_FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("tconst", T.StringType(), True),
        T.StructField("averageRating", T.DoubleType(), True),
        T.StructField("numVotes", T.IntegerType(), True),
        T.StructField("computed_at", T.TimestampType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

# The seven catalog tables, in the order reports list them.
CATALOG_TABLES = ("titles", "ratings", "akas", "principals", "crew", "people", "episodes")

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "titles": TITLES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "akas": AKAS_SCHEMA,
    "principals": PRINCIPALS_SCHEMA,
    "crew": CREW_SCHEMA,
    "people": PEOPLE_SCHEMA,
    "episodes": EPISODES_SCHEMA,
    "rating_feed": RATING_FEED_SCHEMA,
}

# File names of the public tab-separated dumps, per table.
DUMP_FILE_NAMES: dict[str, str] = {
    "titles": "title.basics.tsv.gz",
    "ratings": "title.ratings.tsv.gz",
    "akas": "title.akas.tsv.gz",
    "principals": "title.principals.tsv.gz",
    "crew": "title.crew.tsv.gz",
    "people": "name.basics.tsv.gz",
    "episodes": "title.episode.tsv.gz",
}

# Columns each table's profile looks at in detail (statistics, quartiles, top values, histograms).
PROFILED_COLUMNS: dict[str, tuple[str, ...]] = {
    "titles": ("startYear", "endYear", "runtimeMinutes"),
    "ratings": ("averageRating", "numVotes"),
    "akas": ("region", "language"),
    "principals": ("category", "job"),
    "crew": ("directors", "writers"),
    "people": ("birthYear", "primaryProfession"),
    "episodes": ("tconst", "parentTconst"),
}


class Catalog:
    """The catalog's tables as DataFrames, each loaded on first use.

    Build one from stored columnar tables with :meth:`from_parquet`, from the raw tab-separated
    dumps with :meth:`from_tsv`, or from DataFrames already in hand with :meth:`of`. Queries take a
    Catalog and apply the cleaning rules they need themselves (the rules are idempotent), so a
    raw or an already cleaned catalog gives the same answers.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None,
                 tables: Mapping[str, DataFrame] | None = None):
        self._loader = loader
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def of(cls, **tables: DataFrame) -> Catalog:
        return cls(tables=tables)

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Catalog:
        """Tables stored as ``<folder>/<name>.parquet``, read with their declared schemas."""
        folder = folder.rstrip("/")

        def load(name: str) -> DataFrame:
            return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")

        return cls(loader=load)

    @classmethod
    def from_tsv(cls, spark: SparkSession, paths: Mapping[str, str]) -> Catalog:
        """Tables read from tab-separated dumps, one path (file, folder or glob) per table name."""
        from marquee.sources.tsv import read_dump

        def load(name: str) -> DataFrame:
            return read_dump(spark, name, paths[name])

        return cls(loader=load)

    @classmethod
    def from_dump_folder(cls, spark: SparkSession, folder: str) -> Catalog:
        """The seven dumps in ``folder`` under their public file names (``title.basics.tsv.gz``...)."""
        folder = folder.rstrip("/")
        return cls.from_tsv(spark, {name: f"{folder}/{file}" for name, file in DUMP_FILE_NAMES.items()})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._loader is None:
                raise KeyError(f"catalog has no table {name!r}")
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> Catalog:
        """A catalog with some tables swapped and the rest loaded as before."""
        merged = dict(self._tables)
        merged.update(tables)
        return Catalog(loader=self._loader, tables=merged)

    @property
    def titles(self) -> DataFrame:
        return self.table("titles")

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def akas(self) -> DataFrame:
        return self.table("akas")

    @property
    def principals(self) -> DataFrame:
        return self.table("principals")

    @property
    def crew(self) -> DataFrame:
        return self.table("crew")

    @property
    def people(self) -> DataFrame:
        return self.table("people")

    @property
    def episodes(self) -> DataFrame:
        return self.table("episodes")

    @property
    def rating_feed(self) -> DataFrame:
        return self.table("rating_feed")
