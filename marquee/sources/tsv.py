"""The catalog's tab-separated dumps: reading them with declared schemas, writing them, and
staging them once as Parquet tables.

Dumps have a header row, tabs between fields, ``\\N`` for NULL and no quoting: a double quote is
an ordinary character, so a title that starts with one is read intact. Titles, ratings and credits are
bound to their declared schema by position, which needs no job to read the header. The other tables are
all text and named from their header, so the order of a dump's columns doesn't matter. An unparsable
number or an empty field reads as NULL.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import CATALOG_TABLES, TABLE_SCHEMAS
from marquee.session import observation

NULL_TOKEN = "\\N"

HEADER_NAMED = ("akas", "crew", "people", "episodes")

# Reader options shared by every dump; quote "" turns quoting off.
DUMP_READ_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": NULL_TOKEN,
    "quote": "",
    "mode": "PERMISSIVE",
}


def read_dump(
    spark: SparkSession, table: str, path: str, header_names: bool | None = None, quote: str = ""
) -> DataFrame:
    """Read one catalog dump (file, folder or glob; gzip is decompressed transparently).

    With ``header_names`` (the default for HEADER_NAMED tables) the columns are found by their names in
    the header and read as text; otherwise the declared schema is laid over them in order. ``quote`` can
    turn quote handling back on (``'"'``), which makes a field starting with ``"`` swallow tabs.
    """
    reader = spark.read.options(**{**DUMP_READ_OPTIONS, "quote": quote})
    if table in HEADER_NAMED if header_names is None else header_names:
        return reader.option("inferSchema", "false").csv(path).select(*TABLE_SCHEMAS[table].fieldNames())
    return reader.schema(TABLE_SCHEMAS[table]).option("enforceSchema", "true").csv(path)


def read_titles_dump(spark: SparkSession, path: str) -> DataFrame:
    """The titles dump with its nine-column typed schema."""
    return read_dump(spark, "titles", path)


def read_ratings_dump(spark: SparkSession, path: str) -> DataFrame:
    """The ratings dump: tconst text, averageRating double, numVotes int."""
    return read_dump(spark, "ratings", path)


def read_akas_dump(spark: SparkSession, path: str) -> DataFrame:
    """The alternative-titles dump, all text."""
    return read_dump(spark, "akas", path)


def read_principals_dump(spark: SparkSession, path: str) -> DataFrame:
    """The credits dump, six text columns; the JSON-like characters field is read literally."""
    return read_dump(spark, "principals", path)


def read_crew_dump(spark: SparkSession, path: str) -> DataFrame:
    """The crew dump, all text; director and writer lists stay unsplit."""
    return read_dump(spark, "crew", path)


def read_people_dump(spark: SparkSession, path: str) -> DataFrame:
    """The people dump, all text; years stay text so junk values survive."""
    return read_dump(spark, "people", path)


def read_episodes_dump(spark: SparkSession, path: str) -> DataFrame:
    """The episodes dump, all text; season and episode numbers are not parsed."""
    return read_dump(spark, "episodes", path)


def write_dump(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write ``df`` as a tab-separated dump: header, ``\\N`` for NULL, no quoting, outer spaces kept.

    Values must not contain tabs or line breaks (the dump format has no way to escape them). An
    empty string is written as an empty field, which reads back as NULL.
    """
    (
        df.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", "true")
        .option("nullValue", NULL_TOKEN)
        .option("emptyValue", "")
        .option("quote", "")
        .option("escapeQuotes", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("compression", compression)
        .csv(path)
    )


def stage_catalog_tables(
    spark: SparkSession, dumps: Mapping[str, str], out_dir: str, tables: tuple[str, ...] = CATALOG_TABLES,
    parallelism: int = 4, partitions: int | None = None,
) -> DataFrame:
    """Convert each dump once into a Parquet table ``<out_dir>/<name>.parquet`` (replacing any
    earlier one) and return (table_name, row_count).

    Each table is parsed once: the row count is observed while the Parquet file is written, so
    the text is never read a second time. A gzip file cannot be split, so each file is read by one
    task; tables are converted side by side, and ``partitions`` spreads each table's rows over
    that many output files so later jobs read it in parallel.
    """
    def stage(name: str) -> tuple[str, int]:
        observed = observation(f"stage-{name}")
        table = read_dump(spark, name, dumps[name]).observe(observed, F.count(F.lit(1)).alias("rows"))
        if partitions:
            table = table.repartition(partitions)
        table.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
        return name, int(observed.get["rows"])

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(stage, tables))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
