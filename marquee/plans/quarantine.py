"""Rows with impossible values set aside with their reasons; the rest is stored for later jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog


def _digits(column: str, count: str) -> Column:
    return F.col(column).rlike(rf"\A[0-9]{count}\z")


def rules() -> dict[str, dict[str, Column]]:
    """Per table and column, when the column's value is impossible; a comparison with NULL breaks no rule."""
    return {
        "titles": {
            "isAdult": ~F.col("isAdult").isin(0, 1),
            "endYear": F.col("endYear") < F.col("startYear"),
            "runtimeMinutes": F.col("runtimeMinutes") < 1,
        },
        "ratings": {"numVotes": F.col("numVotes") < 1},
        "people": {
            "birthYear": ~_digits("birthYear", "{4}"),
            "deathYear": ~_digits("deathYear", "{4}") | (_digits("birthYear", "{4}") & (F.col("deathYear") < F.col("birthYear"))),
        },
        "episodes": {column: ~_digits(column, "+") for column in ("seasonNumber", "episodeNumber")},
    }


def quarantine_bad_rows(cat: Catalog, output_root: str) -> DataFrame:
    """Check titles, ratings, people and episodes, and return a row per broken rule: table_name, id, rule, bad_value.

    Rows that break a rule go to ``quarantine/<table>`` under ``output_root`` with all their columns and
    ``reasons``; all others go unchanged to ``accepted/<table>``. A rerun replaces both.
    """
    root, found = output_root.rstrip("/"), []
    for name, broken in rules().items():
        table = cat.table(name)
        reasons = F.array_compact(F.array(*[
            F.when(test, F.struct(F.lit(column).alias("rule"), F.col(column).cast("string").alias("bad_value")))
            for column, test in broken.items()
        ]))
        checked = table.withColumn("reasons", reasons)
        checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{root}/accepted/{name}")
        bad = checked.where(F.size("reasons") > 0)
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
        kept = table.sparkSession.read.schema(bad.schema).parquet(f"{root}/quarantine/{name}")
        found.append(kept.select(F.lit(name).alias("table_name"), F.col(table.columns[0]).alias("id"), F.inline("reasons")))
    return reduce(DataFrame.unionByName, found)
