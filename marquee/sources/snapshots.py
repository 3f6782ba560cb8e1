"""Stored tables refreshed from full daily dumps.

A stored table is a folder of versions, ``version=<n>``, each a complete Parquet snapshot.
Applying day n's dump compares it with the latest earlier version by key: keys only in the dump
are inserted, keys only in the old version are deleted, keys in both whose other columns differ
(NULLs compared as values) are updated. The change rows are written to ``_changes/version=<n>``
and counted while they are written; the dump itself becomes version n. Replaying a day replaces
its version and change log, so a rerun gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import observation
from marquee.sources.paths import exists, list_subfolders

SUMMARY_SCHEMA = "version int, inserted bigint, updated bigint, deleted bigint, unchanged bigint, row_count bigint"


def stored_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Complete versions of a stored table, oldest first."""
    versions = []
    for name in list_subfolders(spark, table_root):
        if name.startswith("version=") and exists(spark, f"{table_root}/{name}/_SUCCESS"):
            versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def read_version(spark: SparkSession, table_root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{table_root}/version={version}")


def classify_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join of two snapshots on ``key`` with a ``change`` column: insert, update,
    delete or unchanged, and the row's values (the new ones, or the old ones for a delete)."""
    values = [c for c in new.columns if c not in key]
    o = old.select(*key, *[F.col(c).alias(f"_old_{c}") for c in values], F.lit(True).alias("_in_old"))
    n = new.select(*key, *values, F.lit(True).alias("_in_new"))
    joined = n.join(o, on=list(key), how="full_outer")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in values], F.lit(True))
    change = (
        F.when(F.col("_in_old").isNull(), "insert")
        .when(F.col("_in_new").isNull(), "delete")
        .when(same, "unchanged")
        .otherwise("update")
    )
    return joined.select(
        change.alias("change"),
        *key,
        *[F.when(F.col("_in_new").isNull(), F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c) for c in values],
    )


def refresh_from_dump(
    spark: SparkSession, table_root: str, dump: DataFrame, key: Sequence[str], version: int
) -> tuple[int, int, int, int, int, int]:
    """Apply a full dump as ``version`` of the stored table; returns the version's summary
    (version, inserted, updated, deleted, unchanged, row_count)."""
    root = table_root.rstrip("/")
    earlier = [v for v in stored_versions(spark, root) if v < version]
    if earlier:
        changes = classify_changes(read_version(spark, root, earlier[-1]), dump, key)
    else:
        changes = dump.select(F.lit("insert").alias("change"), *dump.columns)
    counts = observation(f"refresh-{version}")
    observed = changes.observe(
        counts, *[F.count_if(F.col("change") == k).alias(k) for k in ("insert", "update", "delete", "unchanged")]
    )
    observed.where(F.col("change") != "unchanged").write.mode("overwrite").parquet(f"{root}/_changes/version={version}")
    dump.write.mode("overwrite").parquet(f"{root}/version={version}")
    c = counts.get
    return (version, c["insert"], c["update"], c["delete"], c["unchanged"], c["insert"] + c["update"] + c["unchanged"])


def refresh_from_dumps(
    spark: SparkSession, table_root: str, dumps: Sequence[DataFrame], key: Sequence[str], first_version: int = 1
) -> DataFrame:
    """Apply full dumps in order as consecutive versions; one summary row per version."""
    rows = [
        refresh_from_dump(spark, table_root, dump, key, first_version + i) for i, dump in enumerate(dumps)
    ]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
