"""Stored tables that are kept up to date by merging, in parts by a hash of their key.

A merge reads and rewrites only the parts that its rows fall into. It writes them to a folder of its own,
``data/batch=<n>/part=<p>``, and then a short list of which batch wrote each part last, ``merged/upto=<n>``.
Until that list is complete, readers see the table as it was before. So a merge that failed half-way is
simply repeated, and one that is already in the table changes nothing when it is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.paths import exists, list_subfolders


class PartedTable:
    """A table at ``root`` whose rows are dealt to ``parts`` parts by ``key``; choose enough for parts of a few GB."""

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, parts: int = 16):
        self.spark, self.root, self.schema, self.key, self.parts = spark, root.rstrip("/"), schema, key, parts

    def merged_through(self) -> int | None:
        """The last batch in the table, or None if there is none yet."""
        merged = f"{self.root}/merged"
        done = [int(name.partition("=")[2]) for name in list_subfolders(self.spark, merged) if exists(self.spark, f"{merged}/{name}/_SUCCESS")]
        return max(done, default=None)

    def _writers(self) -> dict[int, int]:
        """For each part with rows, the batch that wrote it last."""
        last = self.merged_through()
        if last is None:
            return {}
        return {row.part: row.batch for row in self.spark.read.schema("part int, batch bigint").parquet(f"{self.root}/merged/upto={last}").collect()}

    def _read(self, writers: dict[int, int]) -> DataFrame:
        if not writers:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/data/batch={batch}/part={part}" for part, batch in writers.items()])

    def read(self) -> DataFrame:
        return self._read(self._writers())

    def merge(self, rows: DataFrame, batch: int, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Put ``combine(stored, rows)`` in place of the parts that the rows fall into, as batch ``batch``.

        ``stored`` has the present rows of these parts. Batches come in rising order; one that is in the
        table already is left out.
        """
        last = self.merged_through()
        if last is not None and batch <= last:
            return
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
        writers = self._writers()
        # At most one number for each part.
        touched = {row.part for row in rows.select(part.alias("part")).distinct().collect()}
        if touched:
            merged = combine(self._read({p: b for p, b in writers.items() if p in touched}), rows).withColumn("part", part)
            # One file for each part, several for a part that a frequent key makes large.
            merged.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/data/batch={batch}")
        now = [(p, batch if p in touched else writers[p]) for p in sorted(touched | writers.keys())]
        self.spark.createDataFrame(now, "part int, batch bigint").coalesce(1).write.mode("overwrite").parquet(f"{self.root}/merged/upto={batch}")
