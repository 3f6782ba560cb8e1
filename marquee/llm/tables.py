"""Small helpers shared by the text jobs: reading stored tables, pinning results, byte tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.session import work_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared checkpoint folder, never used before."""
    return work_path(spark, "llm", f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result once to shared storage and read it back: later steps and lost executors
    never recompute it, and tasks with side effects run for it only."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_table(separators: bytes) -> bytes:
    """A translation table for ``bytes.translate``: A-Z to lower case, separators to spaces.

    UTF-8 keeps every byte of a non-ASCII character above 0x7F, so the table works on encoded text.
    """
    table = bytearray(range(256))
    for upper in range(0x41, 0x5B):
        table[upper] = upper + 32
    for byte in separators:
        table[byte] = 0x20
    return bytes(table)


#: Words are runs of characters other than ASCII white space.
SPACED_WORDS = byte_table(bytes(range(0x09, 0x0E)) + b" ")
#: Words are runs of ASCII letters, digits and non-ASCII characters.
PLAIN_WORDS = byte_table(
    bytes(range(0x00, 0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
)


def one_by_one(files: DataFrame, key: str) -> DataFrame:
    """Deal out rows that each stand for a whole file of work, up to 10,000 tasks at once."""
    return files.repartition(max(1, min(files.count(), 10_000)), key)
