"""File-system questions answered through the session's Hadoop file system (works for any scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_version(spark: SparkSession, path: str) -> str:
    """A mark that changes when a stored table's file, or one of its folder's files, is replaced or added."""
    fs, hpath = _status(spark, path)
    files = [fs.getFileStatus(hpath)] if fs.getFileStatus(hpath).isFile() else fs.listStatus(hpath)
    return "|".join(sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files))


def table_stream_location(spark: SparkSession, catalog_dir: str, table: str) -> tuple[str, str | None]:
    """(folder, file filter) to stream a stored table ``<catalog_dir>/<table>.parquet`` from.

    A table stored as a folder of files is streamed from that folder; a table stored as a single
    file is streamed from its parent folder, filtered to that file name.
    """
    path = f"{catalog_dir.rstrip('/')}/{table}.parquet"
    if is_directory(spark, path):
        return path, None
    return catalog_dir.rstrip("/"), f"{table}.parquet"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (never an input)."""
    fs, hpath = _status(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty if it does not exist)."""
    fs, hpath = _status(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
