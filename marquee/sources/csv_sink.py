"""CSV export of result sets: a folder of comma-separated part files with one header row each.

Writing is distributed (every task writes its own part file) and replaces the target. Values use
standard double-quote quoting, so commas, quotes, outer spaces and any Unicode survive, and a
NULL (an empty field) stays distinct from an empty string (``""``). Errors are not caught.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import observation

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` to the folder ``path`` as CSV with a header, replacing it; return the row count
    (observed during the write, so the result is computed once)."""
    observed = observation("export")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(observed.get["rows"])


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A CSV folder written by :func:`export_csv` read back with every column as text.

    Without a NULL token, an unquoted empty field reads as NULL and a quoted one (``""``) as the
    empty string, mirroring how they were written.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("nullValue", None).schema(schema).csv(path)
