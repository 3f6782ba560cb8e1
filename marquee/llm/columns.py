"""Column expressions over texts, built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as a set for regular expressions.
SPACE = r"[\x20\x09-\x0D]"
NO_SPACE = r"[^\x20\x09-\x0D]"


def spaced_words(text: Column) -> Column:
    """The words between ASCII white space, in order; a missing text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where a lambda refers to it for every element."""
    return F.transform(F.array(value), use)[0]


def total(numbers: Column, kind: str = "bigint") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(kind), lambda sum_, n: sum_ + n)
