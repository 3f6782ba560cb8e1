"""Built-in (JVM-side) column expressions used across the catalog queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_genre(genres: Column | str, genre: str, exact: bool = False) -> Column:
    """True when the comma list ``genres`` mentions ``genre``.

    By default this is a case-sensitive substring test on the raw text, so "Music" also matches
    "Musical". With ``exact=True`` it tests for a whole list element instead.
    """
    g = _col(genres)
    if exact:
        return F.array_contains(F.split(g, ","), F.lit(genre))
    return g.contains(genre)


def list_items(c: Column | str) -> Column:
    """A comma-separated list as an array of its elements, untrimmed; NULL stays NULL."""
    return F.split(_col(c), ",")


def decade(year: Column | str) -> Column:
    """floor(year / 10) * 10 as an int, so 1996 is 1990 and -5 is -10."""
    return (F.floor(_col(year) / 10) * 10).cast("int")


def strict_int(text: Column | str) -> Column:
    """The integer a text holds, or NULL.

    Valid text is, after trimming outer spaces, an optional sign followed by digits only: " 2" and
    "007" parse, while "1.5", "special", "S01", "12a" and "" do not. Values outside the int range
    are NULL too.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def tenths(rating: Column | str, scale: int = 10) -> Column:
    """A one-decimal rating as an exact integer count of tenths (8.3 -> 83)."""
    return F.round(_col(rating) * scale).cast("long")


def exact_mean(total_tenths: Column, n: Column, scale: int = 10) -> Column:
    """Mean of one-decimal values from their exact sum in tenths and their non-NULL count.

    Summing integers and dividing once makes the result independent of summation order, so equal
    multisets of ratings always give bit-identical means (which ranks and ties depend on).
    """
    return F.try_divide(total_tenths.cast("double"), (n * scale).cast("double"))


def round_half_up_mean(total_tenths: Column, n: Column, scale: int = 10, digits: int = 2) -> Column:
    """The exact mean rounded half-up to ``digits`` places, computed in integers.

    With mean = S / (scale * n), rounding to d places is floor(mean * 10^d + 1/2) / 10^d, which in
    integers is floor((2 * S * 10^d + scale * n) / (2 * scale * n)) / 10^d.
    """
    p = 10**digits
    num = total_tenths * (2 * p) + n * scale
    den = n * (2 * scale)
    whole = ((num - F.pmod(num, den)) / den).cast("long")  # exact floor division of positive integers
    return F.when(n > 0, whole.cast("double") / p)
