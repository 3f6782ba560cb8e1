"""Column expressions shared by the queries: genre tests, decades, strict integer parsing, exact means."""

from marquee.functions.columns import (
    decade,
    exact_mean,
    has_genre,
    list_items,
    round_half_up_mean,
    strict_int,
    tenths,
)

__all__ = [
    "decade",
    "exact_mean",
    "has_genre",
    "list_items",
    "round_half_up_mean",
    "strict_int",
    "tenths",
]
