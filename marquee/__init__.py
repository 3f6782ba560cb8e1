"""marquee: analytics over a film and TV catalog, written as lazy Spark DataFrame jobs.

The catalog is seven related tables (titles, ratings, alternative titles, credits, crew, people,
episodes) plus an optional stream of rating snapshots. Every query is a function that takes a
:class:`~marquee.catalog.Catalog` (or DataFrames) and returns a lazy DataFrame, so results can be
composed further, written anywhere, or inspected with ``explain()`` before anything runs.
"""

from marquee.catalog import Catalog, TABLE_SCHEMAS

__all__ = ["Catalog", "TABLE_SCHEMAS"]
