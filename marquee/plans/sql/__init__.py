"""Reference SQL (DuckDB dialect) stating what several queries return, used to test them.

Each file is named after the query it describes and reads the catalog's tables as views named
titles, ratings, akas, principals, crew, people, episodes and rating_feed. The SQL is written in
the plain form of each definition (self-joins, single windows), independent of how the Spark
code computes it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
