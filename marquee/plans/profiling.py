"""Profiles of the catalog's tables: shape, missing values, summary statistics, quartiles, most
frequent values, histograms and density curves, and the effect of cleaning.

Each profile is one aggregate per table over all of its columns (unpivoted to rows afterwards),
so the number of scans does not grow with the number of columns. Results are DataFrames with a
``table_name`` column, unioned over the tables asked for.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.catalog import CATALOG_TABLES, PROFILED_COLUMNS, Catalog
from marquee.operators.distribution import equal_width_histogram, gaussian_kde_curve
from marquee.operators.ranking import top_k_per_group
from marquee.plans.cleaning import cleaned

# Numeric columns whose value distribution is profiled, per table.
NUMERIC_PROFILED: dict[str, tuple[str, ...]] = {
    "titles": ("startYear", "endYear", "runtimeMinutes"),
    "ratings": ("averageRating", "numVotes"),
}
# Text columns whose most frequent values are profiled, per table.
TEXT_PROFILED: dict[str, tuple[str, ...]] = {
    "akas": ("region", "language"),
    "principals": ("category", "job"),
    "crew": ("directors", "writers"),
    "people": ("birthYear", "primaryProfession"),
    "episodes": ("tconst", "parentTconst"),
}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.StringType)


def _row_counts(cat: Catalog, tables: Sequence[str]) -> DataFrame:
    return _union([
        cat.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ])


def profile_shape(cat: Catalog, tables: Sequence[str] = CATALOG_TABLES) -> DataFrame:
    """Per column of each table: position, Spark type name, nullability; with the table's row and
    column counts."""
    spark = cat.table(tables[0]).sparkSession
    schema_rows = [
        (t, f.name, i + 1, f.dataType.simpleString(), f.nullable, len(cat.table(t).columns))
        for t in tables
        for i, f in enumerate(cat.table(t).schema.fields)
    ]
    schema = spark.createDataFrame(
        schema_rows,
        "table_name string, column_name string, position int, data_type string, nullable boolean, column_count int",
    )
    return schema.join(_row_counts(cat, tables), on="table_name").select(
        "table_name", "column_name", "position", "data_type", "nullable", "row_count", "column_count"
    )


def _q(name: str) -> str:
    """A column name quoted for Spark SQL expressions."""
    return "`" + name.replace("`", "``") + "`"


def _text_literal(value: str) -> str:
    """A string literal for Spark SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows whose value is NULL or, for text columns only, exactly the empty string.

    One aggregate over the table computes every column's count; whitespace and NaN are values.
    The expressions are given as SQL text, one call for the whole table.
    """
    def missing(c: str) -> str:
        cond = f"{_q(c)} IS NULL" + (f" OR {_q(c)} = ''" if _is_text(df, c) else "")
        return f"count_if({cond}) AS {_q(c)}"

    wide = df.selectExpr("count(1) AS _rows", *[missing(c) for c in df.columns])
    return wide.unpivot(["_rows"], list(df.columns), "column_name", "missing_count").select(
        F.lit(table_name).alias("table_name"), "column_name", "missing_count", F.col("_rows").alias("row_count")
    )


def profile_missing(cat: Catalog, tables: Sequence[str] = CATALOG_TABLES) -> DataFrame:
    """Missing values (NULL, or empty text) per column of each table, with the table's row count."""
    return _union([missing_counts(cat.table(t), t) for t in tables])


def _kind(df: DataFrame, column: str) -> str:
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return "text"
    if isinstance(dtype, T.IntegralType):
        return "integer"
    return "fractional"


def _number(value: str) -> str:
    """SQL for the number that a text is as a whole, white space around it aside; else NULL.

    Only text that looks like a number is cast; a failed cast is far costlier than a match.
    """
    text = f"trim(BOTH ' \t\r\n' FROM {value})"
    return f"CASE WHEN {text} RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$' THEN try_cast({text} AS DOUBLE) END"


def long_profile_values(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows (table_name, column_name, kind, present, txt, num), one per value of each column.

    ``txt`` is the value of a text column; ``num`` is a number column's value as a double, or for
    a text column the number its trimmed text parses as (else NULL).
    """
    kinds = {c: _kind(df, c) for c in columns}
    parts = []
    for c in columns:
        q = _q(c)
        if kinds[c] == "text":
            txt, num = q, _number(q)
        else:
            txt, num = "CAST(NULL AS STRING)", f"CAST({q} AS DOUBLE)"
        parts.append(f"{_text_literal(c)}, {_text_literal(kinds[c])}, {q} IS NOT NULL, {txt}, {num}")
    stacked = f"stack({len(columns)}, {', '.join(parts)}) AS (column_name, kind, present, txt, num)"
    return df.selectExpr(f"{_text_literal(table_name)} AS table_name", stacked)


def profile_stats(cat: Catalog, columns: Mapping[str, Sequence[str]] = PROFILED_COLUMNS) -> DataFrame:
    """Non-NULL count, mean, sample standard deviation, min and max of each profiled column.

    Number columns: statistics of their values, min and max shown as decimal text. Text columns:
    min and max in binary text order; mean and standard deviation over the values that are a number
    as a whole (NULL if none). Each table is one aggregate without groups, whose single row is then
    laid out as a row per column.
    """
    tables = []
    for table, names in columns.items():
        df = cat.table(table)
        found, rows = [], []
        for i, name in enumerate(names):
            value = _q(name)
            number = _number(value) if _kind(df, name) == "text" else f"CAST({value} AS DOUBLE)"
            found += [
                f"count({value}) AS n{i}", f"avg({number}) AS m{i}", f"stddev_samp({number}) AS s{i}",
                f"CAST(min({value}) AS STRING) AS lo{i}", f"CAST(max({value}) AS STRING) AS hi{i}",
            ]
            rows.append(f"{_text_literal(name)}, n{i}, m{i}, s{i}, lo{i}, hi{i}")
        laid_out = f"stack({len(names)}, {', '.join(rows)}) AS (column_name, non_null, mean, stddev, min, max)"
        tables.append(df.selectExpr(*found).selectExpr(f"{_text_literal(table)} AS table_name", laid_out))
    return _union(tables)


def profile_quartiles(
    cat: Catalog, columns: Mapping[str, Sequence[str]] = NUMERIC_PROFILED,
    quantiles: Sequence[float] = (0.25, 0.5, 0.75), accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of each profiled number column: each value is one of the column's
    values whose rank is within n / ``accuracy`` of q * n (NULL when the column has no values)."""
    long = _union([long_profile_values(cat.table(t), t, cols) for t, cols in columns.items()])
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_column = long.groupBy("table_name", "column_name").agg(
        F.percentile_approx("num", qs, accuracy).alias("_values")
    )
    return per_column.select(
        "table_name", "column_name", F.posexplode(qs).alias("_i", "quantile"), "_values"
    ).select("table_name", "column_name", "quantile", F.element_at("_values", F.col("_i") + 1).alias("value"))


def profile_top_values(
    cat: Catalog, columns: Mapping[str, Sequence[str]] = TEXT_PROFILED, k: int = 10
) -> DataFrame:
    """The ``k`` most frequent values of each profiled text column, NULL counted as a value.

    Ties are broken by value ascending, NULL last. Values of all columns are counted in one
    aggregate; the per-column top-k keeps at most k rows per column on each side of the shuffle.
    """
    long = _union([
        cat.table(t).select(*[F.col(c).cast("string").alias(c) for c in cols])
        .unpivot([], list(cols), "column_name", "value")
        .select(F.lit(t).alias("table_name"), "column_name", "value")
        for t, cols in columns.items()
    ])
    counts = long.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("value").asc_nulls_last()]
    return top_k_per_group(counts, ["table_name", "column_name"], order, k).select(
        "table_name", "column_name", "rank", "value", "count"
    )


def _complete_rows(cat: Catalog, table: str, columns: Sequence[str]) -> DataFrame:
    return cat.table(table).select(*columns).dropna(how="any")


def profile_histogram(
    cat: Catalog, columns: Mapping[str, Sequence[str]] = NUMERIC_PROFILED, bins: int = 30
) -> DataFrame:
    """Equal-width histograms of each table's profiled numeric columns, over every row that is
    non-NULL in all of that table's profiled columns (the whole table, no row cap)."""
    return _union([
        equal_width_histogram(_complete_rows(cat, t, cols), cols, bins).select(
            F.lit(t).alias("table_name"), "column_name", "bin", "lower", "upper", "count"
        )
        for t, cols in columns.items()
    ])


def profile_density(
    cat: Catalog, columns: Mapping[str, Sequence[str]] = NUMERIC_PROFILED, points: int = 200
) -> DataFrame:
    """Gaussian kernel density curves (Scott's bandwidth) over the same rows as the histograms."""
    return _union([
        gaussian_kde_curve(_complete_rows(cat, t, cols), cols, points).select(
            F.lit(t).alias("table_name"), "column_name", "point", "x", "density"
        )
        for t, cols in columns.items()
    ])


def profile_cleaning_impact(cat: Catalog, tables: Sequence[str] = CATALOG_TABLES) -> DataFrame:
    """Row count and missing values per column of each table, raw and after the cleaning rules."""
    after = cleaned(cat, episodes=True)
    stages = [("raw", cat), ("cleaned", after)]
    return _union([
        missing_counts(c.table(t), t).select(
            "table_name", F.lit(stage).alias("stage"), "column_name", "row_count", "missing_count"
        )
        for stage, c in stages
        for t in tables
    ])


def preview_rows(df: DataFrame, n: int = 10, order_by: Sequence[str] = ("tconst",)) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order_by`` order, each with the table's total row count.

    The sort is a distributed top-n; the total is a scalar subquery, so both run in one job.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    return df.orderBy(*order_by).limit(n).withColumn("total_rows", total)


def preview_titles(cat: Catalog, n: int = 10) -> DataFrame:
    """The first ``n`` titles by id with the table's total row count."""
    return preview_rows(cat.titles, n, ("tconst",))


def profile(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Every profile of one DataFrame, keyed by profile name, all lazy.

    ``shape``, ``missing`` and ``preview`` cover all columns. With ``columns``: ``stats`` for
    all of them, ``quartiles``, ``histogram`` and ``density`` for the numeric ones (histogram and
    density over rows where all of those are non-NULL), ``top_values`` for the text ones.
    """
    cat = Catalog.of(**{name: df})
    result = {
        "shape": profile_shape(cat, (name,)),
        "missing": missing_counts(df, name),
        "preview": df.limit(5),
    }
    if columns:
        numeric = tuple(c for c in columns if isinstance(df.schema[c].dataType, T.NumericType))
        text = tuple(c for c in columns if _is_text(df, c))
        result["stats"] = profile_stats(cat, {name: tuple(columns)})
        if numeric:
            result["quartiles"] = profile_quartiles(cat, {name: numeric})
            result["histogram"] = profile_histogram(cat, {name: numeric})
            result["density"] = profile_density(cat, {name: numeric})
        if text:
            result["top_values"] = profile_top_values(cat, {name: text})
    return result
