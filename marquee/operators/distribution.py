"""Distribution summaries of numeric columns over a whole DataFrame: equal-width histograms and
Gaussian kernel density curves.

Both work on many columns at once by unpivoting to (column_name, x) rows, so one scan and one
shuffle serve every column. The per-column bounds are a table of one row per column, and the
grids (bins, density points) are generated with ``sequence`` + ``explode`` next to them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, x) rows: every value of ``columns`` as a double, NULLs kept."""
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot([], list(columns), "column_name", "x")


def equal_width_histogram(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Histogram of each column over all rows of ``df`` (NULL values are not counted).

    Per column, lo and hi are its min and max and step = (hi - lo) / bins. Bin i covers
    [lo + i * step, lo + (i + 1) * step), the last bin also holding hi. A constant column spans
    lo - 0.5 to lo + 0.5. Every bin is emitted, empty ones with count 0. Columns with no values
    give no rows. Output: column_name, bin, lower, upper, count.
    """
    values = long_values(df, columns).where(F.col("x").isNotNull())
    bounds = (
        values.groupBy("column_name").agg(F.min("x").alias("_min"), F.max("x").alias("_max"))
        .select(
            "column_name",
            F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
            F.when(F.col("_min") == F.col("_max"), F.lit(1.0) / bins)
            .otherwise((F.col("_max") - F.col("_min")) / bins).alias("_step"),
        )
    )
    lo, step, x = F.col("_lo"), F.col("_step"), F.col("x")
    guess = F.least(F.greatest(F.floor((x - lo) / step).cast("int"), F.lit(0)), F.lit(bins - 1))

    def edge(i):
        return lo + i * step

    # The division can land one bin off next to an edge; settle it against the edges themselves.
    settled = (
        F.when((guess > 0) & (x < edge(guess)), guess - 1)
        .when((guess < bins - 1) & (x >= edge(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = (
        # One row per column, whatever the number of values.
        values.join(F.broadcast(bounds), on="column_name")
        .groupBy("column_name", settled.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    )
    grid = bounds.select("column_name", "_lo", "_step", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (
        grid.join(counts, on=["column_name", "bin"], how="left")
        .select(
            "column_name",
            "bin",
            (lo + F.col("bin") * step).alias("lower"),
            (lo + (F.col("bin") + 1) * step).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def gaussian_kde_curve(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density of each column on a grid of ``points`` points, Scott's bandwidth.

    For values x1..xn with sample standard deviation s: h = s * n^(-1/5); the grid runs evenly
    from min - 3h to max + 3h; density(g) = 1/(n h) * sum_i phi((g - x_i) / h). Repeated values
    are summed once with their multiplicity. Columns with fewer than two values or s = 0 give no
    rows. Output: column_name, point, x, density.
    """
    values = long_values(df, columns).where(F.col("x").isNotNull())
    stats = (
        values.groupBy("column_name")
        .agg(F.count("x").alias("_n"), F.stddev_samp("x").alias("_s"), F.min("x").alias("_min"), F.max("x").alias("_max"))
        .where((F.col("_n") >= 2) & (F.col("_s") > 0))
        .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
        .withColumn("_g0", F.col("_min") - 3 * F.col("_h"))
        .withColumn("_dg", ((F.col("_max") + 3 * F.col("_h")) - F.col("_g0")) / (points - 1))
    )
    distinct_values = values.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("_m"))
    grid_x = F.col("_g0") + F.col("point") * F.col("_dg")
    z = (grid_x - F.col("x")) / F.col("_h")
    kernel = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    contributions = (
        distinct_values.join(F.broadcast(stats), on="column_name")
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .groupBy("column_name", "point", "_n", "_h", "_g0", "_dg")
        .agg(F.sum(F.col("_m") * kernel).alias("_k"))
    )
    return contributions.select(
        "column_name",
        "point",
        grid_x.alias("x"),
        (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density"),
    )
