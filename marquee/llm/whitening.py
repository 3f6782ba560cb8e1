"""Whitening of embeddings: coordinates along the directions of most variance, each with variance 1.

Tasks reduce centred rows block by block to small triangular matrices by QR, which are reduced further
in pairs of rounds until one is left. Its singular values and vectors give the directions; covariances
are never formed, so small ones lose no digits to large ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.bidiagonal import principal_directions
from marquee.llm.tables import stored

BLOCK = 4096


def whole_steps(embedding: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Entries as whole numbers of 1/scale, moved by an offset; null if any entry is missing or not finite."""
    entry = lambda c: c.cast("double")
    usable = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(entry(c)) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda c: F.floor(entry(c) * scale) + offset))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists are equally long and without nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Centre:
    """The mean of integer vectors, kept exactly as whole part and remainder of sum / n."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([total // n for total in sums], np.int64)
        self.rest = np.array([total % n for total in sums], np.int64)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.whole) - self.rest / self.n

    def deviations(self, rows: np.ndarray) -> pa.Array:
        """Squared length of n times each centred row, exactly; null where a long can't hold it."""
        around = rows - self.whole
        fits = (self.centred(rows) ** 2).sum(1) * float(self.n) ** 2 < 9e18
        exact = np.where(fits[:, None], around, 0) * self.n - np.where(fits[:, None], self.rest, 0)
        return pa.array((exact**2).sum(1), pa.int64(), mask=~fits)


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def _reduced(found: DataFrame, dims: int) -> np.ndarray:
    """One triangular matrix from one for each task; tasks merge up to 64 of them at a time."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, dims))
        for batch in batches:
            for part in batch.column(0):
                held = _triangle(np.vstack([held, np.frombuffer(part.as_py()).reshape(-1, dims)]))
        yield pa.RecordBatch.from_arrays([pa.array([held.tobytes()], pa.binary())], names=["triangle"])

    found = stored(found, "triangles")
    while (parts := found.count()) > 64:
        found = stored(found.repartition(-(-parts // 64)).mapInArrow(merge, "triangle binary"), "triangles")
    # At most 64 matrices of dims x dims numbers.
    held = np.zeros((0, dims))
    for row in found.sort("triangle").collect():
        held = _triangle(np.vstack([held, np.frombuffer(row.triangle).reshape(-1, dims)]))
    return np.vstack([held, np.zeros((dims - len(held), dims))])


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of integer vectors (columns ``vec_id`` and ``x``, an array of longs).

    Mean and directions come from the distinct vectors; every row is returned with all of its
    coordinates, repeated rows too. Output, one row for each vector and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (squared length of
    n times the centred vector), ``whitened``, ``explained`` (share of all variance) and ``identity_error``,
    the largest difference between the coordinates' covariance and the identity.

    Rows with a missing ``x``, no entries or fewer entries than the longest have no place in the space and
    are left out. Directions without variance have no rows; so a table whose vectors are all equal, or an
    empty one, gives no rows. The number of dimensions must suit a matrix of its square on the driver.
    """
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x")
    dims = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    vectors = vectors.where(F.size("x") == dims)
    fit = stored(vectors.select("x").distinct(), "distinct-vectors") if dims > 0 else None
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")), F.count(F.lit(1))).sort("pos").collect() if fit else []
    if not sums:
        return vectors.sparkSession.createDataFrame([], columns)
    n = sums[0][2]
    centre = Centre(n, [int(row[1]) for row in sums])

    def triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, dims))
        for batch in batches:
            rows = centre.centred(_matrix(batch.column(0)))
            for start in range(0, len(rows), BLOCK):
                held = _triangle(np.vstack([held, rows[start:start + BLOCK]]))
        if len(held):
            yield pa.RecordBatch.from_arrays([pa.array([held.tobytes()], pa.binary())], names=["triangle"])

    triangle = _reduced(fit.mapInArrow(triangles, "triangle binary"), dims)
    squares, directions = principal_directions(triangle, components)
    if not len(squares):
        return vectors.sparkSession.createDataFrame([], columns)
    explained = squares / (triangle**2).sum()
    scaled = directions / np.sqrt(squares / n)
    count = len(squares)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((count, count))
        for batch in batches:
            found = centre.centred(_matrix(batch.column(0))) @ scaled
            held += found.T @ found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count**2), pa.int32()), pa.array(held.ravel())], names=["place", "product"])

    covariance = np.zeros(count**2)
    for place, product in fit.mapInArrow(products, "place int, product double").groupBy("place").agg(F.sum("product")).collect():
        covariance[place] = product / n
    identity_error = float(np.abs(covariance - np.eye(count).ravel()).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1))
            size = len(rows) * count
            each = np.repeat(np.arange(len(rows)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1), len(rows)), pa.int32()),
                pa.array(np.full(size, n)), centre.deviations(rows).take(pa.array(each)),
                pa.array((centre.centred(rows) @ scaled).ravel()), pa.array(np.tile(explained, len(rows))), pa.array(np.full(size, identity_error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(coordinates, columns)
