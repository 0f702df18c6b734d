"""Whitening of embeddings: uncorrelated coordinates of unit variance.

The covariance is never formed. Centred rows shrink to a triangle with the same singular
values, block by block and then task by task, so only one small matrix leaves the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.bidiagonal import EPS, leading_directions
from quarry.llm.stored import stored_table

BLOCK_ROWS = 4096
MERGED_TASKS = 64


def grid_vector(vector: Column, steps: int) -> Column:
    """Every entry as the whole number of 1/``steps`` at or below it."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long"))


def _finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def _matrix(column: pa.ListArray) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


class _Centre:
    """The exact mean of ``n`` whole-numbered vectors, as the sum of each dimension."""

    def __init__(self, n: int, sums: list[int], largest: int):
        # Python integers take over where a square could pass 64 bits.
        self.kind = np.int64 if len(sums) * (2 * n * largest) ** 2 < 2 ** 63 else object
        self.n, self.sums = n, np.array(sums, self.kind)

    def deviations(self, vectors: pa.ListArray) -> np.ndarray:
        """``n`` times the distance from the mean, in every dimension."""
        return _matrix(vectors).astype(self.kind) * self.n - self.sums


def _triangles(rows: DataFrame, centre: _Centre | None = None) -> DataFrame:
    """Replace the vectors of every task by at most as many as they have dimensions, with the same
    products between dimensions."""
    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triangle = None
        for batch in batches:
            column = batch.column(0)
            for start in range(0, len(column), BLOCK_ROWS):
                part = column.slice(start, BLOCK_ROWS)
                block = (centre.deviations(part) / centre.n).astype(float) if centre else _matrix(part)
                triangle = np.linalg.qr(block if triangle is None else np.vstack([triangle, block]), mode="r")
        if triangle is not None:
            offsets = np.arange(0, triangle.size + 1, triangle.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, triangle.ravel())], ["x"])

    return rows.select("x").mapInArrow(shrink, "x array<double>")


def _directions(fit: DataFrame, centre: _Centre, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Variance and direction of the leading components, and the variance of all."""
    rows, tasks = _triangles(fit, centre), fit.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // MERGED_TASKS)
        rows = _triangles(rows.repartition(tasks))
    triangle = np.array([r.x for r in rows.collect()]) / np.sqrt(centre.n)
    width = triangle.shape[1]
    square = np.vstack([triangle, np.zeros((max(width - len(triangle), 0), width))])
    values, vectors = leading_directions(square, min(count, width))
    return values, vectors, float((triangle ** 2).sum())


def _identity_error(fit: DataFrame, centre: _Centre, weights: np.ndarray) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    k = weights.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k + 1, k))
        for batch in batches:
            if len(batch):
                white = (centre.deviations(batch.column(0)) / centre.n).astype(float) @ weights
                sums += np.vstack([white.T @ white, white.sum(0)])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(sums.size), "total": sums.ravel()})

    cells = fit.select("x").mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    sums = np.array([r.total for r in cells.orderBy("cell").collect()]).reshape(k + 1, k) / centre.n
    return float(np.abs(sums[:k] - np.outer(sums[k], sums[k]) - np.eye(k)).max(initial=0.0))


def whiten(embeddings: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """The whitened coordinates of every embedding, one row for each of the leading components.

    Entries are first rounded down to a grid of 1/``steps``. Mean and covariance come from each
    distinct vector once, so copies carry no weight. ``deviation`` is the exact sum over all dimensions of
    (n x - S)², with ``n`` distinct vectors and their sums S; null if it passes 64 bits. ``explained``
    is the component's share of all variance. ``identity_error`` measures how far the whitened
    vectors are from unit covariance.

    Vectors that are null or hold null or non-finite entries are left out, and so are those of
    another length than most distinct vectors have (the longer on a tie). Repeated and null ids
    are kept. A component without variance, as in a table of equal vectors, has null coordinates.
    Without usable vectors there are no rows.
    """
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    rows = embeddings.where(_finite(F.col("embedding"))).select("vec_id", grid_vector(F.col("embedding"), steps).alias("x"))
    fit = stored_table(rows.select("x").distinct(), "vectors")
    lengths = fit.groupBy(F.size("x").alias("d")).agg(F.count(F.lit(1)).alias("n"), F.max(F.greatest(
        F.array_max("x").cast("decimal(20,0)"), -F.array_min("x").cast("decimal(20,0)"))).alias("largest"))
    most = lengths.orderBy(F.desc("n"), F.desc("d")).first()
    if most is None or not most["d"]:
        return embeddings.sparkSession.createDataFrame([], schema)
    rows, fit = (part.where(F.size("x") == most["d"]) for part in (rows, fit))
    sums = (fit.select(F.posexplode("x").alias("place", "x")).groupBy("place")
            .agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("total")).orderBy("place").collect())
    centre = _Centre(most["n"], [int(r["total"]) for r in sums], int(most["largest"]))

    values, vectors, total = _directions(fit, centre, components)
    varied = values > most["d"] * EPS * total
    weights = vectors[:, varied] / np.sqrt(values[varied])
    error = _identity_error(fit, centre, weights) if varied.any() else None
    absent = [None] * int((~varied).sum())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                away = centre.deviations(batch.column(1))
                white = (away / centre.n).astype(float) @ weights
                far = [d if d < 2 ** 63 else None for d in (away * away).sum(1).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(far, pa.int64()), pa.array([[*w, *absent] for w in white.tolist()], pa.list_(pa.float64()))],
                    ["vec_id", "deviation", "white"])

    shares = F.array(*[F.lit(float(v / total) if total else None).cast("double") for v in values])
    return (rows.mapInArrow(project, f"vec_id {kind}, deviation long, white array<double>")
            .select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(most["n"]).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))
