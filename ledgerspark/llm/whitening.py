"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix. Each pass over them adds up
one small Gram matrix and divides the rows by its triangular Cholesky factor,
which makes the columns more orthogonal. The factors compose to R of a QR
decomposition, and the singular values and vectors of R are those of all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Steps of an embedding's entries: each entry becomes a whole number of them.
STEPS = 64

#: Added to every whole number, so that common entries are positive.
BASE = 1_000_000

#: Passes over the rows that each end in a triangular factor.
PASSES = 3

#: Components whose variance is a smaller share of the largest one are rounding errors, and left out.
LEAST_VARIANCE = 1e-12

#: Vectors that one step of a task handles, which bounds its memory.
ROWS_AT_ONCE = 10_000


@dataclass(frozen=True)
class Whitening:
    """What makes vectors uncorrelated: exact sums over ``rows`` vectors and a projection.

    ``explained`` has each component's share of the variance, and
    ``identity_error`` the largest entry by which the whitened vectors'
    covariance misses the identity.
    """

    rows: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(embeddings: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The vectors in steps of 1 / STEPS: ``id`` and ``x``, an array of longs.

    Vectors that are null or empty, or hold a null, NaN or infinite entry, are left out.
    """
    entry = F.col(embedding).cast("array<double>")
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.when(finite, F.transform(entry, lambda c: F.floor(c * STEPS) + BASE))
    return embeddings.select(F.col(vec_id).alias("id"), x.alias("x")).where(F.size("x") > 0)


def _vectors(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(at, ROWS_AT_ONCE)
        yield part, part.column("x").flatten().to_numpy().reshape(-1, width)


def _centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / rows, where only the last step rounds."""
    return (x * rows - sums) / rows


def _gram(vectors: DataFrame, width: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of outer products of all prepared rows. Only the sums of the tasks travel, by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, x in _vectors(batch, width):
                rows = prepare(x)
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    values = np.array([r.value for r in sorted(cells.collect())])
    side = int(len(values) ** 0.5)
    return values.reshape(side, side)


def _divided(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """rows @ triangle**-1, by solving the triangular equations."""
    return np.linalg.solve(triangle.T, rows.T).T


def learn_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fits up to ``components`` components on all ``vectors`` (see ``whole_numbers``); None without a vector.

    All vectors must have one length. Constant vectors and directions without
    variance give no component. The driver gets sums for each dimension and
    pair of dimensions, whatever the number of vectors.
    """
    widths = vectors.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("rows")).limit(2).collect()
    if len(widths) > 1:
        raise ValueError("the vectors differ in length")
    if not widths:
        return None
    width, rows = widths[0]
    totals = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    sums = np.array([r["sum"] for r in sorted(totals)], np.int64)
    factor = np.eye(width)
    for nth in range(PASSES):
        gram = _gram(vectors, width, lambda x, r=factor: _divided(_centred(x, rows, sums), r))
        size = np.trace(gram)
        if not size:
            break
        if nth < PASSES - 1:
            # the shift keeps the factor invertible where rows have no variance, and later passes undo it
            shift = 11 * (width * rows + width * (width + 1)) * np.finfo(float).eps * size
            shift = min(shift, size * 1e-8) if nth == 0 else size * np.finfo(float).eps * width
            factor = np.linalg.cholesky(gram + shift * np.eye(width)).T @ factor
        else:
            values, axes = np.linalg.eigh(gram)
            factor = np.sqrt(np.maximum(values, 0))[:, None] * (axes.T @ factor)
    if not size:
        return Whitening(rows, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    _, spread, axes = np.linalg.svd(factor)
    variance = spread**2 / rows
    kept = min(components, int((variance > LEAST_VARIANCE * variance[0]).sum()))
    projection = axes[:kept].T / np.sqrt(variance[:kept])
    covariance = _gram(vectors, width, lambda x: _centred(x, rows, sums) @ projection) / rows
    return Whitening(rows, sums, projection, variance[:kept] / variance.sum(), float(np.abs(covariance - np.eye(kept)).max()))


def whiten(vectors: DataFrame, model: Whitening, *, vec_id: str = "vec_id") -> DataFrame:
    """Each vector's id, ``deviation`` and ``whitened``, its value for each component.

    ``deviation`` is the exact squared distance from the mean, times the squared
    number of rows fitted on; null beyond the range of a long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _vectors(batch, len(model.sums)):
                apart = x * model.rows - model.sums
                fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((apart * apart).sum(1), mask=~fits)
                whitened = (apart / model.rows) @ model.projection
                offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), deviation, pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))],
                    names=[vec_id, "deviation", "whitened"],
                )

    schema = T.StructType(
        [
            T.StructField(vec_id, vectors.schema["id"].dataType),
            T.StructField("deviation", T.LongType()),
            T.StructField("whitened", T.ArrayType(T.DoubleType())),
        ]
    )
    return vectors.mapInArrow(run, schema)
