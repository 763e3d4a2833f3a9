"""Embedding whitening: centred, uncorrelated components of unit variance.

A pivoted Cholesky factor of the centred scatter is rotated by one-sided Jacobi
steps until its columns are orthogonal. Their squared norms are the eigenvalues
and their directions the components, so the scatter itself is never decomposed
and small eigenvalues keep their relative precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.frames import documents, stored

#: Steps of the integer grid on which vectors are compared and fitted, per unit.
GRID = 256


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor `f` (d x rank) with `f @ f.T` equal to `scatter`; its rows are in the order of `scatter`."""
    left = np.array(scatter, dtype=float)
    least = len(left) * np.finfo(float).eps * max(left.diagonal().max(initial=0.0), 0.0)
    columns = []
    for _ in range(len(left)):
        pivot = int(left.diagonal().argmax())
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        left[pivot, :] = left[:, pivot] = 0.0
        columns.append(column)
    return np.column_stack(columns) if columns else np.zeros((len(left), 0))


def orthogonal_columns(factor: np.ndarray, max_sweeps: int = 60) -> np.ndarray:
    """`factor` times a rotation that makes its columns orthogonal, the longest first.

    Each step rotates disjoint pairs of columns at once; a sweep meets every pair once.
    """
    size = factor.shape[1] + factor.shape[1] % 2
    columns = np.zeros((len(factor), size))
    columns[:, : factor.shape[1]] = factor
    ring = np.arange(size)
    for _ in range(max_sweeps if size else 0):
        worst = 0.0
        for _ in range(size - 1):
            one, other = ring[: size // 2], ring[::-1][: size // 2]
            a, b = columns[:, one], columns[:, other]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            scale = np.sqrt(aa * bb)
            off = np.divide(np.abs(ab), scale, out=np.zeros_like(ab), where=scale > 0)
            turn = off > 1e-16
            worst = max(worst, float(off.max()))
            slope = np.divide(bb - aa, 2 * ab, out=np.zeros_like(ab), where=turn)
            tangent = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1 / np.sqrt(1 + tangent**2)
            columns[:, one], columns[:, other] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if worst < 1e-15:
            break
    order = np.argsort(-(columns**2).sum(axis=0), kind="stable")
    return columns[:, order[: factor.shape[1]]]


@dataclass
class Whitening:
    """What `fit_whitening` learns; row k of `components` belongs to eigenvalue k, both by falling eigenvalue."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    def project(self, vectors: np.ndarray, n_components: int) -> np.ndarray:
        """The first whitened components of integer vectors (n x d)."""
        k = min(n_components, len(self.eigenvalues))
        centre = np.array([s / max(self.n, 1) for s in self.sums])
        return (vectors - centre) @ (self.components[:k].T / np.sqrt(self.eigenvalues[:k]))


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and x, the vector in whole steps of the grid, of every row whose vector has only finite entries.

    Rows whose vector has another length than most are left out too.
    """
    vec = F.col(column).cast("array<double>")
    finite = F.forall("vec", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.select("vec_id", vec.alias("vec")).where(finite)
    usual = rows.groupBy(F.size("vec").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    width = usual[0]["size"] if usual else 0
    return rows.where(F.size("vec") == width).select("vec_id", F.transform("vec", lambda c: F.floor(c * GRID)).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A batch's column of equally long arrays as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed_products(rows: DataFrame, matrix, width: int) -> np.ndarray:
    """Sum of `m.T @ m` over all batches, m being `matrix` of their vectors; only one matrix reaches the driver."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                m = matrix(_matrix(batch.column("x")))
                total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), pa.array(list(total))], names=["line", "sums"])

    lines = rows.select("x").mapInArrow(partial, "line int, sums array<double>").select("line", F.posexplode("sums").alias("at", "value"))
    out = np.zeros((width, width))
    for r in lines.groupBy("line", "at").agg(F.sum("value").alias("value")).toLocalIterator():
        out[r["line"], r["at"]] = r["value"]
    return out


def fit_whitening(distinct: DataFrame) -> Whitening:
    """Fits the components of the vectors `x` of `distinct`, each of which should occur once.

    Entries are centred before they are multiplied. There are as many components
    as the vectors have independent directions; none if all vectors are equal.
    """
    sums = distinct.select(F.posexplode("x").alias("at", "c")).groupBy("at").agg(F.sum("c").alias("s"), F.count("*").alias("n")).orderBy("at").collect()
    if not sums:
        return Whitening(distinct.count(), [], np.zeros(0), np.zeros((0, 0)), 0.0)
    n, totals = sums[0]["n"], [r["s"] for r in sums]
    centre = np.array([s / n for s in totals])
    scatter = _summed_products(distinct, lambda x: x - centre, len(totals))
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((columns**2).sum(axis=0))
    return Whitening(n, totals, lengths**2 / n, (columns / lengths).T, float(np.trace(scatter)) / n)


def identity_error(distinct: DataFrame, model: Whitening, n_components: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    k = min(n_components, len(model.eigenvalues))
    if not k:
        return 0.0
    with_one = lambda x: np.column_stack([model.project(x, k), np.ones(len(x))])
    moments = _summed_products(distinct, with_one, k + 1) / model.n
    return float(np.abs(moments[:k, :k] - np.outer(moments[:k, k], moments[:k, k]) - np.eye(k)).max())


def whiten(rows: DataFrame, model: Whitening, n_components: int) -> DataFrame:
    """vec_id, whitened (the first components) and deviation of every row of `rows` (vec_id, x).

    The deviation is the squared distance from the mean, times the square of the
    number of fitted vectors, which makes it a whole number.
    """
    n, sums = model.n, np.array(model.sums, dtype=np.int64)
    square = sum(s * s for s in model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                own, mixed = (x * x).sum(axis=1).tolist(), (x @ sums).tolist()
                deviation = [n * n * a - 2 * n * b + square for a, b in zip(own, mixed)]
                whitened = pa.array(list(model.project(x, n_components)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), whitened, pa.array(deviation, pa.decimal128(38, 0))], names=["vec_id", "whitened", "deviation"]
                )

    return rows.select("vec_id", "x").mapInArrow(project, "vec_id long, whitened array<double>, deviation decimal(38,0)")


def whiten_embeddings(vectors: DataFrame, n_components: int = 4) -> DataFrame:
    """One row per vector and component: vec_id, component (from 1), n, deviation, whitened, explained, identity_error.

    `vectors` has vec_id and embedding. Equal vectors count once in the fit, so
    that a vector with many copies doesn't bend it, but all are whitened.
    Repeated and null ids stay as they are; further columns are ignored. An empty
    table, or one of equal vectors only, has no components and so no rows.
    """
    rows = on_grid(vectors)
    distinct = stored(rows.select("x").distinct(), "whitening")
    model = fit_whitening(distinct)
    error = identity_error(distinct, model, n_components)
    shares = (model.eigenvalues[:n_components] / (model.total_variance or 1.0)).tolist()
    explained = F.array(*map(F.lit, shares)) if shares else F.array().cast("array<double>")
    return whiten(rows, model, n_components).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whiten_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of all embeddings; a deviation beyond 64 bits is null."""
    return whiten_embeddings(documents(spark, data_dir, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
