"""Whitening of embeddings: components without correlation, each with a variance of one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cosmoseg.llm import tables

#: Embedding entries are counted in steps of 1 / SCALE, from -OFFSET steps on.
SCALE, OFFSET = 64, 1_000_000
#: Larger entries count as this much, so that sums stay exact.
LARGEST = 1e12
COMPONENTS = 16
#: Sweeps over all pairs of columns; some ten are enough for hundreds of dimensions.
SWEEPS = 60


class Whitening(NamedTuple):
    """``sums`` of the ``n`` distinct vectors, the components as columns, their variances by size."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float  # variance of all dimensions together
    error: float = 0.0  # largest departure of the whitened vectors' covariance from the identity

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, whose whole part is taken off in integers."""
        whole = [round(s / self.n) for s in self.sums]
        rest = [(s - self.n * w) / self.n for s, w in zip(self.sums, whole)]
        return (x - np.array(whole, np.int64)) - np.array(rest)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def fixed_point(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``x``, the vector in whole steps; without rows that hold no finite vector.

    Rows are left out whose vector is null or has null or non-finite entries, and those whose
    vector has another length than most.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    steps = F.transform(column, lambda c: F.floor(
        F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * SCALE) + OFFSET)
    found = vectors.filter(F.col(column).isNotNull() & finite).withColumn("x", steps)
    common = (found.groupBy(F.size("x").alias("width")).count()
              .orderBy(F.desc("count"), F.desc("width")).head())
    return found.filter(F.size("x") == (common["width"] if common else 0))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(points: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = _rows(batch.column(0), len(batch.column(0)[0])).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(total))), pa.array(total),
                     pa.array(np.full(len(total), batch.num_rows))], ["i", "total", "n"])

    found = (points.select("x").mapInArrow(run, "i long, total long, n long").groupBy("i")
             .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
             .orderBy("i").collect())  # a row for each dimension
    return (found[0]["n"] if found else 0), [int(r["total"]) for r in found]


def _scatter(points: DataFrame, prepared: Callable[[np.ndarray], np.ndarray], width: int,
             size: int) -> np.ndarray:
    """The sum of y * y' over all ``points``, y of ``size`` being ``prepared`` from x of ``width``.

    Each task adds up its own vectors; the tasks' matrices are added up row by row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = prepared(_rows(batch.column(0), width))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size)), pa.array(list(total), pa.list_(pa.float64()))], ["i", "row"])

    def added(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": group["i"].iloc[:1], "row": [np.sum(np.stack(group["row"]), axis=0)]})

    rows = (points.select("x").mapInArrow(run, "i long, row array<double>")
            .groupBy("i").applyInPandas(added, "i long, row array<double>").collect())
    return np.array([r["row"] for r in sorted(rows, key=lambda r: r["i"])]).reshape(size, size)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """F with F @ F.T equal to ``matrix``, triangular but for the order of its rows.

    Each step takes the dimension with the most variance left and ends when none is left beyond
    rounding, so F has as many columns as the matrix has independent dimensions.
    """
    left, factor = np.diag(matrix).copy(), np.zeros_like(matrix)
    least = len(matrix) * np.finfo(float).eps * left.max(initial=0)
    for k in range(len(matrix)):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        column[left < 0] = 0  # dimensions taken earlier
        factor[:, k] = column / np.sqrt(left[pivot])
        factor[pivot, k] = np.sqrt(left[pivot])
        left = np.where(left < 0, left, np.maximum(left - factor[:, k] ** 2, 0))
        left[pivot] = -1
    return factor


def one_sided_jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns) of ``factor @ factor.T``, largest first.

    Pairs of columns are rotated until all are at right angles; each column then is an
    eigenvector, as long as the root of its eigenvalue. A round turns every column once, so the
    pairs of a round are independent of each other.
    """
    width, least = factor.shape[1], len(factor) * np.finfo(float).eps
    a = np.hstack([factor, np.zeros((len(factor), width % 2))]).T.copy()
    order, half = np.arange(len(a)), len(a) // 2
    for _ in range(SWEEPS):
        turned = False
        for _ in range(len(a) - 1):
            i, j = order[:half], order[half:][::-1]
            p, q = a[i], a[j]
            pp, qq, pq = (p * p).sum(axis=1), (q * q).sum(axis=1), (p * q).sum(axis=1)
            turn = np.abs(pq) > least * np.sqrt(pp * qq)
            turned |= bool(turn.any())
            ratio = (qq - pp) / np.where(turn, 2 * pq, 1)
            tangent = np.where(turn, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            a[i] = cosine[:, None] * p - sine[:, None] * q
            a[j] = sine[:, None] * p + cosine[:, None] * q
            order[1:] = np.roll(order[1:], 1)
        if not turned:
            break
    lengths = np.linalg.norm(a, axis=1)
    by_size = np.argsort(-lengths, kind="stable")[:width]
    return lengths[by_size] ** 2, (a[by_size] / lengths[by_size, None]).T


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of the distinct vectors ``x`` among ``points``, to at most ``components``.

    Copies count once. Spark adds up the vectors and, once they are centred, their products;
    what reaches the driver is a matrix as wide as a vector, however many vectors there are.
    Its pivoted Cholesky factor is turned into components by one-sided Jacobi rotations.
    Vectors that don't vary, or none at all, give a whitening without components.
    """
    distinct = tables.stored(points.select("x").distinct(), "vectors")
    n, sums = _sums(distinct)
    width = len(sums)
    model = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
    if not width:
        return model
    covariance = _scatter(distinct, model.centred, width, width) / n
    factor = pivoted_cholesky(covariance)
    if not factor.shape[1]:
        return model
    variances, vectors = one_sided_jacobi(factor)
    model = model._replace(components=vectors[:, :components], variances=variances[:components],
                           total=float(np.trace(covariance)))
    size = model.components.shape[1]
    checked = _scatter(distinct, model.whitened, width, size) / n
    return model._replace(error=float(np.abs(checked - np.eye(size)).max()))


def whiten(points: DataFrame, model: Whitening) -> DataFrame:
    """``points`` with ``whitened``, the vector's place along each component, largest first."""
    @F.pandas_udf("array<double>")
    def along(x: pd.Series) -> pd.Series:
        return pd.Series(list(model.whitened(np.stack(x)))) if len(x) else pd.Series([], dtype=object)

    return points.withColumn("whitened", along("x"))


def _deviation(model: Whitening) -> Column:
    """The squared distance of n * x from the sums; null beyond the range of a long."""
    apart = F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in model.sums]),
                       lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda sum, d: F.try_add(sum, F.try_multiply(d, d)))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along each of the main components, a row for each."""
    points = fixed_point(tables.read(spark, folder, "embeddings"))
    model = fit(points)
    share = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    return (whiten(points, model)
            .select("vec_id", F.lit(model.n).cast("long").alias("n"), _deviation(model).alias("deviation"),
                    F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
                    F.get(share, "place").alias("explained"), F.lit(model.error).alias("identity_error")))
