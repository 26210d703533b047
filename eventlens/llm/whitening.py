"""Whitening: vectors projected on the directions in which they vary most, each scaled to a variance of one.

Means and covariances are taken over the distinct vectors, so that many copies of one vector don't bend them. The
vectors hold whole numbers: their sums are exact whatever the order. Tasks centre their vectors before they multiply
them, and Spark adds up the products entry by entry. Only the covariance itself, whose size depends on the vectors'
length alone, comes to one place, where its leading components are found: Householder reflections make it
tridiagonal, Sturm counts bisect its eigenvalues, and inverse iteration gives the vectors, kept orthogonal within
clusters of nearly equal eigenvalues. They are sent to all tasks to project the rows.

Defined results: rows without an id or vector are dropped; missing components of shorter vectors count as zero; rows
that repeat an id are returned one by one; directions in which nothing varies have no component, so an empty table
and one of equal vectors give no rows; a ``deviation`` that doesn't fit 64 bits is null. Further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.vectors import longest, matrix
from eventlens.session import run_dir, ship_package

#: Eigenvalues closer than this share of the largest belong to one cluster, whose vectors are made orthogonal.
CLUSTER = 1e-3
#: Rounds of inverse iteration; each gains several digits.
ITERATIONS = 4
EPS = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and off-diagonal of ``q.T @ a @ q`` for symmetric ``a``, and the orthogonal ``q``."""
    a, q = a.copy(), np.eye(len(a))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += math.copysign(length, v[0])
        v /= np.linalg.norm(v)
        rest = a[k:, k:]
        mirror = np.r_[0.0, v]
        w = rest @ mirror
        w -= (mirror @ w) * mirror
        rest -= 2 * (np.outer(mirror, w) + np.outer(w, mirror))
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def sturm_counts(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each of the points ``at``: the negative pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny / EPS
    below, pivot, squares = np.zeros(len(at), int), np.ones(len(at)), np.r_[0.0, off**2]
    for d, square in zip(diagonal, squares):
        pivot = d - at - square / pivot
        pivot[np.abs(pivot) < tiny] = -tiny
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` largest eigenvalues, by bisection between bounds for all of them."""
    reach = np.r_[0.0, np.abs(off)] + np.r_[np.abs(off), 0.0]
    low, high = np.full(n, (diagonal - reach).min()), np.full(n, (diagonal + reach).max())
    smaller = len(diagonal) - 1 - np.arange(n)  # eigenvalues below the one sought
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= 2 * EPS * np.abs(middle))).all():
            return middle
        above = sturm_counts(diagonal, off, middle) > smaller
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def leading_components(covariance: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` largest eigenvalues and their unit eigenvectors as columns, without those that are zero but for rounding."""
    diagonal, off, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, off, min(n, len(diagonal)))
    values = values[values > len(diagonal) * EPS * max(np.trace(covariance), 0.0)]
    t, rng, vectors = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1), np.random.default_rng(0), np.empty((len(diagonal), len(values)))
    for i, value in enumerate(values):
        cluster = vectors[:, :i][:, values[:i] - value <= CLUSTER * values[0]]
        # Off the eigenvalue by a few roundings, so that the matrix can still be solved.
        shifted = t - (value + 4 * EPS * values[0]) * np.eye(len(t))
        y = rng.standard_normal(len(t))
        for _ in range(ITERATIONS):
            y = np.linalg.solve(shifted, y / np.linalg.norm(y))
            for _ in range(2):
                y -= cluster @ (cluster.T @ y)
        vectors[:, i] = y / np.linalg.norm(y)
    vectors = q @ vectors
    return values, vectors / np.linalg.norm(vectors, axis=0)


def sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """How many vectors there are, and the exact sum of each component."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), longest(batch.column("x")))
            yield pa.RecordBatch.from_arrays([pa.array([len(x)]), pa.array([x.sum(axis=0).tolist()], pa.list_(pa.int64()))], ["n", "sums"])

    partial = vectors.mapInArrow(of_task, "n long, sums array<long>")
    n = partial.agg(F.sum("n")).first()[0] or 0
    by_place = partial.select(F.posexplode("sums").alias("place", "sum")).groupBy("place").agg(F.sum("sum").alias("sum"))
    return n, [row["sum"] for row in by_place.orderBy("place").collect()]


def covariance(vectors: DataFrame, n: int, dims: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The covariance of what ``centred`` makes of the vectors, ``size`` numbers around a mean of zero for each."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            z = centred(matrix(batch.column("x"), dims))
            products += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(products.tolist(), pa.list_(pa.float64()))], ["i", "products"])

    entries = vectors.mapInArrow(of_task, "i long, products array<double>").select("i", F.posexplode("products").alias("j", "product"))
    found = entries.groupBy("i", "j").agg(F.sum("product").alias("product")).toArrow()
    out = np.zeros((size, size))
    out[found["i"].to_numpy(), found["j"].to_numpy()] = found["product"].to_numpy()
    return (out + out.T) / (2 * max(n, 1))


def whiten(rows: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whiten vectors of whole numbers (see ``whole_vectors``), one row for each vector and leading component.

    Returns the id, ``component`` from 1, the number ``n`` of distinct vectors, ``deviation``: the squared distance of
    ``n`` times the vector from the distinct vectors' sum, ``whitened``, ``explained``: the component's share of all
    variance, and ``identity_error``: how far the whitened vectors' covariance is from the identity, at most.
    """
    spark = rows.sparkSession
    ship_package(spark)
    all_rows = rows.dropna(subset=[id_col, vector_col]).select(F.col(id_col), F.col(vector_col).alias("x"))
    path = f"{run_dir(spark, 'whitening')}/distinct"
    all_rows.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    n, total = sums(distinct)
    dims = len(total)
    # Subtracting the mean's whole part first keeps every digit of what is left.
    whole, part = (np.array(x) for x in zip(*(divmod(s, n) for s in total))) if dims else (np.zeros(0, int),) * 2

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - part / n

    spread = covariance(distinct, n, dims, centred, dims)
    values, vectors = leading_components(spread, components) if dims else (np.zeros(0), np.zeros((0, 0)))
    shared = spark.sparkContext.broadcast(vectors / np.sqrt(values))
    found = len(values)
    error = np.abs(covariance(distinct, n, dims, lambda x: centred(x) @ shared.value, found) - np.eye(found)).max(initial=0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), dims)
            away = n * (x - whole) - part
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**62
            deviation = pa.array((away * away).sum(axis=1), mask=~fits)
            owner = pa.array(np.repeat(np.arange(len(x)), found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))), deviation.take(owner),
                 pa.array((centred(x) @ shared.value).ravel())], [id_col, "component", "deviation", "whitened"])

    id_type = all_rows.schema[id_col].dataType.simpleString()
    projected = all_rows.mapInArrow(project, f"{id_col} {id_type}, component int, deviation long, whitened double")
    shares = F.array(*(F.lit(float(v)) for v in values / np.trace(spread))) if found else F.array(F.lit(0.0))
    return projected.select(
        id_col, "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(float(error)).alias("identity_error"))
