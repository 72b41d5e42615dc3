"""Whitening of vectors along the leading directions of their covariance.

Spark adds up exact integer sums, then centred products. What is left is one
covariance matrix, whose leading eigenvalues are found by slicing its spectrum:
the pivots of the LDLᵀ factors of the covariance, less a shift, count the
eigenvalues below that shift. Bisection by these counts isolates an eigenvalue,
Rayleigh quotient iteration makes it exact, and counts on both sides of it
certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicata.session import ship_python_code

SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0 ** 20
LONG = 2.0 ** 63
SMALLEST = 1e-150


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a matrix that reflections turn ``matrix`` into, with the same eigenvalues."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        u = a[i + 1:, i].copy()
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        norm = np.linalg.norm(u)
        if norm > 0:
            u /= norm
            a[i + 1:, i:] -= 2 * np.outer(u, u @ a[i + 1:, i:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy()


class Spectrum:
    """Leading eigenvalues of a symmetric matrix, by counts of those above a shift."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.diagonal, self.beside = tridiagonal(matrix)
        edges = np.r_[0, np.abs(self.beside)] + np.r_[np.abs(self.beside), 0]
        self.low, self.high = (self.diagonal - edges).min(), (self.diagonal + edges).max()
        self.error = max(8 * len(matrix) * np.finfo(float).eps * max(abs(self.low), abs(self.high)), SMALLEST)

    def above(self, shift: float) -> int:
        """How many eigenvalues exceed ``shift``: the positive pivots in LDLᵀ = matrix - shift (Sylvester's law)."""
        pivot, count = np.inf, 0
        for own, beside in zip(self.diagonal - shift, np.r_[0, self.beside]):
            pivot = own - beside * beside / pivot
            if pivot == 0:
                pivot = -SMALLEST
            count += pivot > 0
        return count

    def leading(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
        values, vectors = np.zeros(0), np.zeros((len(self.matrix), 0))
        for number in range(1, min(count, len(self.matrix)) + 1):
            value, vector = self.eigenpair(number, vectors)
            values, vectors = np.r_[values, value], np.c_[vectors, vector]
        return values, vectors

    def eigenpair(self, number: int, known: np.ndarray) -> tuple[float, np.ndarray]:
        """The eigenvalue of this number, from 1 for the largest, and a unit eigenvector at right angles to ``known``."""
        low, high = self.low - self.error, self.high + self.error
        start = np.random.default_rng(number).normal(size=len(self.matrix))
        while True:
            middle = (low + high) / 2
            low, high = (middle, high) if self.above(middle) >= number else (low, middle)
            isolated = self.above(low) - self.above(high) == 1
            if not isolated and high - low > self.error:
                continue
            value, vector = self.refine((low + high) / 2, start, known)
            # Eigenvalues that rounding cannot tell apart share their numbers.
            if self.above(value + self.error) < number <= self.above(value - self.error):
                return value, vector
            if high - low <= self.error:
                raise ArithmeticError(f"no eigenvector found for eigenvalue {number} near {middle}")

    def refine(self, value: float, vector: np.ndarray, known: np.ndarray) -> tuple[float, np.ndarray]:
        """Rayleigh quotient iteration from a shift, in the space at right angles to ``known``."""
        for step in range(12):
            shifted = self.matrix - value * np.eye(len(vector))
            try:
                vector = np.linalg.solve(shifted, vector)
            except np.linalg.LinAlgError:
                vector = np.linalg.solve(shifted + self.error * np.eye(len(vector)), vector)
            vector /= np.abs(vector).max()
            for _ in range(2):
                vector -= known @ (known.T @ vector)
            vector /= np.linalg.norm(vector)
            if step:
                value = vector @ self.matrix @ vector
            if np.linalg.norm(self.matrix @ vector - value * vector) <= self.error / 8:
                break
        return float(vector @ self.matrix @ vector), vector


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(length, keys, x) of the usable vectors of each batch, one matrix of whole numbers for each vector length."""
    for batch in batches:
        sizes = np.diff(batch.column("vector").offsets.to_numpy())
        for size in np.unique(sizes):
            own = batch.take(pa.array(np.flatnonzero(sizes == size)))
            entries = own.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            usable = np.isfinite(entries).all(1)
            x = np.floor(SCALE * np.clip(entries[usable], -LARGEST, LARGEST)).astype(np.int64) + OFFSET
            yield int(size), own.column("key").filter(pa.array(usable)), x


def added(rows: DataFrame, kind: str, part: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each vector length, the sum of ``part(length, x)`` over all batches."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for size, _, x in matrices(batches):
            if len(x):
                total[size] = total.get(size, 0) + part(size, x)
        for size, values in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(values.size, size, np.int32)), pa.array(np.arange(values.size)), pa.array(values.ravel())],
                ["size", "cell", "value"])

    found = (rows.mapInArrow(add, f"size int, cell long, value {kind}").groupBy("size", "cell")
             .agg(F.sum("value").alias("value")).toPandas().sort_values("cell"))
    return {int(size): own["value"].to_numpy() for size, own in found.groupby("size")}


def covariance_of(rows: DataFrame, fitted: dict[int, tuple[int, np.ndarray]],
                  turns: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Covariance of the centred vectors after multiplying them by the matrix of their length in ``turns``."""

    def products(size: int, x: np.ndarray) -> np.ndarray:
        n, sums = fitted[size]
        turned = ((n * x - sums) / n) @ turns[size]
        return turned.T @ turned

    return {size: total.reshape(turns[size].shape[1], -1) / fitted[size][0]
            for size, total in added(rows, "double", products).items()}


def whiten(vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project every vector on the leading eigenvectors of the covariance, scaled to variance 1.

    Entries c become x = floor(1024 c) + 100000 first. One row for each vector and
    component (fewer than ``components`` if vectors are shorter):

    * n, the number of vectors, and deviation, the sum over dimensions of
      (n x - sum of x)^2, exact, or null where it exceeds a long;
    * whitened, the centred vector's part along the component over its standard
      deviation, and explained, the component's share of the whole variance;
    * identity_error, the largest entry of the whitened covariance less the
      identity, measured over all vectors.

    Vectors that are null, empty or hold null or non-finite entries are left
    out. Entries beyond 2^20 count as 2^20. Vectors of different lengths are
    whitened apart. A component without variance has explained 0 and whitened
    null, and does not count for identity_error. Keys may repeat or be null.
    The driver holds a square matrix of the vectors' length, never a vector.
    """
    ship_python_code()
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(F.size("vector") > 0)
    fitted = {size: (int(total[0]), total[1:]) for size, total in
              added(rows, "long", lambda _, x: np.r_[len(x), x.sum(0)]).items()}
    covariance = covariance_of(rows, fitted, {size: np.eye(size) for size in fitted})
    turns, explained = {}, {}
    for size, own in covariance.items():
        spectrum = Spectrum(own)
        values, axes = spectrum.leading(components)
        real = values > spectrum.error
        turns[size] = axes[:, real] / np.sqrt(values[real])
        explained[size] = np.where(real, values, 0) / max(np.trace(own), SMALLEST)
    errors = {size: float(np.abs(own - np.eye(len(own))).max()) for size, own in covariance_of(rows, fitted, turns).items()}

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, keys, x in matrices(batches):
            if not len(x):
                continue
            (n, sums), turn = fitted[size], turns[size]
            apart = n * x - sums
            deviation = pa.array((apart ** 2).sum(1), mask=(apart.astype(float) ** 2).sum(1) >= LONG)
            count = len(explained[size])
            whitened = np.full((len(x), count), np.nan)
            whitened[:, :turn.shape[1]] = (apart / n) @ turn
            each = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [keys.take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), n)), deviation.take(each), pa.array(whitened.ravel(), from_pandas=True),
                 pa.array(np.tile(explained[size], len(x))), pa.array(np.full(len(each), errors.get(size, 0.0)))],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(project, f"key {kind}, component int, n long, deviation long, whitened double, explained double, "
                                    "identity_error double").withColumnRenamed("key", key)
