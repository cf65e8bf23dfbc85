"""Whiten embeddings: uncorrelated components of unit variance, the strongest first.

The covariance is counted in whole numbers, so that it is exact and the same however rows are split over
tasks.  Its eigenvectors come from spectral divide and conquer: the polar factor of the covariance less a
shift, found by the dynamically weighted Halley iteration, is the sign of that matrix and so projects on
the eigenvectors above and below the shift.  Each part is split again until single components are left.
The components, a small table, are sent to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandlens.llm.text import map_batches, with_column_names

# Steps of an entry: 1 / 1024.
SCALE = 1024
# Entries from here on count as infinite, as squares of their steps would not fit a decimal.
LARGEST = 2.0**30


def polar_factor(a: np.ndarray, rounds: int = 40) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: the same eigenvectors, with eigenvalues of 1 and -1."""
    eye, x, low = np.eye(len(a)), a / np.linalg.norm(a), 1e-16
    for _ in range(rounds):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        up = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (up - 1) ** 2 / 4
        c = up + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, eye]))
        new = b / c * x + (up - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        new = (new + new.T) / 2
        low = min(1.0, low * (up + b * square) / (1 + c * square))
        moved, x = np.linalg.norm(new - x), new
        if moved < 1e-14 * len(a):
            break
    return x


def split_subspace(a: np.ndarray, allowed: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the eigenvectors of ``a`` above and below a shift; none if its eigenvalues are all alike."""
    n, diagonal = len(a), np.sort(np.diag(a))
    middle = diagonal[(n - 1) // 2 : n // 2 + 1].mean()
    spread = np.linalg.norm(a - middle * np.eye(n))
    draws = np.random.default_rng(0)
    # A shift on an eigenvalue splits nothing cleanly; others near it do.
    for step in (0, 1e-3, -1e-3, 0.03, -0.03, 0.1, -0.1, 0.3, -0.3, 0.6, -0.6):
        projector = (polar_factor(a - (middle + step * spread) * np.eye(n)) + np.eye(n)) / 2
        above = round(float(np.trace(projector)))
        if 0 < above < n:
            q, _ = np.linalg.qr(projector @ draws.standard_normal((n, above)))
            q, _ = np.linalg.qr(projector @ q, mode="complete")
            if np.linalg.norm(q[:, above:].T @ a @ q[:, :above]) <= allowed:
                return q[:, :above], q[:, above:]
    return None


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors in columns."""
    allowed = 1e-15 * len(covariance) * np.linalg.norm(covariance)
    values, vectors, parts = [], [], [np.eye(len(covariance))]
    while parts and len(values) < count:
        basis = parts.pop()
        a = basis.T @ covariance @ basis
        a = (a + a.T) / 2
        halves = split_subspace(a, allowed) if np.linalg.norm(a - np.diag(np.diag(a))) > allowed / 100 else None
        if halves:
            parts += [basis @ halves[1], basis @ halves[0]]
        else:
            for i in np.argsort(-np.diag(a), kind="stable"):
                values.append(a[i, i])
                vectors.append(basis[:, i])
    order = np.argsort(-np.array(values), kind="stable")[:count]
    return np.array(values)[order], np.array(vectors).T[:, order]


@dataclass(frozen=True)
class Whitening:
    """Number of vectors, their sums in steps, the components in columns, and the variances."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, steps: np.ndarray) -> np.ndarray:
        """Whitened components of each row of ``steps``."""
        centre = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((steps - centre) - rest) @ self.components / np.sqrt(self.variances)


def usable_vectors(vectors: DataFrame, length: int | None = None) -> DataFrame:
    """``vec_id, embedding`` of the vectors with finite entries only, and of ``length`` entries if given."""
    rows = with_column_names(vectors, {"vec_id": F.col("vec_id"), "embedding": F.col("embedding").cast("array<double>")})
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = rows.where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
    return rows if length is None else rows.where(F.size("embedding") == length)


def _steps(batch: pa.RecordBatch) -> np.ndarray:
    entries = batch.column("embedding").flatten().to_numpy()
    return np.floor(SCALE * entries).astype(np.int64).reshape(batch.num_rows, -1)


def _whole(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` for exact arithmetic on results of up to ``largest``."""
    return values if largest < 1 << 63 else values.astype(object)


def _add_up(rows: DataFrame, parts: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums over all vectors of the whole numbers that ``parts`` makes of the steps of a batch."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = [Decimal(int(x)) for x in parts(_steps(batch))]
        cells = [pa.array(range(len(made)), pa.int32()), pa.array(made, pa.decimal128(38, 0))]
        return pa.RecordBatch.from_arrays(cells, ["cell", "value"])

    added = map_batches(rows.select("embedding"), run, "cell int, value decimal(38,0)").groupBy("cell").agg(F.sum("value"))
    return [int(value) for _, value in sorted(map(tuple, added.collect()))]


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit on all usable vectors of the usual length; none if there are none.

    ``vectors`` needs ``vec_id`` and ``embedding``.  Vectors that are null, empty, of another length than
    most, or with a null or non-finite entry are left out.  Components without variance are left out too.
    """
    rows = usable_vectors(vectors)
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not lengths:
        return None
    length, n = lengths
    rows = usable_vectors(vectors, length)
    sums = _add_up(rows, lambda steps: steps.astype(object).sum(0))
    centre = np.array([s // n for s in sums])
    left = np.array([s % n for s in sums], object)
    upper = np.triu_indices(length)

    def products(steps: np.ndarray) -> np.ndarray:
        steps = steps - centre
        largest = int(np.abs(steps).max()) ** 2 * len(steps)
        if largest < 1 << 53:  # exact in doubles, which multiply fastest
            return (steps.T.astype(float) @ steps.astype(float))[upper]
        steps = _whole(steps, largest)
        return (steps.T @ steps)[upper]

    covariance = np.zeros((length, length))
    for i, j, value in zip(*upper, _add_up(rows, products)):
        covariance[i, j] = covariance[j, i] = (n * value - int(left[i]) * int(left[j])) / n**2
    total = float(np.trace(covariance))
    values, found = principal_components(covariance, min(components, length))
    real = values > 1e-12 * total
    return Whitening(n, tuple(sums), found[:, real], values[real], total)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size = len(whitening.variances)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        white = whitening.apply(_steps(batch))
        made = np.concatenate([white.sum(0), (white.T @ white).ravel()])
        return pa.RecordBatch.from_arrays([pa.array(range(len(made)), pa.int32()), pa.array(made)], ["cell", "value"])

    rows = usable_vectors(vectors, len(whitening.sums)).select("embedding")
    added = map_batches(rows, run, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    sums = np.array([value for _, value in sorted(map(tuple, added.collect()))]) / whitening.n
    covariance = sums[size:].reshape(size, size) - np.outer(sums[:size], sums[:size])
    return float(np.abs(covariance - np.eye(size)).max()) if size else 0.0


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (one entry for each component) of every usable vector.

    ``deviation`` is the squared distance of the vector's steps from their mean, times ``n`` squared, exact.
    Repeated rows stay repeated.
    """
    rows = usable_vectors(vectors, len(whitening.sums))
    n, sums = whitening.n, whitening.sums

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        steps = _steps(batch)
        largest = (n * int(np.abs(steps).max()) + max(map(abs, sums))) ** 2 * len(sums)
        exact = _whole(steps, largest)
        far = ((n * exact - np.array(sums, exact.dtype)) ** 2).sum(1)
        white = whitening.apply(steps)
        offsets = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
        columns = [
            batch.column("vec_id"),
            pa.array([Decimal(int(x)) for x in far], pa.decimal128(38, 0)),
            pa.ListArray.from_arrays(offsets, pa.array(white.ravel())),
        ]
        return pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return map_batches(rows, run, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
