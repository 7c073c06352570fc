"""Whiten vectors: uncorrelated components of unit variance, the strongest first.

Executors sum up the mean and the covariance; what reaches the driver is one
number per dimension and one per pair of dimensions.  The covariance is taken
apart by spectral divide and conquer: the polar factor of a shifted matrix is
the projector on the components above the shift, up to scale, which splits the
space in two; both halves are split again until single components are left.
The resulting projection is broadcast and applied batch by batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.tables import in_blocks, summed
from ferry.session import ship_package


def polar(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps with QR."""
    n = len(a)
    x = a / max(np.linalg.norm(a), np.finfo(float).tiny)
    low = 1e-17  # no singular value that matters is smaller; six or seven steps bring it to 1
    for _ in range(30):
        sq = low * low
        d = np.cbrt(4 * (1 - sq) / sq ** 2)
        s = np.sqrt(1 + d)
        p = s + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - sq) / (sq * s))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        top, bottom = np.split(np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0], 2)
        new = q / r * x + (p - q / r) / np.sqrt(r) * top @ bottom.T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (p + q * sq) / (1 + r * sq))
        if 1 - low < 1e-15 and moved < 1e-5:  # the steps converge cubically
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bases of the subspaces that belong to the larger and to the smaller eigenvalues."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    start = np.random.Generator(np.random.PCG64(n)).standard_normal((n, n))
    # the mean lies between the eigenvalues; if it hits one, the shift moves aside
    for aside in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37, 0.51, -0.51, 0.71, -0.71, 0.93, -0.93):
        upper = (polar(a - (mean + aside * spread) * np.eye(n)) + np.eye(n)) / 2
        k = round(np.trace(upper))
        if not 0 < k < n or np.linalg.norm(upper @ upper - upper) > 1e-10:
            continue
        first = np.linalg.qr(upper @ np.linalg.qr(upper @ start[:, :k])[0])[0]
        both = np.linalg.qr(first, mode="complete")[0]
        return both[:, :k], both[:, k:]
    raise ArithmeticError("the covariance cannot be split")


def components_of(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    norm = max(np.linalg.norm(v), np.finfo(float).tiny)
    todo, found = [np.eye(len(v))], []
    while todo:
        basis = todo.pop()
        a = basis.T @ v @ basis
        a = (a + a.T) / 2
        if len(a) == 1 or np.linalg.norm(a - np.trace(a) / len(a) * np.eye(len(a))) < 1e-14 * norm:
            found.append(basis)  # equal eigenvalues: any basis will do
        else:
            todo += [basis @ half for half in _halves(a)]
    x = np.hstack(found)
    # what rounding has mixed is unmixed to first order
    a = x.T @ v @ x
    e = np.diag(a)
    gap = e[None] - e[:, None]
    turn = np.where(np.abs(gap) > 1e-9 * norm, a / np.where(gap == 0, 1, gap), 0.0)
    x = x @ (np.eye(len(v)) + turn)
    x = x @ (1.5 * np.eye(len(v)) - 0.5 * x.T @ x)
    e = np.einsum("ij,ij->j", x, v @ x)
    order = np.argsort(-e, kind="stable")
    return e[order], x[:, order]


def _matrix(vectors: pa.Array, dims: int, kind: type = np.float64) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are vectors of `dims` numbers, and those as a matrix."""
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    fit = lengths == dims
    return fit, vectors.filter(pa.array(fit)).flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, dims)


@dataclass
class Whitening:
    """What a fit found.  `sums` are exact for whole numbers."""

    count: int
    sums: list
    values: np.ndarray   # variance of each component, falling
    total: float         # variance of all components together
    near: np.ndarray     # a whole number near the mean of each dimension
    rest: np.ndarray     # the mean less that number
    project: np.ndarray  # dimensions x components

    @property
    def dims(self) -> int:
        return len(self.sums)

    def explained(self) -> list[float]:
        """The share of each component in the total variance."""
        return [float(e / self.total) if self.total > 0 else 0.0 for e in self.values]

    def of(self, matrix: np.ndarray) -> np.ndarray:
        return ((matrix - self.near) - self.rest) @ self.project

    def apply(self, df: DataFrame, column: str) -> Column:
        """The whitened vector, array<double>, of a column of `df`; null for null and for vectors of another length."""
        ship_package(df.sparkSession)
        known = df.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            w: Whitening = known.value
            fit, matrix = _matrix(vectors, w.dims)
            offsets = np.concatenate([[0], np.cumsum(fit * w.project.shape[1])]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(w.of(matrix).reshape(-1)), mask=pa.array(~fit))

        return whiten(F.col(column))

    def identity_error(self, df: DataFrame, column: str) -> float:
        """Largest deviation of the whitened vectors' covariance from the identity; directions without variance don't count."""
        k = self.project.shape[1]
        known = df.sparkSession.sparkContext.broadcast(self)
        sums = _moments(df, column, self.dims, k, lambda m: known.value.of(m))
        mean = sums[k * k:] / max(self.count, 1)
        off = sums[:k * k].reshape(k, k) / max(self.count, 1) - np.outer(mean, mean) - np.eye(k)
        live = self.project.any(0)
        return float(np.abs(off[np.ix_(live, live)]).max(initial=0.0))


def _moments(df: DataFrame, column: str, dims: int, width: int, centred) -> np.ndarray:
    """Sums of x times x' (width * width numbers) and of x (width numbers) over all centred vectors x."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width * (width + 1))
        for b in batches:
            x = centred(_matrix(b.column(0), dims)[1])
            total += np.concatenate([(x.T @ x).reshape(-1), x.sum(0)])
        yield in_blocks(total)

    return summed(df.select(column).mapInArrow(add, "at int, data binary"), width * (width + 1))


def fit_whitening(df: DataFrame, column: str, most: int | None = None) -> Whitening:
    """Fit on all vectors of a column: arrays of numbers without nulls.

    Null and empty vectors are left out.  If lengths differ, the most frequent
    one counts (the longest of several) and other vectors are left out.
    Repeated rows count each time.  `most` limits the number of components.
    Without vectors the result has no dimensions.  A direction without variance
    is a component whose whitened values are 0.

    Vectors are centred on the rounded mean before they are multiplied, and the
    fraction that is left is taken off the sums: of whole numbers all sums are
    exact, so that reruns agree to the last bit.
    """
    ship_package(df.sparkSession)
    whole = dict(df.dtypes)[column] in ("array<tinyint>", "array<smallint>", "array<int>", "array<bigint>")
    kind = np.int64 if whole else np.float64

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: dict[int, int] = {}
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for dims in filter(None, b.column(0).value_lengths().unique().to_pylist()):
                x = _matrix(b.column(0), dims, kind)[1]
                count[dims] = count.get(dims, 0) + len(x)
                total[dims] = total.get(dims, 0) + x.sum(0)
        for dims in count:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(dims, dims)), pa.array(np.arange(dims)), pa.array(np.full(dims, count[dims])), pa.array(total[dims])],
                                             ["dims", "place", "n", "total"])

    parts = df.select(column).mapInArrow(add, f"dims long, place long, n long, total {'long' if whole else 'double'}") \
        .groupBy("dims", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    top = parts.where("place = 0").orderBy(F.desc("n"), F.desc("dims")).first()
    if top is None:
        return Whitening(0, [], np.zeros(0), 0.0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    sums = [r["total"] for r in parts.where(F.col("dims") == top["dims"]).orderBy("place").collect()]  # one per dimension
    n, dims = top["n"], top["dims"]
    near = [round(s / n) for s in sums]
    left = np.array([s - n * c for s, c in zip(sums, near)], np.float64)
    near = np.array(near, np.float64)
    about = _moments(df, column, dims, dims, lambda m: m - near)[:dims * dims].reshape(dims, dims)
    v = (about - np.outer(left, left) / n) / n
    values, vectors = components_of((v + v.T) / 2)
    most = dims if most is None else min(most, dims)
    alive = values > 1e-12 * max(np.trace(v), np.finfo(float).tiny)
    project = vectors * np.where(alive, 1 / np.sqrt(np.where(alive, values, 1)), 0.0)
    return Whitening(n, sums, np.where(alive, values, 0.0)[:most], float(np.trace(v)), near, left / n, project[:, :most])
