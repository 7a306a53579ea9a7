"""Whitening embeddings: their leading principal components, each scaled to unit variance.

The vectors hold whole numbers, so Spark adds up their covariance exactly, and the
result does not depend on how rows are dealt to tasks.  Only the sums of one vector
and one matrix come to the driver.

The leading eigenvalues are found by slicing the spectrum.  For a trial value, the
covariance less that value is factored into L D L^T; as many eigenvalues lie above it
as D has positive entries.  Such counts close in on each eigenvalue until it is
alone in its slice.  Rayleigh quotient iteration then finds it with its vector in a
few steps, and a last pair of counts confirms that it is the k-th largest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.sources.tables import materialise

EXACT = 1 << 53  # doubles hold whole numbers up to here exactly


def whole_vector(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """The vector's entries in whole steps of ``1 / steps``, rounded down, plus ``offset``.

    Null for vectors that are null or hold an entry that is null, not finite or too
    large for a long.
    """
    scaled = F.transform(vector, lambda c: F.floor(c.cast("double") * steps))
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float((1 << 62) // steps)))
    return F.when(usable, F.transform(scaled, lambda x: x + F.lit(offset).cast("long")))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_sums(rows: np.ndarray) -> np.ndarray:
    """The sum of each column and the number of rows, as Python's whole numbers."""
    wide = int(np.abs(rows).max(initial=0)) * len(rows) >= 1 << 63
    return np.append((rows.astype(object) if wide else rows).sum(axis=0).astype(object), len(rows))


def exact_products(rows: np.ndarray) -> np.ndarray:
    """The sum of each row's product with itself, as Python's whole numbers."""
    if int(np.abs(rows).max(initial=0)) ** 2 * len(rows) < EXACT:
        numbers = rows.astype(np.float64)
        return (numbers.T @ numbers).astype(np.int64).astype(object)
    return rows.astype(object).T @ rows.astype(object)


def add_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "decimal(38,0)") -> list:
    """The sum over all batches of vectors of ``part(batch)``, cell by cell."""
    arrow = pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64()

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(matrix(batch.column("x"))) for batch in batches if batch.num_rows), start=np.zeros(1, int))
        if total.size > 1:
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int64()),
                                              pa.array(total.ravel().tolist(), arrow)], names=["cell", "total"])

    sums = vectors.select("x").mapInArrow(per_task, f"cell long, total {kind}")
    return [r["total"] for r in sums.groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").collect()]


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two diagonals of ``a`` in a basis of reflections that leaves only them; its eigenvalues stay."""
    a = a.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k]
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        if not (length := v @ v):
            continue
        u = 2 / length * (a[k + 1:, k + 1:] @ v)
        u -= (u @ v) / length * v
        a[k + 1:, k + 1:] -= np.outer(u, v) + np.outer(v, u)
        a[k + 1:, k] = a[k, k + 1:] = x - 2 * (v @ x) / length * v
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonals: tuple[np.ndarray, np.ndarray], values: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each value: the positive pivots of L D L^T of the matrix less the value."""
    main, side = diagonals
    tiny = np.finfo(float).tiny ** 0.5
    pivot, above = main[0] - values, np.zeros(len(values), dtype=np.int64)
    for k in range(len(main)):
        if k:
            pivot = main[k] - values - side[k - 1] ** 2 / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def slice_spectrum(diagonals: tuple[np.ndarray, np.ndarray], k: int, high: float,
                   rounding: float) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each of the ``k`` largest eigenvalues, all between 0 and ``high``.

    Slices are halved until each is much narrower than the gaps beside it, so that its middle
    is nearest to its own eigenvalue, or until rounding hides the gap.
    """
    lows, highs, ranks = np.zeros(k), np.full(k, high), np.arange(1, k + 1)
    while True:
        gaps = np.concatenate(([np.inf], lows[:-1] - highs[1:], [np.inf]))
        wide = (highs - lows > rounding) & (highs - lows > np.minimum(gaps[:-1], gaps[1:]) / 4)
        if not wide.any():
            return lows, highs
        middle = (lows + highs) / 2
        inside = count_above(diagonals, middle) >= ranks
        lows, highs = np.where(wide & inside, middle, lows), np.where(wide & ~inside, middle, highs)


def leading_eigenpairs(a: np.ndarray, k: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest eigenvalues of a symmetric matrix without negative ones, falling, and their unit vectors.

    Eigenvalues that rounding cannot tell from zero are left out.  Of eigenvalues that are equal to
    within rounding, the vectors are some orthogonal basis.
    """
    scale = float(np.abs(a).sum(axis=1).max(initial=0.0))
    rounding = 8 * np.finfo(float).eps * scale * len(a)
    if not scale:
        return np.zeros(0), np.zeros((len(a), 0))
    diagonals = tridiagonal(a)
    k = min(k, int(count_above(diagonals, np.array([rounding]))[0]))
    # One slice more, so that the last one wanted is also told apart from its neighbour below.
    lows, highs = slice_spectrum(diagonals, min(k + 1, len(a)), scale * (1 + 1e-12), rounding)
    rng, eye = np.random.default_rng(seed), np.eye(len(a))
    values, vectors = np.zeros(k), np.zeros((len(a), k))
    for i, (low, high) in enumerate(zip(lows[:k], highs[:k])):
        found = vectors[:, :i]

        def step(value: float, v: np.ndarray) -> np.ndarray:
            """One solve of the shifted matrix, kept at right angles to the vectors before."""
            try:
                v = np.linalg.solve(a - value * eye, v)
            except np.linalg.LinAlgError:  # the value is an eigenvalue to the last bit
                v = np.linalg.solve(a - (value + rounding / 8) * eye, v)
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= found @ (found.T @ v)
                v /= np.linalg.norm(v)
            return v

        v, value = rng.normal(size=len(a)), (low + high) / 2
        for _ in range(3):  # with the slice's middle, so that the vector turns to the slice's own eigenvalue
            v = step(value, v)
        last = np.inf
        for _ in range(12):  # until rounding stops the gain
            quotient = v @ a @ v
            residual = np.linalg.norm(a @ v - quotient * v)
            if residual > last / 2:
                break
            last, v = residual, step(quotient if low - rounding <= quotient <= high + rounding else value, v)
        values[i], vectors[:, i] = v @ a @ v, v
    numbered = np.arange(1, k + 1)
    if (count_above(diagonals, values - 2 * rounding) < numbered).any() or (
            count_above(diagonals, values + 2 * rounding) >= numbered).any():
        raise ArithmeticError("an eigenvalue does not have the number that the counts give it")
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """Sums and components of a fit: ``n`` vectors, ``sums`` per dimension, eigenvalues and unit vectors."""

    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; the whole part is taken off first, so large entries lose no digits."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        return (x - whole) - np.array([s % self.n / self.n for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum of ``(n * x - sums) ** 2`` over the dimensions of each row, exact."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n for s in self.sums], dtype=np.int64)
        off = x - whole
        if ((int(np.abs(off).max(initial=0)) + 1) * self.n) ** 2 * len(self.sums) < 1 << 63:
            return ((off * self.n - rest) ** 2).sum(axis=1).tolist()
        return ((off.astype(object) * self.n - rest.astype(object)) ** 2).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit on all rows of column ``x`` (equally long arrays of longs); None without rows."""
    if not (first := add_up(vectors, exact_sums)):
        return None
    *sums, n = map(int, first)
    whole = np.array([s // n for s in sums], dtype=np.int64)
    rest, dims = [s % n for s in sums], range(len(sums))
    # Centred at the whole number below the mean; the rest of the mean, less than 1, is taken off exactly.
    products = [int(p) for p in add_up(vectors, lambda x: exact_products(x - whole))]
    covariance = np.array([[(n * products[i * len(sums) + j] - rest[i] * rest[j]) / (n * n) for j in dims] for i in dims])
    return Whitening(n, sums, float(np.trace(covariance)), *leading_eigenpairs(covariance, components))


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of all whitened rows is from the identity, at its worst entry."""
    size = len(fit.values)
    # One more column, of ones, keeps the result wider than one cell.
    ones = lambda rows: np.column_stack((rows, np.ones(len(rows))))
    mean = np.array(add_up(vectors, lambda x: ones(fit.whitened(x)).sum(axis=0), "double"))[:size] / fit.n

    def products(x: np.ndarray) -> np.ndarray:
        rows = ones(fit.whitened(x) - mean)
        return rows.T @ rows

    covariance = np.array(add_up(vectors, products, "double")).reshape(size + 1, -1)[:size, :size] / fit.n
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = 32) -> DataFrame:
    """Project every vector on the leading components of all of them, each with unit variance.

    ``vector_col`` holds arrays of longs (see :func:`whole_vector`).  Null vectors are left out, and so are
    those whose length is not the commonest one.  Repeated rows count as often as they occur.

    Returns a row for each vector and component: the id, ``component`` (from 1, by falling eigenvalue),
    ``whitened``, ``explained`` (the component's share of all variance), ``n`` (vectors fitted), ``deviation``
    (the vector's sum of ``(n * x - sum) ** 2``, exact; null over 38 digits) and ``identity_error`` (one value for
    all rows).  Directions in which the vectors do not differ are no components, so a single vector, or many
    equal ones, give no rows.
    """
    rows = materialise(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x"))
                       .filter(F.size("x") > 0), "vectors")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths:
        rows = rows.filter(F.size("x") == lengths["size"])
    fit = fit_whitening(rows, components)
    kind = rows.schema["id"].dataType.simpleString()
    found = fit is not None and len(fit.values) > 0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found and batch.num_rows:
                x = matrix(batch.column("x"))
                deviations = [d if d < 10 ** 38 else None for d in fit.deviations(x)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(deviations, pa.decimal128(38, 0)),
                     pa.array(list(fit.whitened(x)), pa.list_(pa.float64()))], names=["id", "deviation", "whitened"])

    projected = rows.mapInArrow(project, f"id {kind}, deviation decimal(38,0), whitened array<double>")
    explained = F.array(*[F.lit(float(v / fit.trace)) for v in fit.values]) if found else F.array(F.lit(0.0))
    return projected.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(rows, fit) if found else 0.0).alias("identity_error"))
