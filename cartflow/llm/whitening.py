"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are put on an integer grid first, which makes every sum exact and so
independent of how Spark deals out the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Grid values beyond this count as this.
LARGEST = 1 << 50
#: Halvings of an interval that leave no more of it than a double can tell.
HALVINGS = 52


def on_grid(vector: Column, steps: int = 64, zero: int = 1_000_000) -> Column:
    """Entries as whole numbers, ``steps`` for each unit and ``zero`` for 0.

    A null vector, or one with an entry that is null or not finite, is null.
    """
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    place = lambda c: F.floor(c.cast("double") * steps)
    return F.when(~odd, F.transform(vector, lambda c: F.greatest(
        F.lit(-LARGEST), F.least(F.lit(LARGEST), place(c))) + zero))


class Whitening(NamedTuple):
    """What the vectors of a table have in common.

    ``base`` and ``rest`` are the mean of each dimension in whole steps and in
    parts of ``count``.  Components have a row of ``directions`` each (unit
    length) and fall by variance; ``explained`` is their part of all variance.
    """

    count: int
    base: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: tuple[float, ...]


def _matrix(vectors: pa.Array) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    if len(lengths) and lengths.min() != lengths.max():
        raise ValueError("vectors differ in length")
    return vectors.flatten().to_numpy().reshape(len(lengths), -1 if len(lengths) and lengths[0] else 0)


def _summed(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum over all vectors of the numbers that ``part`` gives for a matrix of some."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0)))
                held = own if held is None else held + own
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(held)), pa.int32()), pa.array(
                held.tolist(), pa.float64() if kind == "double" else pa.decimal128(38, 0))], ["place", "total"])

    # A few tasks a core, so that sums do not come to outnumber the vectors.
    few = vectors.where(F.col(column).isNotNull()).select(column).coalesce(4 * vectors.sparkSession.sparkContext.defaultParallelism)
    sums = few.mapInArrow(total, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return [row.total for row in sums.orderBy("place").collect()]


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns."""
    if float(np.abs(rows).max(initial=0)) ** 2 * len(rows) < 2 ** 53:
        exact = rows.astype(float)
        return (exact.T @ exact).astype(np.int64).astype(object).ravel()
    return (rows.astype(object).T @ rows.astype(object)).ravel()


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for j in range(len(a) - 2):
        mirror = a[j + 1:, j].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            a[j + 1:] -= 2 * np.outer(mirror, mirror @ a[j + 1:])
            a[:, j + 1:] -= 2 * np.outer(a[:, j + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def _above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray, tiny: float) -> np.ndarray:
    """How many eigenvalues are above each shift.

    By Sylvester's law of inertia these are the positive pivots of the shifted
    matrix's LDL' factors.
    """
    pivots, count = diagonal[0] - shifts, np.zeros(len(shifts), np.int64)
    for j in range(len(diagonal)):
        if j:
            pivots = diagonal[j] - shifts - side[j - 1] ** 2 / pivots
        pivots = np.where(np.abs(pivots) < tiny, -tiny, pivots)
        count += pivots > 0
    return count


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Counts of eigenvalues above a shift close in on each one from both sides.
    Rayleigh quotient iteration then finds its vector, kept at right angles to
    those before, and counts at either side confirm its number.  Eigenvalues
    that are 0 but for rounding are left out.
    """
    size = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not norm:
        return np.zeros(0), np.zeros((0, size))
    blur = 8 * size * np.finfo(float).eps * norm
    diagonal, side = _tridiagonal(matrix)
    above = lambda shifts: _above(diagonal, side, shifts, np.finfo(float).eps ** 2 * norm)
    numbers = np.arange(min(count, size))
    low, high = np.full(len(numbers), -blur), np.full(len(numbers), norm + blur)
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        more = above(middle) > numbers
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    values, vectors = [], np.zeros((0, size))
    for start in (low + high)[low > blur] / 2:
        value, vector = start, np.random.default_rng(len(values)).standard_normal(size)
        for _ in range(20):
            try:
                vector = np.linalg.solve(matrix - value * np.eye(size), vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
                vector = np.linalg.solve(matrix - (value + blur) * np.eye(size), vector)
            for _ in range(2):
                vector = vector / np.linalg.norm(vector)
                vector = vector - vectors.T @ (vectors @ vector)
            vector = vector / np.linalg.norm(vector)
            value = vector @ matrix @ vector
            if np.linalg.norm(matrix @ vector - value * vector) < blur / 8:
                break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    values, numbers = np.array(values), numbers[:len(values)]
    if (above(values + blur) > numbers).any() or (above(values - blur) <= numbers).any():
        raise ArithmeticError("an eigenvalue is not where the counts put it")
    return values, vectors


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 32) -> Whitening:
    """Mean and leading components of a column of whole-number vectors.

    Null vectors do not count.  All others must have one length; the driver
    receives one number for each pair of dimensions.  There are fewer
    components than asked for if the vectors do not vary in as many directions,
    and none for an empty table or equal vectors.
    """
    sums = _summed(vectors, column, lambda rows: np.array(
        [len(rows), rows.size, *rows.astype(object).sum(axis=0)], object), "decimal(38,0)")
    count, entries, *sums = map(int, sums or [0, 0])
    if entries != count * len(sums):
        raise ValueError("vectors differ in length")
    sums = np.array(sums, object)
    if not len(sums):
        return Whitening(count, sums, sums, np.zeros((0, 0)), np.zeros(0), ())
    base, rest = sums // count, sums % count
    fixed = base.astype(np.int64)
    products = _summed(vectors, column, lambda rows: _products(rows - fixed), "decimal(38,0)")
    products = np.array([int(p) for p in products], object).reshape(len(sums), -1)
    covariance = ((count * products - np.outer(rest, rest)) / count ** 2).astype(float)
    values, directions = leading_eigenpairs(covariance, components)
    return Whitening(count, base, rest, directions, values, tuple((values / np.trace(covariance)).tolist()))


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """Struct ``doc`` (the row's other columns), ``whitened`` and ``deviation``.

    ``whitened`` has an entry for each component of ``model``.  ``deviation`` is
    the squared distance from the mean times the squared number of vectors,
    which makes it a whole number.  Null vectors give no row.
    """
    whole = vectors.where(F.col(f"`{column}`").isNotNull()).select(
        F.struct(*(F.col(f"`{c}`") for c in vectors.columns if c != column)).alias("doc"), F.col(f"`{column}`").alias("vector"))
    known = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, base, rest, directions, variances, _ = known.value
        scaled, of_rest = directions.T / np.sqrt(variances), sum(r * r for r in rest)
        for batch in batches:
            rows = _matrix(batch.column(1)) - base.astype(np.int64)
            flat = ((rows - (rest / max(count, 1)).astype(float)) @ scaled).ravel() if len(variances) else np.zeros(0)
            # Whole numbers of any length where 64 bits may not do.
            large = float(np.abs(rows).max(initial=0)) * max(count, float(np.abs(rows).max(initial=0))) * len(base) >= 2 ** 62
            exact, part = (rows.astype(object), rest) if large else (rows, rest.astype(np.int64))
            squares, cross = (exact * exact).sum(axis=1).astype(object), (exact @ part).astype(object)
            deviation = count * count * squares - 2 * count * cross + of_rest
            ends = np.arange(len(rows) + 1, dtype=np.int32) * len(variances)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                 pa.array(deviation.tolist(), pa.decimal128(38, 0))], ["doc", "whitened", "deviation"])

    kind = whole.schema["doc"].dataType.simpleString()
    return whole.mapInArrow(project, f"doc {kind}, whitened array<double>, deviation decimal(38,0)")


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity, at most, in any entry."""
    sums = np.array(_summed(whitened, column, lambda rows: np.concatenate(
        [[len(rows)], rows.sum(axis=0), (rows.T @ rows).ravel()]), "double"))
    if len(sums) < 3:
        return 0.0
    size = int(np.sqrt(len(sums) - 1))
    mean = sums[1:size + 1] / sums[0]
    return float(np.abs(sums[size + 1:].reshape(size, size) / sums[0] - np.outer(mean, mean) - np.eye(size)).max())
