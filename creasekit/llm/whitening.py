"""Whitening of embeddings with exact integer statistics.

Vectors are taken as fixed-point integers, so their scatter matrix is exact in
whatever order rows arrive. Its characteristic polynomial is computed modulo
many primes, one by one on the executors, and put together by the Chinese
remainder theorem. All its roots are real, so the sign changes of the
polynomial shifted to ``a`` count the roots above ``a``: halving intervals
isolates every eigenvalue, repeated ones included. Inverse iteration in
high-precision decimals then finds the components, which stay accurate where
eigenvalues nearly coincide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
LIMIT = float(1 << 40)
ROWS = 1 << 12
LIMB_BITS = 20
ROOT_BITS = 96
DIGITS = 90


@dataclass(frozen=True)
class Whitening:
    """``variances`` and unit ``components`` (as rows), largest first, of ``n`` vectors with ``sums``."""

    n: int
    sums: list[int]
    trace: float
    variances: np.ndarray
    components: np.ndarray


def usable(vector: Column, dimensions: int | None = None) -> Column:
    """Whether a vector has only finite numbers below 2^40, and ``dimensions`` of them."""
    numbers = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LIMIT, F.lit(False)))
    length = F.size(vector) > 0 if dimensions is None else F.size(vector) == dimensions
    return F.coalesce(numbers & length, F.lit(False))


def common_length(vectors: DataFrame, vector_col: str = "embedding") -> int:
    """The length that most usable vectors have, the longer of equals; 0 without any."""
    lengths = vectors.where(usable(F.col(vector_col))).groupBy(F.size(vector_col).alias("d")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("d")).first()
    return most["d"] if most else 0


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def _fixed_point(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors).astype(np.int64)


def _exact_products(x: np.ndarray) -> np.ndarray:
    """x' x of integers as Python integers: limbs keep every float64 product sum below 2^53."""
    limbs = []
    while x.any():
        rest = (x + (1 << LIMB_BITS - 1)) >> LIMB_BITS
        limbs.append((x - (rest << LIMB_BITS)).astype(np.float64))
        x = rest
    total = np.zeros((x.shape[1],) * 2, object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total += (a.T @ b).astype(np.int64).astype(object) << LIMB_BITS * (i + j)
    return total


def _scatter_rows(dimensions: int):
    """Partial sums of a task as rows (i, j, total): products where i >= 1, plain sums where i is 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1,) * 2, object)
        for batch in batches:
            vectors = _matrix(batch.column(0), dimensions)
            for at in range(0, len(vectors), ROWS):
                x = _fixed_point(vectors[at:at + ROWS])
                total += _exact_products(np.hstack([np.ones((len(x), 1), np.int64), x]))
        i, j = np.tril_indices(dimensions + 1)
        sums = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], ["i", "j", "total"])

    return run


def scatter(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Exact products and sums of the one column of ``vectors``, bordered by sums and count.

    Every task sends one small triangle, and the driver gets the total: its
    size depends on the dimensions alone.
    """
    parts = vectors.mapInArrow(_scatter_rows(dimensions), "i int, j int, total decimal(38, 0)")
    full = np.zeros((dimensions + 1,) * 2, object)
    for i, j, total in parts.groupBy("i", "j").agg(F.sum("total")).collect():
        full[i, j] = full[j, i] = int(total)
    return full


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide every n below 3 * 10^9."""
    if n < 8 or n % 2 == 0:
        return n in (2, 3, 5, 7)
    twos = ((n - 1) & -(n - 1)).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, n - 1 >> twos, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def _primes(above: int, bits: int) -> list[int]:
    """The largest primes of ``bits`` bits whose product exceeds ``above``."""
    found, product, candidate = [], 1, (1 << bits) - 1
    while product <= above:
        if _is_prime(candidate):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, lowest first, of det(xI - matrix) modulo the prime ``p``.

    Similarity steps bring the matrix to Hessenberg form, from which the
    polynomials of its leading blocks follow one after the other.
    """
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1]) % p
        h[:, k + 1] = (h[:, k + 1] + h[:, k + 2:] @ factor) % p
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for m in range(d):
        weights, link = np.zeros(m + 1, np.int64), 1
        for i in range(m, -1, -1):
            weights[i] = h[i, m] * link % p
            link = link * int(h[i, i - 1]) % p if i else 0
        blocks[m + 1, 1:] = blocks[m, :-1]
        blocks[m + 1] = (blocks[m + 1] - weights @ blocks[:m + 1]) % p
    return blocks[d]


def characteristic_polynomial(spark, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, lowest first, for a positive semidefinite integer matrix.

    The k-th symmetric function of eigenvalues is largest when all are equal,
    which bounds the coefficients and so the number of primes.
    """
    d = len(matrix)
    bound = 2 * (2 + int(np.trace(matrix)) // d) ** d
    primes = _primes(bound, (62 - d.bit_length()) // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine = batch.column(0).to_pylist()
            rows = pa.array([polynomial_modulo(matrix, p).tolist() for p in mine], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(mine, pa.int64()), rows], ["p", "coefficients"])

    table = spark.createDataFrame([(p,) for p in primes], "p long")
    values, modulus = [0] * (d + 1), 1
    for p, remainders in table.mapInArrow(run, "p long, coefficients array<long>").collect():
        step = pow(modulus, -1, p)
        values = [v + modulus * ((r - v) * step % p) for v, r in zip(values, remainders)]
        modulus *= p
    return [v - modulus if 2 * v > modulus else v for v in values]


def _roots_above(polynomial: list[int], a: int) -> int:
    """How many of the polynomial's roots, which must all be real, exceed ``a``."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += a * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[tuple[int, int]]:
    """The largest positive roots of a real-rooted polynomial as (root * 2^bits, times it occurs).

    Intervals are halved only while they hold some of the first ``count``
    roots, so roots that share an interval share its steps.
    """
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - k) for k, c in enumerate(polynomial)]
    high = 1 << max(1, abs(polynomial[-2]).bit_length()) + bits
    open_intervals, found, seen = [(0, high, _roots_above(scaled, 0), 0)], [], 0
    while open_intervals and seen < count:
        low, high, above_low, above_high = open_intervals.pop()
        if above_low == above_high:
            continue
        if high - low <= max(1, high >> bits):
            found.append((high, above_low - above_high))
            seen = above_low
            continue
        middle = (low + high) // 2
        above = _roots_above(scaled, middle)
        open_intervals += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination with row exchanges on decimals; changes both arguments."""
    d = len(matrix)
    tiny = Decimal(10) ** -DIGITS * max(1, max(abs(v) for v in matrix.flat))
    for k in range(d):
        pivot = max(range(k, d), key=lambda i: abs(matrix[i, k]))
        matrix[[k, pivot]], right[[k, pivot]] = matrix[[pivot, k]], right[[pivot, k]]
        matrix[k, k] = matrix[k, k] if abs(matrix[k, k]) > tiny else tiny
        factor = matrix[k + 1:, k] / matrix[k, k]
        matrix[k + 1:, k:] -= factor[:, None] * matrix[k, k:]
        right[k + 1:] -= factor[:, None] * right[k]
    for k in range(d - 1, -1, -1):
        right[k] = (right[k] - matrix[k, k + 1:] @ right[k + 1:]) / matrix[k, k] if k + 1 < d else right[k] / matrix[k, k]
    return right


def _orthonormal(columns: np.ndarray) -> np.ndarray:
    done = []
    for v in columns.T:
        for _ in range(2):
            v = reduce(lambda rest, u: rest - u * (u @ rest), done, v)
            v = v / (v @ v).sqrt()
        done.append(v)
    return np.array(done, object).T


def eigenvectors(matrix: np.ndarray, root: int, times: int, bits: int = ROOT_BITS) -> np.ndarray:
    """Unit vectors (as rows) that span the null space of ``matrix`` - root / 2^bits."""
    d = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        shifted = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        shifted[np.diag_indices(d)] -= Decimal(root) / (1 << bits)
        start = np.random.default_rng(1).integers(1, 1000, (d, times))
        vectors = np.array([[Decimal(int(v)) for v in row] for row in start], object)
        for _ in range(2):
            vectors = _orthonormal(_solve(shifted.copy(), vectors))
        return vectors.T.astype(np.float64)


def fit_whitening(vectors: DataFrame, components: int = 8, vector_col: str = "embedding") -> Whitening | None:
    """Fit on every usable vector of the common length; None where there are none.

    Directions without variance have no component, so equal vectors give a
    fit without components.
    """
    d = common_length(vectors, vector_col)
    if not d:
        return None
    full = scatter(vectors.where(usable(F.col(vector_col), d)).select(vector_col), d)
    n, sums = int(full[0, 0]), full[0, 1:]
    matrix = n * full[1:, 1:] - np.outer(sums, sums)
    trace = int(np.trace(matrix))
    found = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components) if trace else []
    rows = [eigenvectors(matrix, root, times) for root, times in found]
    sizes = [root / (n * n << ROOT_BITS) for root, times in found for _ in range(times)]
    return Whitening(n, [int(s) for s in sums], trace / n**2, np.array(sizes[:components]),
                     np.concatenate([*rows, np.zeros((0, d))])[:components])


def whiten(vector: Column, fit: Whitening) -> Column:
    """A vector's ``deviation`` from the mean and its ``whitened`` coordinates.

    ``deviation`` is the exact sum of (n * x - sums)^2 over fixed-point
    coordinates x, NULL from 2^63 on. Vectors that the fit can't take are NULL.
    """
    d, sums = len(fit.sums), np.array(fit.sums, object)
    small = max(map(abs, fit.sums), default=0) < 1 << 62
    weights = (fit.components / np.sqrt(fit.variances)[:, None]).T
    kind = pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))])

    @F.arrow_udf("deviation long, whitened array<double>")
    def of_batch(vectors: pa.Array) -> pa.Array:
        known = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
        x = _fixed_point(_matrix(vectors.drop_null(), d))
        if small and np.abs(x).max(initial=0) * float(fit.n) < 1 << 62:
            centred = fit.n * x - sums.astype(np.int64)
        else:
            centred = fit.n * x.astype(object) - sums
        as_double = centred.astype(np.float64)
        fits = (as_double**2).sum(axis=1) < float(1 << 62)
        exact = [int(s) if ok else sum(int(v) ** 2 for v in row)
                 for s, ok, row in zip((centred**2).sum(axis=1), fits, centred)]
        out = [None] * len(vectors)
        for i, deviation, row in zip(known, exact, as_double / fit.n @ weights):
            out[i] = {"deviation": deviation if deviation < 1 << 63 else None, "whitened": row.tolist()}
        return pa.array(out, kind)

    return of_batch(F.when(usable(vector, d), vector))


def identity_error(whitened: DataFrame, count: int) -> float:
    """Largest entry of |covariance - identity| over the one column of ``whitened``."""
    size = count + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            w = _matrix(batch.column(0), count)
            w = np.hstack([np.ones((len(w), 1)), w])
            total += w.T @ w
        i, j = np.indices((size, size)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "total"])

    full = np.zeros((size, size))
    sums = whitened.mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total"))
    for i, j, total in sums.collect():
        full[i, j] = total
    mean = full[0, 1:] / full[0, 0]
    covariance = full[1:, 1:] / full[0, 0] - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(count)).max(initial=0.0))
