"""Embedding whitening from an exact characteristic polynomial.

Vectors are quantized to integers, so their scatter matrix is an integer matrix that partial sums give exactly, in any
order.  Its characteristic polynomial is computed modulo many primes, by reduction to Hessenberg form, and put together
by the Chinese remainder theorem.  All its roots are real, so sign changes count the roots above a point, multiple ones
included, and bisection finds the largest to any precision.  Inverse iteration in long decimals finds their vectors.

Tasks sum the rows and work on the primes; the driver holds only numbers whose count depends on the dimension.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mendspark.session import stored

STEPS = 256  # of the quantization, per unit
COMPONENTS = 4
PRIMES_PER_TASK = 16
ROOT_BITS = 80  # after the binary point of a root
DIGITS = 100


def quantized(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``(id, x)``: whole numbers ``floor(256 * entry)`` of the vectors without NULL or non-finite entries.

    A vector shorter than the longest lacks entries, so it is left out as well.
    """
    whole = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias(vector)).where(whole)
    longest = rows.agg(F.max(F.size(vector))).first()[0] or 0
    return rows.where((F.size(vector) == longest) & (F.size(vector) > 0)).select(
        "id", F.transform(vector, lambda v: F.floor(v * STEPS).cast("long")).alias("x"))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy())


def exact_scatter(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers, exactly, as Python integers."""
    largest = float(np.abs(x.astype(float)).max(initial=0))
    if largest * largest * len(x) < 2.0 ** 53:
        wide = x.astype(float)
        return (wide.T @ wide).astype(np.int64).astype(object)
    wide = x.astype(object)
    return wide.T @ wide


def _partial_scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products of all entries of (1, x), which hold the count, the sums and the scatter."""
    total = 0
    for batch in batches:
        if len(batch):
            x = _matrix(batch["x"])
            total = total + exact_scatter(np.hstack([np.ones((len(x), 1), np.int64), x]))
    if isinstance(total, np.ndarray):
        i, j = np.triu_indices(len(total))
        yield pd.DataFrame({"i": i, "j": j, "total": [Decimal(int(v)) for v in total[i, j]]})


def primes_below(limit: int, count: int) -> list[int]:
    """The largest ``count`` primes below ``limit``, which is at most 2^31."""
    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 3, 5, 7):  # these bases decide every number below 3,215,031,751
            power = pow(base, odd, n)
            if power not in (1, n - 1) and not any((power := power * power % n) == n - 1 for _ in range(twos - 1)):
                return False
        return True

    found, n = [], limit - 1 - limit % 2
    while len(found) < count:
        if is_prime(n):
            found.append(n)
        n -= 2
    return found


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses modulo each prime; 0 for 0."""
    result, base, exponent = np.ones_like(values), values.copy(), primes - 2
    while exponent.any():
        result = np.where(exponent & 1, result * base % primes, result)
        base, exponent = base * base % primes, exponent >> 1
    return result * (values != 0)


def _to_hessenberg(a: np.ndarray, primes: np.ndarray) -> None:
    """Bring each matrix to Hessenberg form modulo its prime, in place, keeping its characteristic polynomial."""
    p, each = primes[:, None, None], np.arange(len(a))
    for c in range(a.shape[1] - 2):
        pivot = c + 1 + (a[:, c + 1:, c] != 0).argmax(axis=1)
        for view in (a, a.transpose(0, 2, 1)):  # swap rows, then columns
            row = view[each, pivot].copy()
            view[each, pivot] = view[:, c + 1]
            view[:, c + 1] = row
        factor = a[:, c + 2:, c] * _inverse(a[:, c + 1, c], primes)[:, None] % p[:, 0]
        a[:, c + 2:] = (a[:, c + 2:] - factor[:, :, None] * a[:, c + 1, None]) % p
        a[:, :, c + 1] = (a[:, :, c + 1] + (a[:, :, c + 2:] * factor[:, None] % p).sum(axis=2)) % p[:, 0]


def polynomial_residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, lowest power first."""
    size = len(matrix)
    h = np.array([(matrix % int(p)).astype(np.int64) for p in primes])
    _to_hessenberg(h, primes)
    p = primes[:, None]
    leading = np.zeros((len(primes), size + 1, size + 1), np.int64)  # polynomials of the leading minors
    leading[:, 0, 0] = 1
    chain = np.zeros((len(primes), 0), np.int64)  # products of entries below the diagonal, up to the current row
    for k in range(size):
        if k:
            below = h[:, k, k - 1, None]
            chain = np.hstack([chain * below % p, below])
        lower = np.roll(leading[:, k], 1, axis=1) - h[:, k, k, None] * leading[:, k] % p
        weights = h[:, :k, k] * chain % p
        leading[:, k + 1] = (lower - (weights[:, :, None] * leading[:, :k] % p[:, :, None]).sum(axis=1)) % p
    return leading[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(t I - matrix), lowest power first, for a positive semidefinite integer matrix."""
    size = len(matrix)
    # A coefficient is a sum of products of eigenvalues, which is largest when all are equal.
    bits = size * math.log2(1 + int(np.trace(matrix)) / size) + 2
    primes = primes_below(1 << 31, math.ceil(bits / 30.9) + 1)
    entries = [[int(v) for v in row] for row in matrix]

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                mine = np.array([primes[k] for k in batch["id"]])
                yield pd.DataFrame({"prime": mine, "residues": list(polynomial_residues(np.array(entries, object), mine))})

    tasks = math.ceil(len(primes) / PRIMES_PER_TASK)
    found = spark.range(0, len(primes), 1, tasks).mapInPandas(residues, "prime long, residues array<long>").collect()
    modulus, coefficients = math.prod(primes), [0] * (size + 1)
    for row in found:
        others = modulus // row["prime"]
        unit = others * pow(others, -1, row["prime"])
        coefficients = [c + r * unit for c, r in zip(coefficients, row["residues"])]
    coefficients = [c % modulus for c in coefficients]
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots of a polynomial with only real roots lie above ``point``, by sign changes of the shifted one."""
    shifted = coefficients[::-1]
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += point * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> list[Decimal]:
    """The ``count`` largest positive roots, repeated ones as often as they occur."""
    size = len(coefficients) - 1
    fine = [c << ROOT_BITS * (size - k) for k, c in enumerate(coefficients)]  # its roots are 2^ROOT_BITS times as large
    roots, high = [], abs(fine[-2]) + 1
    for rank in range(1, min(count, roots_above(fine, 0)) + 1):
        low = 0
        while high - low > 1 and (high - low) << ROOT_BITS > high:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(fine, middle) >= rank else (low, middle)
        with localcontext(prec=DIGITS):
            roots.append(Decimal(low + high) / 2 / 2 ** ROOT_BITS)
    return roots


def eigenvector(matrix: np.ndarray, root: Decimal, known: list[np.ndarray]) -> np.ndarray:
    """A unit vector in the null space of ``matrix - root I``, orthogonal to the ``known`` ones, in decimals."""
    size = len(matrix)
    with localcontext(prec=DIGITS):
        a = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        a[np.arange(size), np.arange(size)] -= root
        tiny = (abs(root) + 1).scaleb(-DIGITS // 2)
        order, factors = np.arange(size), []
        for k in range(size):
            pivot = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            for earlier in factors:
                earlier[[k, pivot]] = earlier[[pivot, k]]
            a[k, k] = a[k, k] or tiny
            factor = np.array([Decimal(0)] * size, object)
            factor[k + 1:] = a[k + 1:, k] / a[k, k]
            a[k + 1:, k:] -= np.outer(factor[k + 1:], a[k, k:])
            factors.append(factor)

        def orthonormal(v: np.ndarray) -> np.ndarray:
            for other in known * 2:
                v = v - other * (v @ other)
            return v / (v @ v).sqrt()

        random = np.random.default_rng(size + len(known))
        vector = orthonormal(np.array([Decimal(float(v)) for v in random.normal(size=size)], object))
        for _ in range(4):
            vector = vector[order]
            for k, factor in enumerate(factors):
                vector = vector - factor * vector[k]
            for k in range(size - 1, -1, -1):
                vector[k] = (vector[k] - a[k, k + 1:] @ vector[k + 1:]) / a[k, k] if k + 1 < size else vector[k] / a[k, k]
            vector = orthonormal(vector)
        return vector


@dataclass
class Whitening:
    """``n`` fitted vectors with ``sums`` per dimension; one column of ``directions`` and an ``explained`` share per component."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n x - sums``, exactly: as 64-bit numbers where they and their squares' sum fit, else as Python integers."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        kind = np.int64 if largest * largest * x.shape[1] < 1 << 63 else object
        return self.n * x.astype(kind) - np.array(self.sums, kind)

    def whitened(self, x: Column) -> Column:
        """``struct(deviation, whitened)`` of a quantized vector; a deviation too large for 64 bits is NULL."""
        @F.pandas_udf("deviation long, whitened array<double>")
        def project(vectors: pd.Series) -> pd.DataFrame:
            apart = self.centred(_matrix(vectors))
            deviation = [int(v) if v < 1 << 63 else None for v in (apart * apart).sum(axis=1)]
            return pd.DataFrame({"deviation": pd.array(deviation, "Int64"),
                                 "whitened": list(apart.astype(float) / self.n @ self.directions)})

        return project(x)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of distinct quantized vectors ``x``; None without any.  Only directions that vary are components."""
    spark = vectors.sparkSession
    sums = (vectors.mapInPandas(_partial_scatter, "i int, j int, total decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect())
    if not sums:
        return None
    size = max(row["j"] for row in sums)
    whole = np.zeros((size + 1, size + 1), object)
    for row in sums:
        whole[row["i"], row["j"]] = whole[row["j"], row["i"]] = int(row["total"])
    n, first = whole[0, 0], whole[0, 1:]
    scatter = n * whole[1:, 1:] - np.outer(first, first)  # n^2 times the covariance
    trace, roots, found = int(np.trace(scatter)), [], []
    if trace:
        roots = largest_roots(characteristic_polynomial(spark, scatter), components)
        for root in roots:
            found.append(eigenvector(scatter, root, found))
    with localcontext(prec=DIGITS):
        scaled = [vector / (root.sqrt() / n) for vector, root in zip(found, roots)]
        shares = [float(root / trace) for root in roots]
    directions = np.array([[float(v) for v in vector] for vector in scaled]).reshape(len(scaled), size).T
    return Whitening(int(n), [int(v) for v in first], directions, shares)


def identity_error(model: Whitening, vectors: DataFrame) -> float:
    """The largest absolute entry of the covariance of the fitted vectors' whitened values, minus the identity."""
    count = len(model.explained)
    values = vectors.select(model.whitened(F.col("x"))["whitened"].alias("w"))
    found = values.agg(*(F.covar_pop(F.col("w")[i], F.col("w")[j]) for i in range(count) for j in range(i, count))).first()
    return max(abs(v - (i == j)) for v, (i, j) in zip(found, ((i, j) for i in range(count) for j in range(i, count))))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened values of every vector: one row per vector and component, up to ``COMPONENTS``.

    Vectors that are NULL, empty, shorter than the longest or hold NULL or non-finite entries have no rows.  Repeated
    rows stay; repeated vectors are fitted once.  Without two different vectors nothing varies and the result is empty.
    """
    rows = quantized(vectors, id_column, vector)
    distinct = stored(rows.select("x").distinct(), "whitening_fit")
    model = fit(distinct)
    error = identity_error(model, distinct) if model and model.explained else 0.0
    if not model or not model.explained:
        model = Whitening(1, [0], np.zeros((1, 0)), [])
        rows = rows.limit(0)
    shares = F.array(*(F.lit(share) for share in model.explained)).cast("array<double>")
    return (rows.select("id", model.whitened(F.col("x")).alias("found"))
            .select("id", "found.deviation", F.posexplode("found.whitened").alias("k", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error")))
