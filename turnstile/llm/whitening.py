"""Whitening of embeddings with components from an exact characteristic polynomial.

Vectors are rounded to integers, so the scatter matrix of all vectors is an exact integer
matrix, whatever the order in which tasks add it up. Its characteristic polynomial is worked out
modulo many primes, each by a reduction to Hessenberg form in a task of its own, and put together by
the Chinese remainder theorem. All its roots are real, so sign changes of its shifted
coefficients count those above any number exactly, which isolates every eigenvalue. Inverse
iteration then finds the null space of the matrix less the eigenvalue.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.common import stored

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
# Eigenvalues of the integer scatter matrix are found to this fraction of one.
FRACTION_BITS = 32
ENTRIES = "i int, j int, total decimal(38,0)"


def usable_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose ``embedding`` is complete and finite, and its length. Where lengths differ, the most frequent one counts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    length = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = length.d if length else 0
    return rows.where(F.size("embedding") == d).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")), d


def _integers(batch: pa.RecordBatch, d: int) -> np.ndarray:
    """The vectors of a batch times ``SCALE``, rounded down; ``OFFSET`` is added where it matters."""
    return np.floor(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, d) * SCALE)


def _products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in exact integers: in floating point as long as no sum can pass 2^53, else one by one."""
    most = int(np.abs(x).max(initial=1)) ** 2 + 1
    rows = 2**53 // most
    if not rows:
        whole = np.array([[int(v) for v in row] for row in x], object)
        return whole.T @ whole
    return sum((x[a:a + rows].T @ x[a:a + rows]).astype(np.int64).astype(object) for a in range(0, len(x), rows))


def scatter(rows: DataFrame, d: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums, and ``n * sum(x x') - sum(x) sum(x)'`` in exact integers."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d + 1, d + 1), object)
        for batch in batches:
            if batch.num_rows:
                x = _integers(batch, d)
                total += _products(np.hstack([x, np.ones((len(x), 1))]))
        i, j = np.triu_indices(d + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])

    # One row for each pair of dimensions, whatever the number of vectors.
    sums = rows.select("embedding").mapInArrow(add, ENTRIES).groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    g = np.zeros((d + 1, d + 1), object)
    for r in sums:
        g[r.i, r.j] = g[r.j, r.i] = int(r.total)
    n, s = g[d, d], g[d, :d]
    return n, s + OFFSET * n, n * g[:d, :d] - np.outer(s, s)


def polynomial_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, constant first, of ``det(x - matrix)`` modulo the prime ``p`` below 2^31."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for m in range(1, d - 1):
        found = np.flatnonzero(h[m:, m - 1])
        if not len(found):
            continue
        at = m + found[0]
        h[[m, at]] = h[[at, m]]
        h[:, [m, at]] = h[:, [at, m]]
        u = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - u[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * u % p).sum(1)) % p
    polys = np.zeros((d + 1, d + 1), np.int64)
    polys[0, 0] = 1
    for k in range(1, d + 1):
        weight, below = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):  # h[i, k-1] times the product of the subdiagonal between
            weight[i] = int(h[i, k - 1]) * below % p
            below = below * int(h[i, i - 1]) % p if i else below
        polys[k, 1:] = polys[k - 1, :-1]
        polys[k] = (polys[k] - (polys[:k] * weight[:, None] % p).sum(0)) % p
    return polys[d]


def primes_below(top: int, bits: float) -> list[int]:
    """The greatest primes below ``top`` whose product has more than ``bits`` bits."""
    sieve = [q for q in range(3, math.isqrt(top) + 1, 2) if all(q % r for r in range(3, math.isqrt(q) + 1, 2))]
    small, out, p = np.array(sieve), [], top - 1 + top % 2
    while bits > 0:
        if (p % small).all():
            out.append(p)
            bits -= math.log2(p)
        p -= 2
    return out


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, of the integer ``matrix``, which must have no negative eigenvalue."""
    d = len(matrix)
    # No coefficient exceeds (1 + trace / d)^d; one bit more for the sign.
    primes = primes_below(2**31, d * math.log2(2 + int(np.trace(matrix)) // d) + 2)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "coefficients": [polynomial_mod(matrix, int(p)) for p in batch["p"]]})

    table = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), 64))
    total, product = [0] * (d + 1), 1
    for r in table.mapInPandas(solve, "p long, coefficients array<long>").collect():
        inverse = pow(product, -1, r.p)
        total = [t + product * ((c - t) * inverse % r.p) for t, c in zip(total, r.coefficients)]
        product *= r.p
    return [t - product if t > product // 2 else t for t in total]


def largest_roots(coefficients: list[int], k: int, bits: int = FRACTION_BITS) -> list[int]:
    """The ``k`` largest roots of a polynomial with real roots only, none negative, times ``2^bits`` and rounded down."""
    d = len(coefficients) - 1
    scaled = [c << bits * (d - i) for i, c in enumerate(coefficients)]

    def above(c: int) -> int:
        """How many roots are greater than ``c``: the sign changes in the polynomial moved by ``c``."""
        moved = scaled[:]
        for i in range(d):
            for j in range(d - 1, i - 1, -1):
                moved[j] += c * moved[j + 1]
        signs = [v > 0 for v in moved if v]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    roots, high = [], -scaled[d - 1] + 1  # the sum of all roots
    for count in range(1, k + 1):
        low = 0  # the root is the least number with fewer than ``count`` roots above it
        while low < high:
            middle = (low + high) // 2
            if above(middle) >= count:
                low = middle + 1
            else:
                high = middle
        roots.append(high)
    return roots


def components(spark: SparkSession, matrix: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the covariance and their unit vectors, without those that are zero."""
    if not np.trace(matrix):
        return np.zeros(0), np.zeros((len(matrix), 0))
    roots = largest_roots(characteristic_polynomial(spark, matrix), min(k, len(matrix)))
    values = np.array([r / (n * n << FRACTION_BITS) for r in roots if r > 1])
    covariance = np.array([[v / (n * n) for v in row] for row in matrix])
    found = np.zeros((len(matrix), 0))
    for value in values:
        shifted = covariance - value * (1 + 1e-14) * np.eye(len(matrix))  # just off, so that it can be solved
        v = np.random.default_rng(found.shape[1]).normal(size=len(matrix))
        for _ in range(4):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):  # apart from the vectors before it, also where eigenvalues are alike
                v -= found @ (found.T @ v)
                v /= np.linalg.norm(v)
        found = np.column_stack([found, v * np.sign(v[np.abs(v).argmax()])])
    return values, found


def whitened_vectors(vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """For every usable row of ``vectors`` (``vec_id``, ``embedding``) and each of up to ``k`` components:
    ``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Rows with a null vector, or null or infinite entries, are left out, and so are components without
    variance; an empty table gives no rows. ``deviation`` is null where it would pass 64 bits.
    """
    spark = vectors.sparkSession
    rows, d = usable_vectors(vectors)
    if not d:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n, sums, matrix = scatter(rows, d)
    values, found = components(spark, matrix, n, k)
    mean = (sums - OFFSET * n).astype(np.float64)  # times n
    weights = found / np.sqrt(values) / n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * _integers(batch, d) - mean  # the mean is taken off before anything is multiplied
            if (away * away).sum(1).max(initial=0) < 2**62:
                square = (away.astype(np.int64) ** 2).sum(1).tolist()
            else:
                square = [sum(int(v) ** 2 for v in row) for row in away]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([v if v < 2**63 else None for v in square], pa.int64()),
                 pa.array(list(away @ weights), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    projected = stored(rows.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        project, "vec_id long, deviation long, whitened array<double>"), "whitened")
    explained = [float(v) for v in values * n * n / int(np.trace(matrix) or 1)]
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(identity_error(projected, len(values))).alias("identity_error"))


def identity_error(projected: DataFrame, m: int) -> float:
    """The largest entry by which the covariance of the ``m`` whitened columns differs from the identity."""
    if not m:
        return 0.0
    w = [F.col("whitened")[i] for i in range(m)]
    pairs = [(i, j) for i in range(m) for j in range(i, m)]
    row = projected.agg(*[F.avg(x) for x in w], *[F.avg(w[i] * w[j]) for i, j in pairs]).first()
    return max(abs(row[m + at] - row[i] * row[j] - (i == j)) for at, (i, j) in enumerate(pairs))
