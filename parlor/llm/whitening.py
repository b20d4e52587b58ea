"""Whitening of embeddings: uncorrelated components of variance one, from exact arithmetic.

Entries become integers first, so the scatter matrix of all vectors is exact
however they are summed. Its characteristic polynomial is found modulo many
primes, by reduction to Hessenberg form, and put together by the Chinese
remainder theorem. All its roots are real, so the signs of its shifted
coefficients tell how many lie above any point, which isolates them to any
precision. Inverse iteration at each root then gives the components.

Only the scatter matrix and results of its size reach the driver; they depend on
the vectors' length, not their number. Primes and roots are dealt out as tasks.

Rows whose vector is null, has a null or infinite entry or another length than
most vectors are left out. Repeated rows count again, a null id is kept, and
other columns have no effect. Directions without any variance give no component,
so fewer than asked for may come back, and none from equal vectors or no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Context, Decimal, localcontext
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCALE = 64
#: Scaled entries beyond this count as this; it keeps every exact sum within 38 digits.
LARGEST = 2.0**45
COMPONENTS = 32
#: Roots are found to the trace over two to this power.
ROOT_BITS = 160
DIGITS = 110


def _vectors(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The last column's scaled integer entries, one row per vector."""
    flat = batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(-1, size)
    return np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _summed(vectors: DataFrame, kind: str, parts: Callable[[pa.RecordBatch], list]) -> list:
    """The sums, position by position, of the lists that `parts` makes of all batches."""
    arrow_type = pa.decimal128(38) if kind.startswith("decimal") else pa.float64()

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            found = np.array(parts(batch), object if arrow_type != pa.float64() else float)
            total = found if total is None else total + found
        if total is not None:
            values = map(Decimal, total) if arrow_type != pa.float64() else total
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(values), arrow_type)],
                                             ["position", "value"])

    rows = vectors.mapInArrow(of_task, f"position int, value {kind}").groupBy("position").agg(F.sum("value").alias("value"))
    return [row.value for row in sorted(rows.collect())]


def scatter(vectors: DataFrame, size: int) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sums, and the squared number times the covariance, all exact."""
    upper = np.triu_indices(size)

    def parts(batch: pa.RecordBatch) -> list:
        x = _vectors(batch, size)
        top = float(np.abs(x).max(initial=0))
        # Products of small numbers are exact as floats; others are multiplied as Python integers.
        exact = x.astype(float if top * top * len(x) < 2**53 else object)
        return [len(x), *map(int, exact.sum(0)), *map(int, (exact.T @ exact)[upper])]

    found = [int(value) for value in _summed(vectors, "decimal(38,0)", parts)]
    if not found:
        return 0, [0] * size, np.zeros((size, size), object)
    n, sums = found[0], found[1:size + 1]
    products = np.empty((size, size), object)
    products[upper] = found[size + 1:]
    products.T[upper] = found[size + 1:]
    return n, sums, n * products - np.outer(np.array(sums, object), np.array(sums, object))


def primes_below(top: int) -> Iterator[int]:
    small = np.arange(3, int(top**0.5) + 1, 2)
    for candidate in range(top - 1 | 1, 2, -2):
        if np.all(candidate % small[small < candidate]):
            yield candidate


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo a prime below 2^31, the constant first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):
        pivots = np.flatnonzero(h[k + 1:, k])
        if not len(pivots):
            continue
        swap = [k + 1 + pivots[0], k + 1]
        h[swap[::-1]] = h[swap]
        h[:, swap[::-1]] = h[:, swap]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1]) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(1, size + 1):
        weights, path = np.empty(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * path % p
            path = path * int(h[i, i - 1]) % p if i else 0
        found[k, 1:] = found[k - 1, :-1]
        found[k] = (found[k] - (weights[:, None] * found[:k] % p).sum(0)) % p
    return found[size].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients, the constant first, of a matrix without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    # With no negative root the coefficients alternate in sign, and equal roots make them largest.
    bound = max(comb(size, k) * trace**k // size**k + 1 for k in range(size + 1))
    primes, product = [], 1
    for p in primes_below(2**31):
        if product > bound:
            break
        primes.append(p)
        product *= p

    def images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["p", "image"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    totals = [0] * (size + 1)
    for p, image in dealt.mapInArrow(images, "p long, image array<long>").collect():
        rest = product // p
        unit = rest * pow(rest, -1, p)
        for k, value in enumerate(image):
            totals[k] += (-1)**(size - k) * value * unit
    return [(-1)**(size - k) * (total % product) for k, total in enumerate(totals)]


def _above(polynomial: list[int], at: int) -> int:
    """How many roots are greater than `at`, if all are real: the sign changes of the shifted polynomial."""
    shifted = list(polynomial)
    for low in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, low - 1, -1):
            shifted[k] += at * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], at: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * at + c
    return total


def largest_roots(polynomial: list[int], top: int, wanted: int) -> list[tuple[int, int]]:
    """(root rounded up, how often) by falling root, of those above 0 and up to `top`, until `wanted` are found."""
    found, intervals = [], [(0, top, _above(polynomial, 0), 0)]
    while intervals:
        low, high, above_low, above_high = intervals.pop()
        if above_low == above_high or above_high >= wanted:
            continue
        if above_low - above_high == 1:  # a single root: its place shows in the sign alone
            sign = _value(polynomial, high) >= 0 if _value(polynomial, high) else None
            if sign is None:
                found.append((high, 1))
                continue
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(polynomial, middle)
                low, high = (low, middle) if value == 0 or (value > 0) == sign else (middle, high)
            found.append((high, 1))
        elif high - low == 1:
            found.append((high, above_low - above_high))
        else:
            middle = (low + high) // 2
            above = _above(polynomial, middle)
            intervals += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_space(matrix: np.ndarray, root: Decimal, count: int) -> np.ndarray:
    """`count` unit vectors, as columns, that `matrix` stretches by `root`, by inverse iteration."""
    with localcontext(Context(prec=DIGITS, Emin=-10**6, Emax=10**6)):
        size, tiny = len(matrix), Decimal(10)**-DIGITS * (root + 1)
        left = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        left[np.diag_indices(size)] -= root
        # The start may be anything that no component is perpendicular to; the seed only makes reruns agree.
        start = np.random.default_rng(1).integers(-999, 1000, (size, count))
        right = np.array([[Decimal(int(v)) for v in row] for row in start], object)
        order, factors = [], []
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(left[k:, k])))
            left[[k, pivot]] = left[[pivot, k]]
            order.append(pivot)
            if left[k, k] == 0:
                left[k, k] = tiny
            factors.append(left[k + 1:, k] / left[k, k])
            left[k + 1:, k + 1:] -= np.outer(factors[k], left[k, k + 1:])
        for _ in range(3):
            for k in range(size):
                right[[k, order[k]]] = right[[order[k], k]]
                right[k + 1:] -= np.outer(factors[k], right[k])
            for k in reversed(range(size)):
                right[k] = (right[k] - left[k, k + 1:] @ right[k + 1:]) / left[k, k] if k + 1 < size else right[k] / left[k, k]
            for j in range(count):  # perpendicular unit vectors, also for equal roots
                for i in range(j):
                    right[:, j] -= (right[:, i] @ right[:, j]) * right[:, i]
                right[:, j] /= (right[:, j] @ right[:, j]).sqrt()
        return right.astype(float)


def components(spark: SparkSession, matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero by falling size, and their unit vectors as columns, of an exact covariance-like matrix."""
    size, trace = len(matrix), int(np.trace(matrix)) if len(matrix) else 0
    if trace == 0:
        return np.empty(0), np.empty((size, 0))
    shift = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << shift * (size - k) for k, c in enumerate(characteristic_polynomial(spark, matrix))]
    roots = largest_roots(scaled, trace << shift, wanted)

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, root, count in zip(*(column.to_pylist() for column in batch.columns)):
                with localcontext(Context(prec=DIGITS)):
                    exact = Decimal(root) / (1 << shift)
                vectors = null_space(matrix, exact, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place] * count, pa.int32()), pa.array([float(exact)] * count),
                     pa.array(vectors.T.tolist(), pa.list_(pa.float64()))], ["place", "root", "vector"])

    tasks = min(len(roots), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame([(k, str(root), count) for k, (root, count) in enumerate(roots)],
                                  "place int, root string, count int").repartition(tasks)
    rows = sorted(dealt.mapInArrow(solved, "place int, root double, vector array<double>").collect())[:wanted]
    return np.array([row.root for row in rows]), np.array([row.vector for row in rows]).T


def whiten(table: DataFrame, wanted: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(`key`, component, n, deviation, whitened, explained, identity_error) for every vector and component.

    An entry c counts as floor(64 c). `n` vectors were fitted; `deviation` is the
    exact squared distance between n times the vector and the sum of all (null
    if it has more than 38 digits); `whitened` the vector's place on the
    component, whose variance is the share `explained` of all. `identity_error`
    is one value: how far the covariance of all results is from the identity.
    """
    spark, values = table.sparkSession, F.col(vector).cast("array<double>")
    whole = table.select(F.col(key), values.alias("entries")).where(
        F.forall("entries", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    lengths = whole.where(F.size("entries") > 0).groupBy(F.size("entries").alias("size")).count()
    size = lengths.agg(F.max_by("size", F.struct("count", "size"))).first()[0] or 0
    whole = whole.where(F.size("entries") == size)
    n, sums, matrix = scatter(whole, size) if size else (0, [], np.empty((0, 0), object))
    roots, directions = components(spark, matrix, wanted)
    weights, found = directions / np.sqrt(roots), len(roots)
    shares = roots / float(np.trace(matrix)) if found else roots
    total = np.array(sums, object)

    def centred(x: np.ndarray) -> np.ndarray:
        """n times the vectors less the sum of all, as plain integers where their squares add up within 63 bits."""
        most = 2 * n * max(int(np.abs(x).max(initial=0)), *(abs(s) // n + 1 for s in sums))
        kind = np.int64 if size * most * most < 2**63 else object
        return n * x.astype(kind) - total.astype(kind)

    def spread(batch: pa.RecordBatch) -> list:
        done = centred(_vectors(batch, size)).astype(float) @ weights
        return [*done.sum(0), *(done.T @ done).ravel()]

    error = 0.0
    if found:
        measured = np.array(_summed(whole, "double", spread)) / n
        mean, products = measured[:found], measured[found:].reshape(found, found)
        error = float(np.abs(products - np.outer(mean, mean) - np.eye(found)).max())

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if found else ():
            apart = centred(_vectors(batch, size))
            rows, squares = len(apart), [int(s) for s in (apart * apart).sum(1)]
            deviation = pa.array([Decimal(s) if s < 10**38 else None for s in squares], pa.decimal128(38))
            each = pa.array(np.repeat(np.arange(rows), found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * found, n)), deviation.take(each),
                 pa.array((apart.astype(float) @ weights).ravel()), pa.array(np.tile(shares, rows)),
                 pa.array(np.full(rows * found, error))],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = table.schema[key].dataType.simpleString()
    return whole.mapInArrow(results, f"`{key}` {kind}, component int, n long, deviation decimal(38,0), whitened double, "
                                     "explained double, identity_error double")
