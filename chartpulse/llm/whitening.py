"""Whiten embeddings with an exact covariance, computed on bit planes.

Components become whole numbers.  A task takes its distinct vectors in blocks.
In each, every dimension is shifted to start at zero and cut into bit planes:
plane ``p`` packs bit ``p`` of all rows into 64-bit words.  The product sum of
two dimensions is then the sum of ``popcount(plane p AND plane q) * 2**(p + q)``.
The shift is taken out again in whole numbers, so the sums are exact whatever
their size, and only the covariance that they give is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartpulse.llm.vectors import matrix, whole_vectors
from chartpulse.session import work_dir

BLOCK = 1 << 16
# Sums of any size travel as digits to this base, which Spark can add up without overflow.
_DIGIT = 40


@dataclass
class Whitening:
    """The distinct vectors' number and sums, and the covariance's largest eigenvalues with their vectors."""

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    trace: float


def bit_planes(x: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Bit planes of non-negative columns, packed into words, and each plane's weight as a power of two.

    Returns one row of words for each plane, and (dimension, power) pairs.
    """
    words, kinds = [], []
    for dimension, column in enumerate(x.T):
        for power in range(int(column.max()).bit_length()):
            bits = np.packbits(((column >> np.uint64(power)) & np.uint64(1)).astype(np.uint8))
            words.append(np.pad(bits, (0, -len(bits) % 8)).view(np.uint64))
            kinds.append((dimension, power))
    return np.array(words, dtype=np.uint64), kinds


def scatter(x: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Exact sums of each column, and of the products of each two columns."""
    low = [int(v) for v in x.min(axis=0)]
    width, n = x.shape[1], len(x)
    planes, kinds = bit_planes(x.view(np.uint64) - np.array(low, dtype=np.int64).view(np.uint64))
    sums, products = [0] * width, [[0] * width for _ in range(width)]
    for i, (dimension, power) in enumerate(kinds):
        sums[dimension] += int(np.bitwise_count(planes[i]).sum(dtype=np.int64)) << power
        common = np.bitwise_count(planes[i:] & planes[i]).sum(axis=1, dtype=np.int64)
        for j, (count, (other, other_power)) in enumerate(zip(common.tolist(), kinds[i:]), start=i):
            # Two planes of one dimension meet in both orders.
            products[dimension][other] += count << (power + other_power + (other == dimension and j > i))
    for i in range(width):
        for j in range(i, width):
            products[i][j] += low[i] * sums[j] + low[j] * sums[i] + n * low[i] * low[j]
    return [s + n * m for s, m in zip(sums, low)], products


def _digits(value: int) -> Iterator[tuple[int, int]]:
    """``value`` as (place, digit) pairs; the last digit carries the sign."""
    place = 0
    while not -(1 << _DIGIT) < value < 1 << _DIGIT:
        yield place, value & ((1 << _DIGIT) - 1)
        place, value = place + 1, value >> _DIGIT
    yield place, value


def exact_sums(fit: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """The number of rows of ``fit``, their sums and product sums, from bit planes.

    Each task sends one row for each two dimensions and digit.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = {}, [], 0

        def take_block() -> None:
            x = np.concatenate(waiting)
            sums, products = scatter(x)
            entries = {(-1, -1): len(x)} | {(-1, i): s for i, s in enumerate(sums)}
            entries |= {(i, j): products[i][j] for i in range(len(sums)) for j in range(i, len(sums))}
            for key, value in entries.items():
                total[key] = total.get(key, 0) + value

        for batch in batches:
            if batch.num_rows:
                waiting.append(matrix(batch.column(0)))
                size += batch.num_rows
            if size >= BLOCK:
                take_block()
                waiting, size = [], 0
        if size:
            take_block()
        rows = [(i, j, place, digit) for (i, j), value in total.items() for place, digit in _digits(value)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4,
                                         ["i", "j", "place", "digit"])

    found = (fit.select("x").mapInArrow(add_up, "i long, j long, place long, digit long")
             .groupBy("i", "j", "place").agg(F.sum("digit").alias("digit")).collect())
    total: dict[tuple[int, int], int] = {}
    for i, j, place, digit in found:
        total[i, j] = total.get((i, j), 0) + (digit << (_DIGIT * place))
    width = sum(i == -1 < j for i, j in total)
    return (total.get((-1, -1), 0), [total[-1, i] for i in range(width)],
            [[total[min(i, j), max(i, j)] for j in range(width)] for i in range(width)])


def fit_whitening(n: int, sums: list[int], products: list[list[int]], components: int) -> Whitening:
    """Centre the product sums as whole numbers, then find the largest eigenvalues.

    Each component points so that its largest entry is positive.  Directions
    in which the vectors don't vary are left out.
    """
    width = len(sums)
    covariance = np.array([[(n * products[i][j] - sums[i] * sums[j]) / (n * n) for j in range(width)] for i in range(width)])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors.T[::-1][:components]
    varied = values > width * np.finfo(float).eps * max(values[0], 0)
    values, vectors = values[varied], vectors[varied]
    vectors = vectors * np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])[:, None]
    return Whitening(n, sums, values, vectors, float(np.trace(covariance)))


def _whiten(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Centred vectors on each component, in units of its standard deviation."""
    mean = [divmod(s, model.n) for s in model.sums]
    centred = (x - np.array([m for m, _ in mean])) - np.array([r / model.n for _, r in mean])
    return centred @ model.components.T / np.sqrt(model.values)


def _identity_error(fit: DataFrame, model: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, measured on ``fit``."""
    size = len(model.values)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                y = _whiten(matrix(batch.column(0)), model)
                yield pa.RecordBatch.from_arrays([pa.array(list(range(size * (size + 1)))),
                                                  pa.array(np.concatenate([(y.T @ y).ravel(), y.sum(axis=0)]))], ["place", "value"])

    sums = fit.select("x").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    values = np.zeros(size * (size + 1))
    for place, value in sums:
        values[place] = value / model.n
    mean = values[size * size:]
    return float(np.abs(values[:size * size].reshape(size, size) - np.outer(mean, mean) - np.eye(size)).max())


def whiten_embeddings(table: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Project the vectors of ``table`` (vec_id, embedding) on their main components, each with unit variance.

    A component ``c`` of a vector counts as ``floor(scale * c)``.  Mean and
    covariance are those of the distinct vectors, so copies don't weigh more.

    Returns for each row and component (numbered from 1 by falling variance)
    ``vec_id``, ``component``, the number ``n`` of distinct vectors,
    ``deviation`` (``n * n`` times the squared distance from the mean, exact;
    null beyond a long), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error``, the largest difference between the
    whitened vectors' covariance and the identity.

    Vectors that are null or empty, hold a null or non-finite component, or
    differ in width from most take no part.  Repeated rows and null ids are
    kept.  Components beyond a long after scaling count as the nearest long.
    Without two distinct vectors there is no variance, and no row is returned.
    Other columns are ignored.
    """
    spark = table.sparkSession
    path = work_dir(spark, "whitening")
    rows = whole_vectors(table, scale)
    rows.select("x").distinct().write.parquet(path)
    fit = spark.read.schema("x array<long>").parquet(path)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n, sums, products = exact_sums(fit)
    if n < 2:
        return spark.createDataFrame([], schema)
    model = fit_whitening(n, sums, products, components)
    error, size = _identity_error(fit, model), len(model.values)
    square = sum(s * s for s in sums)

    def deviation(x: np.ndarray) -> list[int | None]:
        """Sum of ``(n * x - sum)**2``, multiplied out so that only three numbers of a row can be large."""
        largest = max(1, int(np.abs(x.astype(float)).max())) * x.shape[1]
        safe = largest * max(largest, *map(abs, sums)) < 2**62
        whole = x if safe else x.astype(object)
        own, with_sums = (whole * whole).sum(axis=1).tolist(), (whole @ np.array(sums, dtype=None if safe else object)).tolist()
        values = [n * n * a - 2 * n * b + square for a, b in zip(own, with_sums)]
        return [v if v < 2**63 else None for v in values]

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1))
                row, count = pa.array(np.repeat(np.arange(len(x)), size)), len(x) * size
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))), pa.array(np.full(count, n)),
                     pa.array(deviation(x), pa.int64()).take(row), pa.array(_whiten(x, model).ravel()),
                     pa.array(np.tile(model.values / model.trace, len(x))), pa.array(np.full(count, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(whiten, schema)
