"""Exact top-k search by inner product, with candidates eliminated through a pivot table.

Components become whole numbers.  The distances of every vector to a few
pivots are computed once.  By the triangle inequality, a query and a vector
lie at least ``|d(query, pivot) - d(vector, pivot)|`` apart; the greatest of
these bounds limits their inner product from above.  A query takes a task's
vectors in the order of their limits, and stops at the first whose limit is
below the worst score it would keep.

Queries are sent to the tasks in portions of ``QUERY_BYTES``; the other vectors
stay where they are read, and each task returns ``k`` rows for a query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartpulse.llm.vectors import matrix, whole_vectors
from chartpulse.session import work_dir

PIVOTS, POOL = 24, 500
QUERY_BYTES = 32 << 20
BLOCK = 1 << 15
# Limits are widened by this share of the squared lengths, far more than distances are rounded by.
SLACK = 1e-9


@dataclass
class Queries:
    ids: np.ndarray
    x: np.ndarray
    squares: np.ndarray
    distances: np.ndarray


def choose_pivots(pool: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those chosen."""
    chosen, nearest = [0], np.full(len(pool), np.inf)
    while len(chosen) < min(count, len(pool)):
        nearest = np.minimum(nearest, np.linalg.norm(pool - pool[chosen[-1]], axis=1))
        if not nearest.max():
            break
        chosen.append(int(nearest.argmax()))
    return pool[chosen]


def pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """One row of distances for each pivot."""
    return np.stack([np.linalg.norm(x - pivot, axis=1) for pivot in pivots])


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best ids, best first; ties go to smaller ids, and an id counts once."""
    if len(ids) > 8 * k:
        # Repeated ids can take places, so only cut when enough different ones are left.
        least = np.partition(scores, len(scores) - 4 * k)[len(scores) - 4 * k]
        kept = scores >= least
        if len(np.unique(ids[kept])) >= k:
            ids, scores = ids[kept], scores[kept]
    order = np.lexsort((ids, -scores))
    first = np.sort(np.unique(ids[order], return_index=True)[1])[:k]
    return ids[order][first], scores[order][first]


def search_block(queries: Queries, ids: np.ndarray, x: np.ndarray, pivots: np.ndarray, k: int,
                 found: list[tuple[np.ndarray, np.ndarray]]) -> int:
    """Improve each query's best rows in ``found`` with a block of vectors; returns the number of products computed.

    ``x`` holds whole numbers; as floats only if all sums of products are exact.
    """
    distances = pivot_distances(x.astype(float), pivots)
    squares = np.square(x, dtype=float).sum(axis=1)
    computed = 0
    for i, query in enumerate(queries.x):
        apart = np.abs(distances - queries.distances[:, i, None]).max(axis=0)
        lengths = squares + queries.squares[i]
        limits = (lengths * (1 + SLACK) - np.square(apart)) / 2
        top_ids, top = found[i]
        left = np.flatnonzero((ids != queries.ids[i]) & (limits >= (top[-1] if len(top) == k else -np.inf)))
        step = max(64, 8 * k)
        while len(left):
            if step < len(left):
                split = np.argpartition(-limits[left], step)
                now, left = left[split[:step]], left[split[step:]]
            else:
                now, left = left, left[:0]
            computed += len(now)
            top_ids, top = best(np.concatenate([top_ids, ids[now]]), np.concatenate([top, x[now] @ query]), k)
            if len(top) == k:
                left = left[limits[left] >= top[-1]]
            step *= 4
        found[i] = top_ids, top
    return computed


def _few_rows(rows: DataFrame, total: int, wanted: int) -> DataFrame:
    """About ``wanted`` of ``total`` rows, chosen by a hash, so that tasks send few more than needed."""
    share = min(1.0, 4 * wanted / max(total, 1))
    return rows.where(F.pmod(F.xxhash64("vec_id", "x"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(wanted)


def exact_nearest(table: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` other rows of ``table`` (vec_id, embedding) with the largest inner product, for each query.

    A component ``c`` counts as ``floor(scale * c)``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, a whole number; ties go to the
    smaller vec_id, and with fewer other rows all are returned.

    Rows with a null id, and vectors that are null or empty, hold a null or
    non-finite component, or differ in width from most, take no part.  An id
    that is repeated counts once as a candidate, with its best score, and once
    as a query, with its smallest vector.  Scores have to fit into a long.
    Other columns are ignored.
    """
    spark = table.sparkSession
    rows = whole_vectors(table, scale, F.coalesce(is_query, F.lit(False)).alias("is_query")).where("vec_id is not null")
    path = work_dir(spark, "exact-search")
    rows.where("is_query").groupBy("vec_id").agg(F.min("x").alias("x")).write.parquet(f"{path}/queries")
    queries = spark.read.schema("vec_id long, x array<long>").parquet(f"{path}/queries")
    schema = "query_id long, rank int, vec_id long, score long"
    sizes = rows.agg(F.count("*").alias("rows"), F.max(F.size("x")).alias("width"),
                     F.max(F.aggregate("x", F.lit(0.0), lambda a, c: a + c * c)).alias("square")).first()
    count = queries.count()
    if not count:
        return spark.createDataFrame([], schema)
    pool = np.array([r["x"] for r in _few_rows(rows, sizes["rows"], POOL).select("x").collect()], dtype=float)
    if not len(pool):
        pool = np.zeros((1, sizes["width"]))
    chosen = choose_pivots(pool, pivots)
    # Below this all partial sums of a product are exact as floats, which multiply faster.
    number = np.float64 if sizes["square"] < 2**52 else np.int64
    portions = -(-count * sizes["width"] * 8 // QUERY_BYTES)

    for portion in range(portions):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == portion).collect()
        if not part:
            continue
        x = np.array([r["x"] for r in part], dtype=np.int64)
        shared = spark.sparkContext.broadcast(Queries(
            np.array([r["vec_id"] for r in part]), x.astype(number), np.square(x, dtype=float).sum(axis=1), pivot_distances(x.astype(float), chosen)))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, waiting, size = shared.value, [], 0
            found = [(np.zeros(0, np.int64), np.zeros(0, number))] * len(queries.ids)

            def take_block() -> None:
                block = pa.Table.from_batches(waiting)
                search_block(queries, block.column("vec_id").to_numpy(), matrix(block.column("x")).astype(number), chosen, k, found)

            for batch in batches:
                if batch.num_rows:
                    waiting.append(batch)
                    size += batch.num_rows
                if size >= BLOCK:
                    take_block()
                    waiting, size = [], 0
            if size:
                take_block()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(queries.ids, [len(ids) for ids, _ in found])), pa.array(np.concatenate([ids for ids, _ in found])),
                 pa.array(np.concatenate([scores for _, scores in found]).astype(np.int64))], ["query_id", "vec_id", "score"])

        rows.select("vec_id", "x").mapInArrow(search, "query_id long, vec_id long, score long").write.parquet(f"{path}/found/portion={portion}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = spark.read.schema("query_id long, vec_id long, score long").parquet(f"{path}/found/*")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
