"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

The trees are grown on a bounded sample: each node splits its vectors at the
median of their projections onto a random direction, drawn between two of
its vectors.  Every row is then sent
down every tree and indexed at the leaf it reaches.

A query searches all trees at once.  One priority queue holds the branches it
hasn't taken, ordered by how far the query lies on the wrong side of their
splits, so the most promising leaves of the whole forest come first.  All
rows of the leaves it reaches are compared exactly, in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartpulse.session import work_dir

TREES, LEAF, SEARCHED = 12, 256, 0.1
SAMPLE = 10_000
# Rows of a leaf that one task compares; larger leaves are split.
TASK_ROWS = 20_000


@dataclass
class Forest:
    """Inner nodes of all trees: direction, split and two children.  Child ``-1 - leaf`` is a leaf."""

    roots: list[int]
    directions: np.ndarray
    splits: np.ndarray
    children: np.ndarray
    leaves: int

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches in each tree."""
        out = np.empty((len(vectors), len(self.roots)), dtype=np.int64)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            while (inner := np.flatnonzero(node >= 0)).size:
                at = node[inner]
                side = np.einsum("ij,ij->i", vectors[inner], self.directions[at]) > self.splits[at]
                node[inner] = self.children[at, side.astype(int)]
            out[:, tree] = -1 - node
        return out

    def search(self, vector: np.ndarray, leaves: int) -> list[int]:
        """The ``leaves`` most promising leaves of all trees."""
        margins = (self.directions @ vector - self.splits).tolist()
        queue, found = [(0.0, root) for root in self.roots], []
        heapq.heapify(queue)
        while queue and len(found) < leaves:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin = margins[node]
                near, far = (1, 0) if margin > 0 else (0, 1)
                heapq.heappush(queue, (max(cost, abs(margin)), int(self.children[node, far])))
                node = int(self.children[node, near])
            found.append(-1 - node)
        return found


def grow_forest(sample: np.ndarray, trees: int, leaf: int, seed: int = 3) -> Forest:
    """Split the sample until at most ``leaf`` vectors are left, or they can't be told apart."""
    random = np.random.default_rng(seed)
    directions, splits, children, leaves = [], [], [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf:
            one, other = sample[random.choice(rows, 2, replace=False)]
            direction = one - other
            if not direction.any():
                direction = random.normal(size=sample.shape[1])
            direction /= np.linalg.norm(direction)
            along = sample[rows] @ direction
            split = float(np.median(along))
            right = along > split
            if right.any():
                node = len(splits)
                directions.append(direction)
                splits.append(split)
                children.append([0, 0])
                children[node] = [grow(rows[~right]), grow(rows[right])]
                return node
        leaves += 1
        return -leaves

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    width = sample.shape[1]
    return Forest(roots, np.array(directions).reshape(-1, width), np.array(splits), np.array(children, dtype=np.int64).reshape(-1, 2), leaves)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest rows of each query; ties go to smaller ids, and a row isn't near itself."""
    found = []
    for query, query_id in zip(queries, query_ids):
        score = vectors @ query
        other = np.flatnonzero(ids != query_id)
        if len(other) > k:
            least = np.partition(score[other], len(other) - k)[len(other) - k]
            other = other[score[other] >= least]
        top = other[np.lexsort((ids[other], -score[other]))][:k]
        found.append((np.full(len(top), query_id), ids[top], score[top]))
    return tuple(np.concatenate(c) for c in zip(*found))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = TREES, leaf: int = LEAF,
            searched: float = SEARCHED, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest other rows of each query in ``vectors`` (vec_id, embedding).

    ``searched`` is the share of all leaves that a query visits.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product.

    Rows with a null id, and vectors that are null, empty or zero, hold a null
    or non-finite component, or differ in width from most, take no part.  Of
    rows with the same id and vector one counts.  Ties go to the smaller
    vec_id; other columns are ignored.
    """
    spark = vectors.sparkSession
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query"))
              .where(F.col("vec_id").isNotNull() & real & F.exists("embedding", lambda x: x != 0)))
    widths = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if widths is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == widths["width"])
    grown = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()
    forest = spark.sparkContext.broadcast(grow_forest(np.array([r[0] for r in grown]), trees, leaf))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.value.leaves_of(_matrix(batch.column(1)))
                row = np.repeat(np.arange(batch.num_rows), leaves.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(leaves.ravel()), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row))],
                                                 ["leaf", "vec_id", "embedding"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                leaves = [forest.value.search(v, max(trees, round(searched * forest.value.leaves))) for v in _matrix(part.column(1))]
                row = pa.array(np.repeat(np.arange(part.num_rows), [len(x) for x in leaves]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(leaves)), part.column(0).take(row), part.column(1).take(row)],
                                                 ["leaf", "vec_id", "embedding"])

    columns = "leaf long, vec_id long, embedding array<double>"
    path = work_dir(spark, "forest-leaves")
    usable.select("vec_id", "embedding").mapInArrow(place, columns).write.parquet(path)
    indexed = spark.read.schema(columns).parquet(path)
    # One row for each leaf of the forest, whose size is fixed by the sample.
    sizes = indexed.groupBy("leaf").agg(F.ceil(F.count("*") / TASK_ROWS).alias("parts"))
    rows = (indexed.join(F.broadcast(sizes), "leaf")
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))).drop("parts"))
    queries = (usable.where("is_query").select("vec_id", "embedding").distinct().repartition(spark.sparkContext.defaultParallelism)
               .mapInArrow(visit, columns).join(F.broadcast(sizes), "leaf")
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query_ids, ids, scores = best_of(_matrix(left.column("embedding")), left.column("vec_id").to_numpy(),
                                         _matrix(right.column("embedding")), right.column("vec_id").to_numpy(), k)
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})

    found = queries.groupBy("leaf", "part").cogroup(rows.groupBy("leaf", "part")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    # A row is found in several trees; its scores are equal.
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank)
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
