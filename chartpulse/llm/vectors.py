"""Embeddings as whole numbers, and what the vector operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(table: DataFrame, scale: int = 256, *kept: Column) -> DataFrame:
    """``vec_id``, the columns ``kept`` and ``x``, the floor of each component times ``scale``.

    Left out are vectors that are null or empty, hold a null or non-finite
    component, or differ in width from most.
    """
    value = F.col("embedding").cast("array<double>")
    real = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    usable = table.where((F.size("embedding") > 0) & real)
    width = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return usable.where(F.size("embedding") == (width["width"] if width else 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), *kept, F.transform(value, lambda c: F.floor(c * scale)).alias("x"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as a two-dimensional array."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
