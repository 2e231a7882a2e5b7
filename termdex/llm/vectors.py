"""Vectors as fixed-width rows for NumPy: which ones take part, and how they reach a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v array<double>) of vectors whose components are all finite numbers.

    An id that repeats stands for one vector: the smallest of its whole ones.
    Null ids are left out.
    """
    v = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), v.alias("v")).where(
        F.col("vec_id").isNotNull() & (F.size("v") > 0) & finite).groupBy("vec_id").agg(
        F.min("v").alias("v"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    flat = column.combine_chunks()
    values = flat.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(flat), -1) if len(flat) else values.reshape(0, 0)
