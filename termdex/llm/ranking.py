"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termdex.session import materialize


def numbered(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """``rows`` with ``place``, the number of each row within its ``key`` from 1, and ``stretch``.

    Rows are sorted into stretches over the whole table and numbered within each, so
    that a key with a large share of all rows is still worked on by many tasks.  Rows
    that are equal in ``order`` are numbered in any order.
    """
    cut = materialize(rows.repartitionByRange(F.col(key), *order).withColumn(
        "stretch", F.spark_partition_id()), "stretches")
    within = F.row_number().over(Window.partitionBy(key, "stretch").orderBy(*order))
    sizes = cut.groupBy(key, "stretch").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(earlier(key))
    offsets = sizes.select(key, "stretch", F.coalesce(before, F.lit(0)).alias("_before"))
    return cut.withColumn("place", within).join(offsets, [key, "stretch"]).withColumn(
        "place", F.col("place") + F.col("_before")).drop("_before")


def earlier(key: str):
    """The stretches of a key before each one."""
    return Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
