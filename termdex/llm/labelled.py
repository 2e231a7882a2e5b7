"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labels(labels: DataFrame, column: str, rows: int, positives: float = 0.5) -> DataFrame:
    """At most ``rows`` of (doc_id, label), up to ``positives`` of them with label 1.

    Rows are chosen by a hash of the id, so reruns agree.  Null labels and ids
    don't take part; an id with both labels counts as 1.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(column).cast("int").alias("label")) \
        .where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    some = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
            for v, n in ((1, int(rows * positives)), (0, rows - int(rows * positives)))]
    return some[0].union(some[1])
