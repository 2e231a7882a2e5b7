"""Parquet tables of the upload service and of a stored index.

A tables folder holds one Parquet file or folder per table, named
``<table>.parquet``: the request log ``requests``, the uploaded lines
``upload_lines``, the stored counts ``term_counts``, the stored document
frequencies ``df_snapshot``, the picture listing ``cloud_files`` and, for
corpora kept as rows, ``documents`` and the search texts ``benchmark``.  Only the columns the jobs use are read,
so Parquet scans prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = {
    "requests": ["request_id", "at", "kind", "file_path", "size_bytes"],
    "upload_lines": ["upload_id", "line_no", "line"],
    "term_counts": ["name", "word", "counts"],
    "df_snapshot": ["word", "df"],
    "cloud_files": ["file_name", "size_bytes", "modified_at"],
    "documents": ["doc_id", "text"],
    "benchmark": ["item_id", "text"],
}


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read ``<root>/<table>.parquet`` with the columns the jobs use."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
    cols = COLUMNS.get(table)
    return df.select(*cols) if cols else df


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "requests")


def upload_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "upload_lines")


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "term_counts")


def df_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "df_snapshot")


def cloud_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cloud_files")


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The shared documents table as a corpus: ``name`` is the id as a string, ``seq`` the id."""
    d = read_table(spark, root, "documents")
    return d.select(F.col("doc_id").cast("string").alias("name"), "text",
                    F.col("doc_id").alias("seq"))
