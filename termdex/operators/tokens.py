"""Tokenising lines and texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.functions.text import MIN_WORD_LENGTH, pieces, tokens


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Uploaded lines with replays removed (same upload_id and line_no means the same line).

    Rows are hash-partitioned on the key first, so the scan only routes rows
    and the de-duplication runs after the shuffle, on every core; lines of one
    huge file spread over all partitions.  Replays are exact copies, so a
    distinct over all three columns removes them with a hash aggregate (no
    sort) that reuses that partitioning.
    """
    return (lines.select("upload_id", "line_no", "line")
            .repartition("upload_id", "line_no").distinct())


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per non-empty piece of every line: (upload_id, line_no, piece_no, piece).

    ``piece_no`` numbers the non-empty pieces of a line from 1.  Null lines give
    no rows; replayed lines count once.
    """
    return (
        distinct_lines(lines)
        .where(F.col("line").isNotNull())
        .select("upload_id", "line_no", F.posexplode(pieces("line")).alias("pos", "piece"))
        .select("upload_id", "line_no", (F.col("pos") + 1).cast("long").alias("piece_no"), "piece")
    )


def min_length_filter(piece_rows: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Keep pieces of ``min_length`` or more code points; the piece column becomes ``word``."""
    return (piece_rows.where(F.length("piece") >= min_length)
            .withColumnRenamed("piece", "word"))


def by_document(docs: DataFrame, *keys: str) -> DataFrame:
    """Texts dealt by their document's ``keys``, so that counting its words needs no further shuffle.

    The texts are much smaller than their words with the name on each.  The number of
    partitions is fixed, as tokenising a small text table should still use every core.
    """
    spark = docs.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return docs.repartition(tasks, *keys)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a narrow input over the cluster before CPU-heavy tokenising.

    A corpus stored as a few large files gives few scan tasks; one shuffle of the
    raw text is cheaper than tokenising on a handful of cores.  Inputs that
    already have enough splits are left alone.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def text_words(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("name",),
               min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """One row per word occurrence of every text: (*keep, word).  Null text gives no rows."""
    return docs.select(*keep, F.explode(tokens(text_col, min_length)).alias("word"))
