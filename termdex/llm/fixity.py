"""Fixity audit of archived web records: find damage by comparing hash trees.

Every record of a WARC file is hashed.  Hashes are combined by ranges of file
offsets, the ranges by larger ranges, and these by file.  Two replicas are
compared from the top, and only ranges whose hashes differ are looked into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termdex.session import materialize

# Bytes of a file that one node of each level covers, from the lowest up; a file is the top.
LEVELS = (1 << 20, 1 << 25)
FILE_BYTES = 1 << 30


def warc_record(url: Column, html: Column) -> Column:
    """One WARC/1.0 resource record with its header, as bytes.  Nulls count as empty."""
    body = F.encode(F.coalesce(html, F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
                    F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def manifest(pages: DataFrame, files: int) -> DataFrame:
    """(file, offset, length, page_id, url, digest) of the records of ``pages`` in ``files`` files.

    Records lie in their file in the order of page_id, nulls first; rows that
    repeat are records of their own.  Only hashes are shuffled, not pages.
    """
    rows = pages.withColumn("_record", warc_record(F.col("url"), F.col("html"))).select(
        F.pmod(F.xxhash64("page_id"), F.lit(files)).cast("int").alias("file"), "page_id", "url",
        F.octet_length("_record").cast("long").alias("length"), F.sha2("_record", 256).alias("digest"))
    # Files are of bounded size, and so is each of these windows.
    return rows.withColumn("offset", F.expr(
        "sum(length) over (partition by file order by page_id, length, digest "
        "rows between unbounded preceding and current row) - length"))


def tree(records: DataFrame) -> list[DataFrame]:
    """Nodes by level, from the records up to one node per file.

    A node has file, range (its number within the file) and digest, which
    covers the place and digest of all that lies below it.
    """
    levels = [records.withColumn("range", F.col("offset"))]
    for below, size in zip((1, *LEVELS), (*LEVELS, None), strict=True):
        part = F.floor(F.col("range") * below / size) if size else F.lit(0)
        inner = F.array_sort(F.collect_list(F.struct("range", "digest")))
        told = F.array_join(F.transform(inner, lambda x: F.concat_ws(" ", x["range"], x["digest"])), "\n")
        nodes = levels[-1].select("file", "range", "digest", part.cast("long").alias("up")) \
            .groupBy("file", "up").agg(F.sha2(told, 256).alias("digest")) \
            .withColumnRenamed("up", "range")
        levels.append(materialize(nodes, "tree"))
    return levels


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records that differ between two replicas, given by their manifests.

    ``problem`` is "altered", "missing" (from ``theirs``) or "extra".  Replicas
    that agree at the top are not looked into.  A record that has only moved, since one
    before it was lost or has another length, is no damage.
    """
    left, right = (tree(materialize(m, "manifest")) for m in (ours, theirs))
    suspect = None
    for level in range(len(left) - 1, 0, -1):
        a, b = left[level], right[level]
        if suspect is not None:
            a, b = (_below(x, suspect, level) for x in (a, b))
        suspect = materialize(
            a.withColumnRenamed("digest", "one").join(
                b.withColumnRenamed("digest", "other"), ["file", "range"], "full")
            .where(~F.col("one").eqNullSafe(F.col("other"))).select("file", "range"), "suspect")
    a, b = (_below(x[0], suspect, 0).select(
        "file", F.col("range").alias("offset"), "length", "page_id", "url", "digest",
        F.struct("page_id").alias("page")) for x in (left, right))  # null ids are equal within a struct
    # Records that both sides hold go first, wherever they lie; the rest is told apart by page.
    same, page = ["file", "page", "digest", "copy"], ["file", "page", "copy"]
    a, b = (x.withColumn("copy", _copy("file", "page", "digest")) for x in (a, b))
    ours_only, theirs_only = (x.join(y.select(same), same, "left_anti").withColumn("copy", _copy("file", "page"))
                              for x, y in ((a, b), (b, a)))
    told = ["offset", "length", "page_id", "url"]
    both = ours_only.join(theirs_only.select(*page, *[F.col(c).alias(f"their_{c}") for c in (*told, "digest")]),
                          page, "full")
    problem = F.when(F.col("their_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra")
    return both.select("file", *[F.coalesce(c, f"their_{c}").alias(c) for c in told],
                       problem.otherwise("altered").alias("problem"), "digest", "their_digest")


def _copy(*key: str) -> Column:
    """Number of a record among those of its file that are equal in ``key``."""
    return F.row_number().over(Window.partitionBy(*key).orderBy("offset"))


def _below(nodes: DataFrame, suspect: DataFrame, level: int) -> DataFrame:
    """Nodes of ``level`` that lie in a suspect range of the level above."""
    below, size = (1, *LEVELS)[level], (*LEVELS, None)[level]
    up = F.floor(F.col("range") * below / size).cast("long") if size else F.lit(0).cast("long")
    return nodes.withColumn("_up", up).join(
        suspect.withColumnRenamed("range", "_up"), ["file", "_up"], "left_semi").drop("_up")
