"""From the request log and uploaded lines to new documents.

An upload is admitted when its base name ends in '.txt' (any case) and its
declared size, when given, is at most 64 MiB.  Its document name is the safe
base name up to the first '.'.  Admitted uploads become new documents unless
the name is empty or reserved, is already stored, or was taken by an earlier
admitted upload; so a name is accepted at most once, for its earliest request.
Request ids give arrival order; replayed rows of either table count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.functions.names import (MAX_UPLOAD_BYTES, base_name, clean_name,
                                     has_text_extension, picture_name, stem_first_dot)
from termdex.operators.frequencies import term_frequency
from termdex.operators.tokens import distinct_lines
from termdex.functions.text import tokens
from termdex.schemas import GLOBAL

# Lines of an upload that stay together when the lines are dealt over the tasks.
BLOCK_LINES = 1_000


def distinct_requests(requests: DataFrame) -> DataFrame:
    """The request log with replays removed (rows equal in request_id are copies)."""
    return requests.dropDuplicates(["request_id"])


def uploads(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests.where(F.col("kind") == "upload"))


def upload_admission(requests: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES) -> DataFrame:
    """(request_id, base_name, admitted, reason) for every distinct upload request."""
    u = uploads(requests).select("request_id", base_name("file_path").alias("base_name"),
                                 "size_bytes")
    ext_ok = has_text_extension("base_name")
    size_ok = F.col("size_bytes").isNull() | (F.col("size_bytes") <= max_bytes)
    return u.select(
        "request_id", "base_name",
        (ext_ok & size_ok).alias("admitted"),
        F.when(ext_ok & size_ok, F.lit(None).cast("string"))
         .when(~ext_ok, F.lit("extension")).otherwise(F.lit("size")).alias("reason"),
    )


def with_document_name(files: DataFrame, base_col: str = "base_name") -> DataFrame:
    """Add clean_name, name and cloud_file derived from a base-name column."""
    return (files.withColumn("clean_name", clean_name(base_col))
            .withColumn("name", stem_first_dot("clean_name"))
            .withColumn("cloud_file", picture_name("name")))


def document_name(requests: DataFrame) -> DataFrame:
    """(request_id, base_name, clean_name, name, cloud_file) for every distinct upload request."""
    u = uploads(requests).select("request_id", base_name("file_path").alias("base_name"))
    return with_document_name(u).select("request_id", "base_name", "clean_name", "name",
                                        "cloud_file")


def deleted_names(requests: DataFrame) -> DataFrame:
    """(name): distinct document names derived from delete requests."""
    d = distinct_requests(requests.where(F.col("kind") == "delete"))
    d = with_document_name(d.select(base_name("file_path").alias("base_name")))
    return d.select("name").distinct()


def reject_duplicates(requests: DataFrame, stored_tf: DataFrame, label: str = GLOBAL) -> DataFrame:
    """(request_id, name, status) for every admitted upload.

    status is 'reserved' (empty or reserved name), 'stored' (name already in the
    index), 'repeat' (an earlier admitted upload took the name) or 'accepted'.
    The earliest request per name is found with an aggregate, not a window, so a
    name carried by a large share of requests still spreads over many tasks.
    """
    adm = upload_admission(requests).where("admitted")
    named = with_document_name(adm).select("request_id", "name")
    stored = stored_tf.select("name").distinct().withColumn("is_stored", F.lit(True))
    flagged = (named.join(stored, "name", "left")
               .withColumn("reserved", (F.col("name") == "") | (F.col("name") == label)))
    candidates = flagged.where(~F.col("reserved") & F.col("is_stored").isNull())
    first = candidates.groupBy("name").agg(F.min("request_id").alias("first_id"))
    out = flagged.join(first, "name", "left")
    status = (F.when(F.col("reserved"), "reserved")
              .when(F.col("is_stored").isNotNull(), "stored")
              .when(F.col("request_id") > F.col("first_id"), "repeat")
              .otherwise("accepted"))
    return out.select("request_id", "name", status.alias("status"))


def accepted_uploads(requests: DataFrame, stored_tf: DataFrame, label: str = GLOBAL) -> DataFrame:
    """(request_id, name) of the uploads that become new documents."""
    return (reject_duplicates(requests, stored_tf, label)
            .where(F.col("status") == "accepted").select("request_id", "name"))


def latest_uploads(requests: DataFrame, label: str = GLOBAL) -> DataFrame:
    """(request_id, name, versions): each name's last admitted upload, and how many it had."""
    named = with_document_name(upload_admission(requests).where("admitted"))
    return named.where((F.col("name") != "") & (F.col("name") != label)).groupBy("name").agg(
        F.max("request_id").alias("request_id"), F.count(F.lit(1)).alias("versions")).select(
        "request_id", "name", "versions")


def upload_months(requests: DataFrame) -> DataFrame:
    """(request_id, month) of the uploads with a time; a month is written like 2026-03, in UTC."""
    at = F.to_utc_timestamp("at", F.current_timezone())
    return uploads(requests).where("at is not null").select(
        "request_id", F.date_format(at, "yyyy-MM").alias("month"))


def document_lines(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """(name, upload_id, line_no, line): distinct non-null lines of the given uploads.

    ``accepted`` has (request_id, name) with one row per upload; it is as large
    as the number of uploads, so adaptive execution broadcasts it when small
    and otherwise shuffles both sides, splitting the partition of a huge file.
    Lines are then dealt in blocks, so that the words of most files meet in one task
    and are counted there, while a huge file still spreads over all of them.
    """
    ids = accepted.select(F.col("request_id").alias("upload_id"), "name")
    wanted = lines.where(F.col("line").isNotNull()).join(ids, "upload_id", "inner")
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    return (wanted.select("name", "upload_id", "line_no", "line", block.alias("block"))
            .repartition("upload_id", "block").distinct().drop("block"))


def upload_words(doc_lines: DataFrame) -> DataFrame:
    """(name, upload_id, word): one row per word occurrence of the given document lines."""
    return doc_lines.select("name", "upload_id", F.explode(tokens("line")).alias("word"))


def upload_term_frequency(doc_lines: DataFrame) -> DataFrame:
    """(name, word, counts) of uploaded documents; a document without words gives no rows."""
    return term_frequency(upload_words(doc_lines).select("name", "word"))


def orphan_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """(upload_id, lines, null_lines) for upload ids that no logged upload request carries."""
    ids = uploads(requests).select(F.col("request_id").alias("upload_id"))
    marks = lines.select("upload_id", "line_no", F.col("line").isNull().alias("no_text"))
    orphans = marks.join(ids, "upload_id", "left_anti").groupBy("upload_id", "line_no").agg(
        F.min("no_text").alias("no_text"))
    return orphans.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("no_text").alias("null_lines"))
