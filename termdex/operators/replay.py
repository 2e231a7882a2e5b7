"""Replaying the request log against a stored index.

Requests act per document name and names never interact, so the sequential
replay reduces to aggregates per name.  A name starts held when it is stored.
A delete always leaves the name free, so after a name's last delete the first
eligible upload takes it and later uploads are skipped; with no delete, a
stored name stays stored and otherwise its first eligible upload takes it.
Everything is a grouped aggregate or an equi-join: a name carried by a large
share of the log is combined map-side rather than ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.operators.uploads import (distinct_requests, document_lines,
                                       upload_admission, upload_term_frequency,
                                       with_document_name)
from termdex.functions.names import base_name
from termdex.schemas import GLOBAL


def final_holders(requests: DataFrame, stored_tf: DataFrame, label: str = GLOBAL) -> DataFrame:
    """(name, holder): holder is the upload request id holding the name at the end, or null when
    the originally stored document is still held.  Names held by nothing are absent."""
    reqs = distinct_requests(requests)
    adm = with_document_name(upload_admission(reqs).where("admitted")).select("request_id", "name")
    eligible = adm.where((F.col("name") != "") & (F.col("name") != label))
    dels = with_document_name(
        reqs.where(F.col("kind") == "delete").select("request_id", base_name("file_path").alias("base_name"))
    ).groupBy("name").agg(F.max("request_id").alias("last_delete"))
    stored = stored_tf.select("name").distinct().withColumn("is_stored", F.lit(True))

    after = (eligible.join(dels, "name", "left")
             .where(F.col("last_delete").isNull() | (F.col("request_id") > F.col("last_delete")))
             .groupBy("name").agg(F.min("request_id").alias("holder"),
                                  F.max("last_delete").alias("last_delete")))
    taken = (after.join(stored, "name", "left")
             .where(F.col("is_stored").isNull() | F.col("last_delete").isNotNull())
             .select("name", "holder"))
    kept_stored = (stored.join(dels, "name", "left_anti")
                   .join(taken, "name", "left_anti")
                   .select("name", F.lit(None).cast("long").alias("holder")))
    return taken.unionByName(kept_stored)


def replay_request_log(requests: DataFrame, lines: DataFrame, stored_tf: DataFrame,
                       label: str = GLOBAL) -> DataFrame:
    """(name, word, counts): the stored counts after replaying the log in request_id order."""
    holders = final_holders(requests, stored_tf, label)
    from_uploads = holders.where(F.col("holder").isNotNull()).select(
        F.col("holder").alias("request_id"), "name")
    new = upload_term_frequency(document_lines(lines, from_uploads))
    kept = stored_tf.join(holders.where(F.col("holder").isNull()).select("name"), "name", "left_semi")
    return kept.select("name", "word", "counts").unionByName(new)
