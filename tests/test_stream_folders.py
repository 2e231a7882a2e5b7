"""Streams give the same rows for tables stored as files and as folders."""

import os
from pathlib import Path

from termdex.plans import queries as q


def test_streams_read_folder_tables(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for table in ("requests", "upload_lines", "term_counts", "df_snapshot"):
        spark.read.parquet(f"{root}/{table}.parquet").repartition(2).write.parquet(f"{scratch}/{table}.parquet")
    for query in (q.stream_term_counts, q.stream_ingest):
        one, other = (sorted(query(spark, r).collect()) for r in (root, scratch))
        assert one == other and one


def test_stream_without_arrivals_returns_the_snapshot(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for table in ("requests", "upload_lines", "term_counts", "df_snapshot"):
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        rows = rows if table in ("term_counts", "df_snapshot") else rows.limit(0)
        rows.write.parquet(f"{Path(scratch)}/{table}.parquet")
    got = sorted(q.stream_ingest(spark, scratch).collect())
    assert got == sorted(spark.read.parquet(f"{root}/df_snapshot.parquet").select("word", "df").collect())
