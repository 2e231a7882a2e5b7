"""Token ids stored as ORC files that can be read by stripe and looked up by document.

Documents lie in ascending ``doc_id`` order, within a file and from file to
file.  ORC keeps the ids with integer run-length encoding, and for every stripe
and row group the range of ``doc_id`` and a Bloom filter over it, so a lookup of
a few documents skips nearly all of the data.

Rows without a ``doc_id`` come first.  A null text is an empty one.  Repeated
rows and ids are all stored, in the order of their texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termdex.llm.tokenizing import Encoder, slices

STRIPE_BYTES = 32 << 20
ROWS_PER_INDEX_ENTRY = 1_000
STORED = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                 shards: int | None = None) -> None:
    """Encode whole texts and write them to ``path``, a new folder.

    Each document ends with ``end_id``.  ``shard_start`` counts the ids before a
    document within its shard, which is one file; ``read_tokens`` turns it into
    the position within the whole data set.
    """
    columns = ["doc_id", "text"]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Ranges are cut by id alone: their bounds come from a sample that the driver sees.
    ordered = rows.repartitionByRange(shards, "doc_id") if shards else rows.repartitionByRange("doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, end = Encoder(tokenizer), 0, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in slices(texts):
                found = [x + end for x in encoder.encode(texts[a:b])]
                sizes = np.array([len(x) // 4 for x in found], np.int64)
                ends = np.cumsum(sizes)
                ids = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][a:b], batch["shard"][a:b], pa.array(start + ends - sizes),
                     pa.array(sizes), ids],
                    names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])
                start += int(ends[-1])

    encoded = (ordered.sortWithinPartitions(*columns)
               .withColumn("shard", F.spark_partition_id()).mapInArrow(encode, STORED))
    (encoded.write.option("compression", "zstd")
     .option("orc.create.index", "true")
     .option("orc.row.index.stride", ROWS_PER_INDEX_ENTRY)
     .option("orc.stripe.size", STRIPE_BYTES)
     .option("orc.bloom.filter.columns", "doc_id")
     .option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents: doc_id, start (ids of all documents before it), n_tokens, ids."""
    stored = spark.read.schema(STORED).orc(path)
    sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    # One row of 12 bytes per file of many megabytes: small beside any data set, so it is broadcast.
    before = sizes.select("shard", F.expr(
        "sum(size) over (order by shard rows between unbounded preceding and current row) - size")
        .alias("before"))
    return stored.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def find_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """doc_id and ids of a few documents; the filter is pushed to the ORC indexes."""
    stored = spark.read.schema(STORED).orc(path)
    return stored.where(F.col("doc_id").isin(doc_ids)).select("doc_id", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in tokens.columns if c != "ids"]
    schema = ", ".join(f"{c} {tokens.schema[c].dataType.simpleString()}" for c in kept)

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            flat = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            at = ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b].data) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(sums, pa.int64())],
                                             names=[*kept, "ids_crc32"])

    return tokens.mapInArrow(checksum, f"{schema}, ids_crc32 long")
