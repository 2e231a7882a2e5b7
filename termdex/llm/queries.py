"""Each operator applied to the tables of a folder.

``root`` holds ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``,
each a Parquet file or folder named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termdex.llm import embeddings as vectors
from termdex.llm import (lexical, mixing, near_copies, packing, quality, token_files, top_k,
                         toxicity)
from termdex.llm.tokenizing import tokenizer_file
from termdex.llm.vectors import whole_vectors
from termdex.session import fresh_dir, materialize

# Weights of sources in a mix, repeating in their order, and the mix's size against all documents.
WEIGHTS, SHARE, MAX_EPOCHS = (5, 2, 1), 1.5, 2.0


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as ORC, and list what the files hold."""
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.with_checksum(token_files.read_tokens(spark, path))


def copied_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies.near_copies(table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    sizes = materialize(table(spark, root, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size")), "sizes")
    found = mixing.mix(sizes, mixing.cycled_weights(sizes, WEIGHTS), share=SHARE, max_epochs=MAX_EPOCHS)
    return found.select("doc_id", "size", "source_size", "target", "taken")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the ids is held out from learning."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, table(spark, root, "labels").where(~held_out))
    found = docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("found"))
    return found.select("doc_id", held_out.alias("held_out"), "found.score",
                        (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a check sum for each piece."""
    pieces = packing.pack(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def copied_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all embedding vectors."""
    return vectors.near_vectors(table(spark, root, "embeddings"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, in steps of 1/256."""
    whole = materialize(whole_vectors(table(spark, root, "embeddings")).select(
        "vec_id", F.transform("v", lambda x: F.floor(x * 256).cast("long")).alias("v")), "vectors")
    found = top_k.top_k(whole, whole.where(F.col("vec_id") % 50 == 0), 5)
    return found.select("query_id", "rank", "vec_id", "score")


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, and which of them are good enough to keep."""
    docs = table(spark, root, "documents")
    model = quality.fit_quality(docs, table(spark, root, "labels"))
    found = quality.quality(model, F.col("text"), F.col("lang"), F.col("source"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*").withColumn(
        "kept", F.col("score") >= 0.5)


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by the weight of common terms."""
    return lexical.search(table(spark, root, "documents"), table(spark, root, "benchmark"), 50)
