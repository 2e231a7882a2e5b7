"""A training corpus from raw documents, in five stages.

Toxic documents and those of low quality go, one document of each group of near
copies stays, sources are mixed to their target weights, and the mix is packed
into training sequences.  Each stage is written before the next one reads it, so
a lost executor costs no more than the stage it worked on.

``documents`` has doc_id, text, lang, source and n_chars.  Rows with nulls go
through every stage; a row without a doc_id is never taken for a copy.  Rows that
share a doc_id are one document, of which the stage for copies keeps one row.
Other columns go through unchanged until packing, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termdex.llm import mixing
from termdex.llm.near_copies import near_copies
from termdex.llm.packing import pack
from termdex.llm.quality import fit_quality, quality
from termdex.llm.queries import MAX_EPOCHS, SHARE, WEIGHTS, table
from termdex.llm.tokenizing import tokenizer_file
from termdex.llm.toxicity import fit_toxicity, toxicity
from termdex.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity(model, F.col("text"))["score"] < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality is one half or more."""
    model = fit_quality(docs, table(spark, sf_dir, "labels"))
    score = quality(model, F.col("text"), F.col("lang"), F.col("source"))["score"]
    return docs.where(score >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id, once."""
    groups = near_copies(docs, percent=80)
    copies = groups.where(~F.col("kept")).select("doc_id").distinct()
    # Few ids repeat, so only their rows are brought together.
    twice = materialize(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                        .select("doc_id"), "repeated-ids")
    left = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    one = left.join(twice, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.min_by(F.struct(*left.columns), F.xxhash64("text")).alias("row")).select("row.*")
    return left.join(twice, "doc_id", "left_anti").select(*docs.columns).union(one)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Half as many words again as came in, shared among the sources by weight; rows repeat as often as taken."""
    return mixing.repeated(docs, mixing.cycled_weights(docs, WEIGHTS), share=SHARE, max_epochs=MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens as pieces of documents."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near copies", drop_copies),
    ("mix of sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
