"""Checks and summaries of a stored index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termdex.functions.text import is_token
from termdex.operators.frequencies import document_frequency
from termdex.schemas import GLOBAL


def index_validation(tf: DataFrame, label: str = GLOBAL) -> DataFrame:
    """(name, word, counts, reason): one row per broken rule per stored row.

    Rules: 'reserved' (name is the pseudo-document label), 'empty_name',
    'not_a_token' (not something the tokeniser emits), 'bad_count' (counts
    below 1) and 'repeat' (another row has the same name and word).
    """
    repeats = F.count(F.lit(1)).over(Window.partitionBy("name", "word")) > 1
    reasons = F.array(
        F.when(F.col("name") == label, F.lit("reserved")),
        F.when(F.col("name") == "", F.lit("empty_name")),
        F.when(~F.coalesce(is_token("word"), F.lit(False)), F.lit("not_a_token")),
        F.when(F.col("counts") < 1, F.lit("bad_count")),
        F.when(F.col("repeat"), F.lit("repeat")),
    )
    return (tf.withColumn("repeat", repeats)
            .select("name", "word", "counts", F.explode(F.array_compact(reasons)).alias("reason")))


def df_drift(stored_df: DataFrame, tf: DataFrame) -> DataFrame:
    """(word, stored_df, actual_df) for words where the stored frequencies disagree with the counts."""
    actual = document_frequency(tf).withColumnRenamed("df", "actual_df")
    stored = stored_df.select("word", F.col("df").alias("stored_df"))
    return (stored.join(actual, "word", "full_outer")
            .where(~F.col("stored_df").eqNullSafe(F.col("actual_df")))
            .select("word", "stored_df", "actual_df"))


def corpus_stats(tf: DataFrame) -> DataFrame:
    """One row: documents, tokens, distinct_words, max_df, hapax_words (all 0 when empty)."""
    per_word = document_frequency(tf)
    word_side = per_word.agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.max("df").alias("max_df"),
        F.count(F.when(F.col("df") == 1, 1)).alias("hapax_words"))
    doc_side = tf.agg(F.count_distinct("name").alias("documents"), F.sum("counts").alias("tokens"))
    metrics = ["documents", "tokens", "distinct_words", "max_df", "hapax_words"]
    stacked = (doc_side.select(F.lit(1).alias("k"), "documents", "tokens")
               .unionByName(word_side.select(F.lit(1).alias("k"), "distinct_words", "max_df",
                                             "hapax_words"), allowMissingColumns=True))
    return stacked.groupBy("k").agg(
        *[F.coalesce(F.max(m), F.lit(0)).cast("long").alias(m) for m in metrics]).select(*metrics)


def rare_words(tf: DataFrame) -> DataFrame:
    """(word, name, counts) of words held by exactly one document."""
    g = tf.groupBy("word").agg(F.min("name").alias("name"), F.max("name").alias("last"),
                               F.max("counts").alias("counts"))
    return g.where(F.col("name") == F.col("last")).select("word", "name", "counts")


def common_words(tf: DataFrame, share: float = 0.5) -> DataFrame:
    """(word, df, doc_share) of words held by at least ``share`` of the documents."""
    n_docs = tf.agg(F.count_distinct("name")).first()[0]
    if not n_docs:
        return document_frequency(tf).select("word", "df",
                                             F.lit(None).cast("double").alias("doc_share")).limit(0)
    return (document_frequency(tf).where(F.col("df") >= F.lit(share * n_docs))
            .select("word", "df", (F.col("df") / F.lit(float(n_docs))).alias("doc_share")))


def document_stats(accepted: DataFrame, doc_lines: DataFrame, tf: DataFrame) -> DataFrame:
    """(name, lines, tokens, distinct_words) of every accepted upload, zeros included."""
    lines = doc_lines.groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
    words = tf.groupBy("name").agg(F.sum("counts").alias("tokens"),
                                   F.count(F.lit(1)).alias("distinct_words"))
    out = accepted.select("name")
    for part in (lines, words):
        out = out.join(part, "name", "left")
    return out.select("name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("lines", "tokens", "distinct_words")])


def approx_vocabulary_size(tf: DataFrame, label: str = GLOBAL, rsd: float = 0.01) -> DataFrame:
    """(name, distinct_words) per document, plus a row for the whole table.

    Per document the count is exact: a two-level aggregate over (name, word)
    pairs costs no more than an estimate and avoids one sketch buffer per
    document.  The whole-table row is a HyperLogLog++ estimate (relative
    standard deviation ``rsd``), which needs no shuffle by word.
    """
    per_doc = (tf.select("name", "word").distinct()
               .groupBy("name").agg(F.count(F.lit(1)).alias("distinct_words")))
    whole = tf.agg(F.approx_count_distinct("word", rsd).alias("distinct_words")) \
        .select(F.lit(label).alias("name"), "distinct_words")
    return per_doc.unionByName(whole).select("name", F.col("distinct_words").cast("long"))


def approx_df_quantiles(tf: DataFrame, qs=(0.5, 0.9, 0.99, 0.999),
                        accuracy: int = 10000) -> DataFrame:
    """(q, df_at_q): approximate quantiles of the document-frequency distribution."""
    per_word = document_frequency(tf)
    arr = per_word.agg(F.percentile_approx("df", list(qs), accuracy).alias("v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return arr.select(F.explode(F.arrays_zip(qarr.alias("q"), F.col("v").alias("df_at_q"))).alias("z")) \
        .select(F.col("z.q").alias("q"), F.col("z.df_at_q").cast("long").alias("df_at_q"))
