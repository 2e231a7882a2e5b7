"""Scores and rankings.

A document's score for a word is ``counts / df`` with no logarithm, corpus size
or length normalisation.  The pseudo-document 'global' scores a word by its
total count over its document frequency, the mean count among the documents
holding it; it never adds to ``df``.

Rankings order scores descending and break ties by binary string order, so a
cut at rank k is deterministic.  They are declared as ``row_number() <= k``
over a window, which Spark plans as a group limit applied before and after
the shuffle: a huge group such as 'global' is cut to k rows per task before any
data moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termdex.operators.frequencies import document_frequency, word_stats
from termdex.session import materialize
from termdex.schemas import GLOBAL

# Words kept per name for drawing.
TOP_K = 200


def ratio(counts: str = "counts", df: str = "df"):
    return F.col(counts).cast("double") / F.col(df).cast("double")


def score_documents(tf: DataFrame, df: DataFrame) -> DataFrame:
    """(name, word, tfidf) for the rows of ``tf``, against the frequencies ``df``."""
    return (tf.join(df.select("word", "df"), "word", "inner")
            .select("name", "word", ratio().alias("tfidf")))


def tfidf_global(tf: DataFrame, distinct_names: bool = True) -> DataFrame:
    """(word, counts, df, tfidf): the corpus-wide score of every word."""
    return word_stats(tf, distinct_names).select("word", "counts", "df", ratio().alias("tfidf"))


def tfidf_batch(tf: DataFrame, label: str = GLOBAL, distinct_names: bool = True) -> DataFrame:
    """Scores of every document's words plus the pseudo-document rows.

    Document frequencies and totals come from one aggregate, written once to
    the work folder (it is as large as the vocabulary) and read by both the
    scoring join and the pseudo-document rows.  The join shuffles the counts
    by word; adaptive execution broadcasts the frequencies when they turn out
    small and splits skewed word partitions otherwise.
    """
    return scores_with_global(tf, materialize(word_stats(tf, distinct_names), "word-stats"), label)


def scores_with_global(tf: DataFrame, stats: DataFrame, label: str = GLOBAL) -> DataFrame:
    """Scores of ``tf`` and of the pseudo-document, from each word's ``df`` and total ``counts``."""
    docs = score_documents(tf, stats)
    corpus = stats.select(F.lit(label).alias("name"), "word", ratio().alias("tfidf"))
    return docs.unionByName(corpus)


def rank_within(df: DataFrame, part: str, order: list, k: int | None, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(part).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k) if k is not None else ranked


def top_terms(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """(name, word, tfidf, rank): the k best words of every name, ties to the smaller word."""
    return rank_within(scores, "name", [F.desc("tfidf"), F.asc("word")], k).select(
        "name", "word", "tfidf", "rank")


def weight_map(top: DataFrame) -> DataFrame:
    """(name, weights): each name's word -> score map, built from bounded top-k groups."""
    return top.groupBy("name").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "tfidf"))).alias("weights"))


def cloud_weights(top: DataFrame) -> DataFrame:
    """(name, word, weight, rank): score relative to the name's best score, in (0, 1]."""
    best = F.max("tfidf").over(Window.partitionBy("name"))
    return top.select("name", "word", (F.col("tfidf") / best).alias("weight"), "rank")


def counts_weighted_terms(tf_all: DataFrame, k: int = TOP_K) -> DataFrame:
    """(name, word, counts, weight, rank): ranking by raw counts, for term-frequency clouds."""
    top = rank_within(tf_all, "name", [F.desc("counts"), F.asc("word")], k)
    best = F.max("counts").over(Window.partitionBy("name"))
    return top.select("name", "word", "counts",
                      (F.col("counts").cast("double") / best).alias("weight"), "rank")


def document_scores(tf: DataFrame, name: str, label: str = GLOBAL) -> DataFrame:
    """(word, tfidf) of one name, compared exactly; the name is a bound value, never SQL text.

    Only the document's own words are counted over the corpus.
    """
    if name == label:
        return tfidf_global(tf).select("word", "tfidf")
    mine = tf.where(F.col("name") == F.lit(name))
    df = document_frequency(tf.join(mine.select("word").distinct(), "word", "left_semi"))
    return score_documents(mine, df).select("word", "tfidf")


def group_scores(tf: DataFrame, groups: DataFrame, df: DataFrame) -> DataFrame:
    """(name, word, tfidf) of groups of documents, each scored like one document.

    ``groups`` has (name, group).  A group's counts are the totals of its
    documents; groups never add to ``df``.
    """
    totals = tf.join(groups, "name").groupBy(F.col("group").alias("name"), "word").agg(
        F.sum("counts").alias("counts"))
    return score_documents(totals, df)


def distinct_documents(tf: DataFrame, label: str = GLOBAL) -> DataFrame:
    """Every name the batch job scores: the document names plus the label when any exist."""
    names = tf.select("name").distinct()
    corpus = tf.select(F.lit(label).alias("name")).limit(1)
    return names.unionByName(corpus)


def word_top_documents(tf: DataFrame, df: DataFrame, k: int = 10) -> DataFrame:
    """(word, rank, name, tfidf): the k documents each word characterises best.

    A word's ``df`` is the same for all its documents, so its counts rank them.
    Each task keeps k rows a word before any are shuffled.
    """
    best = rank_within(tf, "word", [F.desc("counts"), F.asc("name")], k)
    return best.join(df, "word").select(
        "word", "rank", "name", (F.col("counts") / F.col("df")).cast("double").alias("tfidf"))
