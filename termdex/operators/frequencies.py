"""Term and document frequencies.

``tf`` rows are (name, word, counts) with (name, word) as key.  The document
frequency of a word is the number of distinct names holding it.  Aggregations
are declared with groupBy so Spark combines map-side before shuffling; a hot
word held by a large share of documents costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.schemas import GLOBAL


def documents_only(tf: DataFrame, label: str = GLOBAL) -> DataFrame:
    """Drop rows whose name is the reserved pseudo-document label."""
    return tf.where(F.col("name") != label)


def term_frequency(words: DataFrame, key: str = "name") -> DataFrame:
    """Count each word per document: (key, word) -> counts."""
    return words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("counts"))


def document_frequency(tf: DataFrame, distinct_names: bool = True) -> DataFrame:
    """(word, df): number of distinct names holding each word.

    With ``distinct_names`` a repeated (name, word) row counts once; counts built
    by :func:`term_frequency` are unique per pair and can skip that step.
    """
    n = F.count_distinct("name") if distinct_names else F.count(F.lit(1))
    return tf.groupBy("word").agg(n.alias("df"))


def word_stats(tf: DataFrame, distinct_names: bool = True) -> DataFrame:
    """(word, df, counts): document frequency and corpus total of every word in one aggregate."""
    if distinct_names:
        pairs = tf.groupBy("word", "name").agg(F.sum("counts").alias("counts"))
        return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("df"),
                                         F.sum("counts").alias("counts"))
    return tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"), F.sum("counts").alias("counts"))


def global_term_frequency(tf: DataFrame) -> DataFrame:
    """(word, counts): each word's total over the corpus."""
    return tf.groupBy("word").agg(F.sum("counts").alias("counts"))


def global_rows(tf: DataFrame, label: str = GLOBAL) -> DataFrame:
    """The pseudo-document: one (label, word, total counts) row per word."""
    return global_term_frequency(tf).select(F.lit(label).alias("name"), "word", "counts")


def tf_with_global(tf: DataFrame, label: str = GLOBAL) -> DataFrame:
    """Stored counts plus the pseudo-document rows, matched by column name."""
    return tf.select("name", "word", "counts").unionByName(global_rows(tf, label))


def label_document(word_counts: DataFrame, name: str) -> DataFrame:
    """(name, word, counts): attach one document name to (word, counts) rows."""
    return word_counts.select(F.lit(name).alias("name"), "word", "counts")


def cluster_by_word(tf: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows clustered by word for a write, unchanged otherwise.

    Range partitioning on (word, name) keeps each word's rows together and
    sorted, but splits a word held by a large share of documents over several
    partitions instead of sending it to one task as hashing on the word would.
    """
    n = partitions or int(tf.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tf.repartitionByRange(n, "word", "name").sortWithinPartitions("word", "name")


def document_presence(tf: DataFrame) -> DataFrame:
    """One (word, df=1) row per (name, word) of new documents, ready to add to stored frequencies."""
    return tf.select("word", F.lit(1).cast("long").alias("df"))


def df_merge(stored_df: DataFrame, new_tf: DataFrame) -> DataFrame:
    """Stored frequencies plus the number of new documents holding each word.

    The stored table is stacked on the presence marks and summed per word, so
    the stored counts are never rescanned.
    """
    return (stored_df.select("word", "df")
            .unionByName(document_presence(new_tf))
            .groupBy("word").agg(F.sum("df").alias("df")))
