"""Grouping documents by the words they share."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.operators.frequencies import document_frequency
from termdex.session import materialize

# Group of the documents that share no word with enough others.
OTHER = "other"


def document_themes(tf: DataFrame, themes: int = 10, vocabulary: int = 4_096, seed: int = 1) -> DataFrame:
    """(name, theme) for every document of ``tf``.

    Documents are told apart by the ``vocabulary`` most widespread words that at
    least two and at most half of them hold, which bounds both a document's row and
    the centres.  k-means on the cosine puts them into at most ``themes`` groups
    named 'theme 1' and so on.  A document without any of these words is in 'other'.
    """
    names = materialize(tf.select("name").distinct(), "names")
    shared = document_frequency(tf, distinct_names=False).where(
        (F.col("df") >= 2) & (F.col("df") <= names.count() / 2)).orderBy(F.desc("df"), "word").limit(vocabulary)
    held = tf.join(shared.select("word"), "word").groupBy("name").agg(F.sort_array(F.collect_set("word")).alias("words"))
    counted = materialize(HashingTF(inputCol="words", outputCol="held", numFeatures=16 * vocabulary, binary=True)
                          .transform(held).select("name", "held"), "theme-words")
    if counted.isEmpty():
        return names.select("name", F.lit(OTHER).alias("theme"))
    vectors = IDF(inputCol="held", outputCol="features").fit(counted).transform(counted)
    model = KMeans(k=themes, seed=seed, distanceMeasure="cosine").fit(vectors)
    placed = model.transform(vectors).select(
        "name", F.concat(F.lit("theme "), (F.col("prediction") + 1).cast("string")).alias("theme"))
    return names.join(placed, "name", "left").select("name", F.coalesce("theme", F.lit(OTHER)).alias("theme"))
