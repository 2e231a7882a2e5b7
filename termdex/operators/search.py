"""Answering search texts with the documents that score highest for their words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.functions.text import tokens
from termdex.operators.frequencies import document_frequency, term_frequency
from termdex.operators.scoring import rank_within, score_documents
from termdex.operators.tokens import text_words
from termdex.session import materialize

# Scores that agree to this many decimals are equal; sums differ beyond them by the order of their parts.
DECIMALS = 9


def search(docs: DataFrame, texts: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, doc_id, score, matched, rank): the k best of ``docs`` (doc_id, text) for each of ``texts``.

    A document's score is the sum of its scores for the distinct words of a search
    text (item_id, text), ``matched`` the number of those words that it holds.
    Search texts never add to the document frequencies.  Texts that share an item_id
    are one search.  Only the words that are asked for are counted, so few of the
    corpus's words are shuffled, and each task keeps k documents a search.
    """
    asked = texts.select("item_id", F.explode(F.array_distinct(tokens("text"))).alias("word")).distinct()
    words = text_words(docs.withColumn("name", F.col("doc_id")))
    counts = materialize(term_frequency(words.join(asked.select("word").distinct(), "word", "left_semi")),
                         "asked-words")
    scores = score_documents(counts, document_frequency(counts, distinct_names=False))
    found = scores.join(asked, "word").groupBy("item_id", F.col("name").alias("doc_id")).agg(
        F.sum("tfidf").alias("score"), F.count(F.lit(1)).alias("matched"))
    best = rank_within(found, "item_id", [F.desc(F.round("score", DECIMALS)), F.asc("doc_id")], k)
    return best.select("item_id", "doc_id", "score", "matched", "rank")
