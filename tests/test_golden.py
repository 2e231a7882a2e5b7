"""The three-document corpus: batch scores, arrival scores, delete and rebuild."""

from fractions import Fraction

from pyspark.sql import functions as F
from termdex.operators.frequencies import term_frequency
from termdex.operators.scoring import tfidf_batch, top_terms
from termdex.operators.tokens import text_words
from termdex.plans import jobs
from termdex.plans.index import CorpusIndex

DOCS = [("a", 1, "Spark spark data the"), ("b", 2, "data cloud CLOUD cloud"),
        ("c", 3, "Spark, data; data! word")]

BATCH = {("a", "spark"): 1, ("a", "data"): Fraction(1, 3), ("b", "cloud"): 3,
         ("b", "data"): Fraction(1, 3), ("c", "word"): 1, ("c", "data"): Fraction(2, 3),
         ("c", "spark"): Fraction(1, 2), ("global", "cloud"): 3, ("global", "spark"): Fraction(3, 2),
         ("global", "data"): Fraction(4, 3), ("global", "word"): 1}
ARRIVAL = {("a", "spark"): 2, ("a", "data"): 1, ("b", "cloud"): 3, ("b", "data"): Fraction(1, 2),
           ("c", "data"): Fraction(2, 3), ("c", "spark"): Fraction(1, 2), ("c", "word"): 1}
AFTER_DELETE = {("a", "spark"): 1, ("a", "data"): Fraction(1, 2), ("c", "data"): 1,
                ("c", "spark"): Fraction(1, 2), ("c", "word"): 1, ("global", "spark"): Fraction(3, 2),
                ("global", "data"): Fraction(3, 2), ("global", "word"): 1}


def _tf(spark, with_seq=False):
    docs = spark.createDataFrame(DOCS, "name string, seq long, text string")
    keep = ("name", "seq") if with_seq else ("name",)
    words = text_words(docs, keep=keep)
    if with_seq:
        return words.groupBy("name", "seq", "word").agg(F.count(F.lit(1)).alias("counts"))
    return term_frequency(words)


def _as_dict(df):
    return {(r.name, r.word): r.tfidf for r in df.collect()}


def _check(got, want):
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - float(v)) < 1e-12, k


def test_batch_scores(spark):
    _check(_as_dict(tfidf_batch(_tf(spark))), BATCH)


def test_ranking_breaks_ties_by_word(spark):
    top = top_terms(tfidf_batch(_tf(spark)), k=10).where("name = 'global'").orderBy("rank").collect()
    assert [r.word for r in top] == ["cloud", "spark", "data", "word"]


def test_delete_then_rebuild(spark):
    index = CorpusIndex.create(spark)
    index.append_tf(_tf(spark), "docs")
    jobs.delete(index, spark.createDataFrame([("b",)], "name string"))
    _check(_as_dict(jobs.rebuild(index, draw=False)), AFTER_DELETE)
    top = top_terms(index.tfidf(), k=1).collect()
    assert {(r.name, r.word) for r in top} == {("a", "spark"), ("c", "data"), ("global", "data")}
