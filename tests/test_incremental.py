"""Incremental maintenance equals recomputation; index writes are idempotent."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from termdex.operators.frequencies import df_merge, document_frequency
from termdex.plans import jobs
from termdex.plans.index import CorpusIndex
from termdex.schemas import TF

WORDS = ["data", "spark", "cloud", "word", "text", "index", "score"]


def _corpus(seed, n_docs=12):
    rng = random.Random(seed)
    rows = []
    for d in range(n_docs):
        for w in rng.sample(WORDS, rng.randint(1, len(WORDS))):
            rows.append((f"d{d}", w, rng.randint(1, 5)))
    return rows


def _df_dict(df):
    return {r.word: r.df for r in df.collect()}


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), cut=st.integers(1, 11))
def test_merged_frequencies_equal_recomputed(spark, seed, cut):
    rows = _corpus(seed)
    names = sorted({r[0] for r in rows})
    old = [r for r in rows if r[0] in names[:cut]]
    new = [r for r in rows if r[0] not in names[:cut]]
    tf_old = spark.createDataFrame(old, TF)
    tf_new = spark.createDataFrame(new, TF)
    merged = df_merge(document_frequency(tf_old), tf_new)
    assert _df_dict(merged) == _df_dict(document_frequency(spark.createDataFrame(rows, TF)))


def test_same_batch_twice_changes_nothing(spark):
    index = CorpusIndex.create(spark)
    tf = spark.createDataFrame(_corpus(1), TF)
    index.append_tf(tf, "b1")
    index.append_tf(tf, "b1")
    assert index.tf().count() == tf.count()


def test_delete_then_rebuild_equals_never_indexed(spark):
    rows = _corpus(11)
    gone = {"d3", "d5"}
    a = CorpusIndex.create(spark)
    a.append_tf(spark.createDataFrame(rows, TF), "all")
    jobs.delete(a, spark.createDataFrame([(n,) for n in gone], "name string"))
    b = CorpusIndex.create(spark)
    b.append_tf(spark.createDataFrame([r for r in rows if r[0] not in gone], TF), "kept")
    got = sorted(jobs.rebuild(a, draw=False).collect())
    want = sorted(jobs.rebuild(b, draw=False).collect())
    assert got == want


def test_put_clouds_replaces_only_given_names(spark):
    index = CorpusIndex.create(spark)
    index.replace_clouds(spark.createDataFrame([("a", "old-a"), ("b", "old-b")], "name string, svg string"))
    index.put_clouds(spark.createDataFrame([("b", "new-b"), ("c", "new-c")], "name string, svg string"))
    got = {r.name: r.svg for r in index.clouds().collect()}
    assert got == {"a": "old-a", "b": "new-b", "c": "new-c"}


def test_clear_keeps_definitions(spark):
    index = CorpusIndex.create(spark)
    index.append_tf(spark.createDataFrame(_corpus(2), TF), "x")
    first = {r.table_name: r.row_count for r in jobs.clear(index).collect()}
    second = {r.table_name: r.row_count for r in jobs.clear(index).collect()}
    assert first == second == {"tf": 0, "df": 0, "tfidf": 0, "clouds": 0}
    assert index.tf().schema.fieldNames() == ["name", "word", "counts"]
    assert index.tf().where(F.col("name") == "x").count() == 0


def test_delete_can_empty_a_whole_batch(spark):
    index = CorpusIndex.create(spark)
    index.append_tf(spark.createDataFrame([("a", "data", 1), ("a", "word", 2)], TF), "one")
    index.append_tf(spark.createDataFrame([("b", "data", 3), ("c", "text", 1)], TF), "two")
    jobs.delete(index, spark.createDataFrame([("a",), ("c",), ("nobody",)], "name string"))
    assert sorted(index.tf().collect()) == [("b", "data", 3)]
    assert {r.word: r.df for r in index.df().collect()} == {"data": 1}
