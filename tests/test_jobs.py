"""What the index jobs store, read back after each of them."""

import re

import pytest
from pyspark.sql import functions as F

from termdex.operators.clouds import HEAD
from termdex.operators.scoring import tfidf_batch, top_terms, weight_map
from termdex.plans import jobs
from termdex.plans import queries as q
from termdex.plans.index import CorpusIndex
from termdex.schemas import TF

EMPTY = HEAD + "</svg>"


def words_drawn(index):
    return {r.name: sorted(re.findall(">([^<]+)</text>", r.svg)) for r in index.clouds().collect()}


def test_jobs_keep_counts_frequencies_and_clouds_current(spark):
    index = CorpusIndex.create(spark)
    first = spark.createDataFrame([("a", "data", 2), ("a", "text", 1), ("b", "data", 4)], TF)
    names = spark.createDataFrame([("a",), ("b",), ("blank",), ("void",)], "name string")
    scores = jobs.ingest(index, first, "1", names=names)
    assert {tuple(r) for r in scores.collect()} == {("a", "data", 1.0), ("a", "text", 1.0), ("b", "data", 2.0)}
    assert sorted(index.tf().collect()) == sorted(first.collect())
    assert dict(index.df().collect()) == {"data": 2, "text": 1}
    clouds = {"a": ["data", "text"], "b": ["data"], "blank": [], "void": []}
    assert words_drawn(index) == clouds
    jobs.ingest(index, first, "1", names=names)  # the same batch again
    assert index.tf().count() == 3

    jobs.rebuild(index)
    assert words_drawn(index) == clouds | {"global": ["data", "text"]}
    assert index.clouds().where(F.col("svg") == EMPTY).count() == 2
    assert ("global", "data", 3.0) in {tuple(r) for r in index.tfidf().collect()}

    index.keep_names(index.tf())
    jobs.delete(index, spark.createDataFrame([("a",), ("void",), ("unknown",)], "name string"))
    assert [r.name for r in index.names().collect()] == ["b"]
    assert dict(index.df().collect()) == {"data": 1}
    assert words_drawn(index) == {"b": ["data"], "blank": [], "global": ["data", "text"]}
    jobs.rebuild(index)
    assert words_drawn(index) == {"b": ["data"], "blank": [], "global": ["data"]}
    assert {r.row_count for r in jobs.clear(index).collect()} == {0}
    assert index.wordless().count() == 0 and index.names().count() == 0


def test_upload_job_stores_its_report_and_clouds(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    stored = []
    q_index = q._stored_index

    def kept(*args, **more):
        stored.append(q_index(*args, **more))
        return stored[-1]

    with pytest.MonkeyPatch.context() as m:
        m.setattr(q, "_stored_index", kept)
        names = {r.name for r in q.ingest_uploads(spark, root).select("name").distinct().collect()}
    report = stored[0].read_report("uploads").collect()
    assert sorted(report) == sorted(q.duplicates(spark, root).collect())
    accepted = {r.name for r in report if r.status == "accepted"}
    assert {r.name for r in stored[0].clouds().collect()} == accepted >= names


def test_weight_maps_hold_the_top_words(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    want = {}
    for r in top_terms(tfidf_batch(q.stored_counts(spark, root))).collect():
        want.setdefault(r.name, {})[r.word] = r.tfidf
    assert want and {r.name: r.weights for r in q.stored_weight_map(spark, root).collect()} == want
    assert {r.name for r in weight_map(spark.createDataFrame([("a", "data", 1.0)], "name string, word string, tfidf double"))
            .collect()} == {"a"}


def test_estimates_lie_close_to_the_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    tf = q.stored_counts(spark, root)
    exact = {r.name: r.n for r in tf.groupBy("name").agg(F.count_distinct("word").alias("n")).collect()}
    exact["global"] = tf.select("word").distinct().count()
    columns = q.vocabulary_size(spark, root)
    for name, size in columns.select(columns.columns[0], columns.columns[1]).collect():
        assert abs(size - exact[name]) <= 0.05 * exact[name]
    df = sorted(r[0] for r in q.stored_document_frequency(spark, root).select("df").collect())
    for row in q.df_quantiles(spark, root).collect():
        at, value = row[0], row[1]
        assert df[max(0, int((at - 0.02) * len(df)))] <= value <= df[min(len(df) - 1, int((at + 0.02) * len(df)))]


def test_stream_tells_which_batch_drew_each_cloud(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = q.stream_cloud_updates(spark, root).collect()
    accepted = {(r.name, r.request_id) for r in q.accepted(spark, root).collect()}
    assert {(r.name, r.request_id) for r in got} == accepted and all(0 <= r.words <= 200 for r in got)
