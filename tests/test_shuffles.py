"""Texts and lines are dealt so that their words are counted without moving them twice."""

from pyspark.sql import functions as F

from termdex.operators import tokens, uploads
from termdex.operators.frequencies import term_frequency
from termdex.plans import queries


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def tables_folder(spark, top):
    """Made-up uploads: two files of a few lines, one of them with a repeated line and one without text."""
    spark.createDataFrame([(1, None, "upload", "a.txt", 10), (2, None, "upload", "b.txt", 10)],
                          "request_id long, at timestamp, kind string, file_path string, size_bytes long"
                          ).write.parquet(f"{top}/requests.parquet")
    lines = [(1, n, "some words here") for n in range(20)] + [(2, n, "other words") for n in range(20)]
    spark.createDataFrame([*lines, lines[0], (2, 20, None)], "upload_id long, line_no long, line string"
                          ).write.parquet(f"{top}/upload_lines.parquet")
    spark.createDataFrame([], "name string, word string, counts long").write.parquet(f"{top}/term_counts.parquet")
    spark.createDataFrame([("words", 3)], "word string, df long").write.parquet(f"{top}/df_snapshot.parquet")
    return top


def test_uploads_are_counted_once_for_their_scores(spark, scratch):
    scores = queries.upload_scores(spark, tables_folder(spark, scratch))
    assert not [f for f in scores.inputFiles() if "upload_lines" in f]
    assert {(r.name, r.word): r.tfidf for r in scores.collect()} == {
        ("a", "some"): 20.0, ("a", "words"): 4.0, ("a", "here"): 20.0, ("b", "other"): 20.0, ("b", "words"): 4.0}


def test_lines_of_a_file_stay_together(spark, scratch):
    top = tables_folder(spark, scratch)
    accepted = spark.createDataFrame([(1, "a"), (2, "b")], "request_id long, name string")
    lines = uploads.document_lines(spark.read.parquet(f"{top}/upload_lines.parquet"), accepted)
    assert lines.count() == 40
    assert lines.select("upload_id", F.spark_partition_id()).distinct().count() == 2


def test_document_stats_count_lines_and_words(spark, scratch):
    stats = queries.new_document_stats(spark, tables_folder(spark, scratch))
    assert sorted(map(tuple, stats.collect())) == [("a", 20, 60, 3), ("b", 20, 40, 2)]


def test_words_are_counted_where_their_text_is(spark):
    docs = spark.createDataFrame([("1", "some words some", 1), ("2", "words", 2), ("3", None, 3)],
                                 "name string, text string, seq long")
    counts = term_frequency(tokens.text_words(tokens.by_document(docs, "name")))
    assert exchanges(counts) == 1
    assert sorted(map(tuple, counts.collect())) == [("1", "some", 2), ("1", "words", 1), ("2", "words", 1)]
