"""Named queries over a tables folder.

Every function takes a session and the folder holding the service tables
(see :mod:`termdex.sources.tables`) and returns a DataFrame.  Jobs that keep an
index (ingest, rebuild, delete, clear, cloud storage) first import the stored
counts and frequencies into a fresh index under the session's work folder, then
run against it and return what they stored.  Rows of the stored counts named
'global' are an old user's upload colliding with the reserved pseudo-document;
they are ignored everywhere except by the validation query that reports them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termdex.operators import (clouds, quality, replay, scoring, search, themes,
                               tokens, uploads)
from termdex.operators.frequencies import (cluster_by_word, document_frequency, document_presence,
                                           documents_only, global_term_frequency, label_document,
                                           term_frequency)
from termdex.operators.frequencies import df_merge as merge_frequencies
from termdex.operators.frequencies import tf_with_global as add_global
from termdex.plans import jobs
from termdex.plans.index import CorpusIndex, import_tables
from termdex import schemas
from termdex.schemas import GLOBAL
from termdex.session import materialize
from termdex.sources import tables
from termdex.streaming.uploads import UploadStreamJob, run_upload_stream, table_stream


# -- shared inputs ------------------------------------------------------------------------
def stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored counts without rows under the reserved label."""
    return documents_only(tables.term_counts(spark, root))


def accepted(spark: SparkSession, root: str) -> DataFrame:
    """(request_id, name) of uploads that become new documents."""
    return uploads.accepted_uploads(tables.requests(spark, root), tables.term_counts(spark, root))


def new_document_lines(spark: SparkSession, root: str) -> DataFrame:
    return uploads.document_lines(tables.upload_lines(spark, root), accepted(spark, root))


def new_counts(spark: SparkSession, root: str) -> DataFrame:
    """(name, word, counts) of the accepted uploads."""
    return uploads.upload_term_frequency(new_document_lines(spark, root))


def corpus_counts(spark: SparkSession, root: str) -> DataFrame:
    """(name, word, counts) of the shared documents table, name = id as a string.

    Tokenising is the expensive step and the scores read the counts twice, so
    the counts are written once to the work folder.
    """
    docs = tokens.by_document(tables.documents(spark, root), "name")
    return materialize(term_frequency(tokens.text_words(docs)), "corpus-counts")


# -- tokens and counts ------------------------------------------------------------------
def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return tokens.tokenize(tables.upload_lines(spark, root))


def min_length_filter(spark: SparkSession, root: str) -> DataFrame:
    return tokens.min_length_filter(tokenize(spark, root))


def term_frequency_of_uploads(spark: SparkSession, root: str) -> DataFrame:
    return new_counts(spark, root)


def document_presence_of_uploads(spark: SparkSession, root: str) -> DataFrame:
    return document_presence(new_counts(spark, root))


def stored_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return document_frequency(stored_counts(spark, root))


def stored_global_term_frequency(spark: SparkSession, root: str) -> DataFrame:
    return global_term_frequency(stored_counts(spark, root))


def stored_tf_with_global(spark: SparkSession, root: str) -> DataFrame:
    return add_global(stored_counts(spark, root))


def stored_tfidf_batch(spark: SparkSession, root: str) -> DataFrame:
    return scoring.tfidf_batch(stored_counts(spark, root))


def stored_tfidf_global(spark: SparkSession, root: str) -> DataFrame:
    return scoring.tfidf_global(stored_counts(spark, root))


def merged_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Stored frequencies plus the accepted uploads, stored back into an index."""
    index = CorpusIndex.create(spark)
    index.replace("df", tables.df_snapshot(spark, root))
    index.replace("df", merge_frequencies(index.df(), new_counts(spark, root)), reads_itself=True)
    return index.df()


def upload_scores(spark: SparkSession, root: str) -> DataFrame:
    """New documents scored against the snapshot merged with their own presence."""
    new = materialize(new_counts(spark, root), "new-counts")
    merged = merge_frequencies(tables.df_snapshot(spark, root), new)
    return scoring.score_documents(new, merged)


# -- rankings and clouds ------------------------------------------------------------------
def stored_top_terms(spark: SparkSession, root: str) -> DataFrame:
    return scoring.top_terms(stored_tfidf_batch(spark, root))


def stored_weight_map(spark: SparkSession, root: str) -> DataFrame:
    return scoring.weight_map(stored_top_terms(spark, root))


def stored_cloud_weights(spark: SparkSession, root: str) -> DataFrame:
    return scoring.cloud_weights(stored_top_terms(spark, root))


def stored_counts_weighted_terms(spark: SparkSession, root: str) -> DataFrame:
    return scoring.counts_weighted_terms(stored_tf_with_global(spark, root))


def busiest_name(tf: DataFrame) -> str | None:
    """The name with the most rows, ties to the smallest name."""
    row = (tf.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("name")).select("name").first())
    return row[0] if row else None


def stored_document_scores(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    tf = stored_counts(spark, root)
    if name is None:
        name = busiest_name(tf) or GLOBAL
    return scoring.document_scores(tf, name)


def stored_distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    return scoring.distinct_documents(stored_counts(spark, root))


def known_documents(spark: SparkSession, root: str) -> DataFrame:
    """(name): stored document names, accepted upload names and the pseudo-document."""
    stored = stored_counts(spark, root).select("name")
    new = accepted(spark, root).select("name")
    corpus = spark.range(1).select(F.lit(GLOBAL).alias("name"))
    return stored.unionByName(new).unionByName(corpus).distinct()


def picture_status(spark: SparkSession, root: str) -> DataFrame:
    return clouds.cloud_status(known_documents(spark, root), tables.cloud_files(spark, root))


def orphan_pictures(spark: SparkSession, root: str) -> DataFrame:
    return clouds.orphan_clouds(tables.cloud_files(spark, root), known_documents(spark, root))


def stored_word_top_documents(spark: SparkSession, root: str) -> DataFrame:
    tf = stored_counts(spark, root)
    return scoring.word_top_documents(tf, document_frequency(tf))


def stored_cloud_layout(spark: SparkSession, root: str) -> DataFrame:
    return clouds.cloud_layout(stored_cloud_weights(spark, root))


def stored_cloud_render(spark: SparkSession, root: str) -> DataFrame:
    return clouds.cloud_render(stored_cloud_layout(spark, root))


def stored_draw_clouds(spark: SparkSession, root: str) -> DataFrame:
    """Draw every stored document's cloud and 'global', store them, return the stored clouds."""
    index = CorpusIndex.create(spark)
    index.replace_clouds(jobs.draw_clouds(stored_tfidf_batch(spark, root)))
    return index.clouds()


def stored_cloud_sink(spark: SparkSession, root: str) -> DataFrame:
    """Store new clouds of the stored documents over a picture folder that already holds others.

    The existing pictures are those listed in the picture folder (their
    contents are unknown here, so they are kept as empty pictures); documents
    with a new cloud get it, all other names keep what they had.
    """
    index = CorpusIndex.create(spark)
    listed = (tables.cloud_files(spark, root).where(F.col("file_name").endswith(".png"))
              .select(F.expr("substring(file_name, 1, char_length(file_name) - 4)").alias("name"),
                      F.lit("").alias("svg")))
    index.replace_clouds(listed)
    index.put_clouds(jobs.draw_clouds(stored_tfidf_batch(spark, root)))
    return index.clouds()


# -- upload service -----------------------------------------------------------------------
def admission(spark: SparkSession, root: str) -> DataFrame:
    return uploads.upload_admission(tables.requests(spark, root))


def naming(spark: SparkSession, root: str) -> DataFrame:
    return uploads.document_name(tables.requests(spark, root))


def duplicates(spark: SparkSession, root: str) -> DataFrame:
    return uploads.reject_duplicates(tables.requests(spark, root), tables.term_counts(spark, root))


def new_lines(spark: SparkSession, root: str) -> DataFrame:
    return new_document_lines(spark, root)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    return uploads.orphan_lines(tables.upload_lines(spark, root), tables.requests(spark, root))


def new_document_stats(spark: SparkSession, root: str) -> DataFrame:
    acc = materialize(accepted(spark, root), "accepted")
    lines = tables.upload_lines(spark, root)
    # Counting lines takes no text, only whether there is one.
    marks = uploads.document_lines(lines.withColumn("line", F.substring("line", 1, 0)), acc)
    return quality.document_stats(acc, marks, uploads.upload_term_frequency(uploads.document_lines(lines, acc)))


# -- index jobs ---------------------------------------------------------------------------
def _stored_index(spark: SparkSession, root: str, with_df: bool = True) -> CorpusIndex:
    df = tables.df_snapshot(spark, root) if with_df else None
    return import_tables(spark, stored_counts(spark, root), df)


def ingest_uploads(spark: SparkSession, root: str, draw: bool = True) -> DataFrame:
    """The upload job over all pending uploads as one batch."""
    index = _stored_index(spark, root)
    report = duplicates(spark, root)
    index.report("uploads", report)
    acc = index.read_report("uploads").where(F.col("status") == "accepted").select("request_id", "name")
    new = uploads.upload_term_frequency(uploads.document_lines(tables.upload_lines(spark, root), acc))
    return jobs.ingest(index, new, batch="uploads", draw=draw, names=acc)


def rebuild_index(spark: SparkSession, root: str, draw: bool = True) -> DataFrame:
    index = _stored_index(spark, root)
    return jobs.rebuild(index, draw=draw)


def ingest_then_rebuild(spark: SparkSession, root: str, draw: bool = True) -> DataFrame:
    index = _stored_index(spark, root)
    acc = materialize(accepted(spark, root), "accepted")
    new = uploads.upload_term_frequency(uploads.document_lines(tables.upload_lines(spark, root), acc))
    jobs.ingest(index, new, batch="uploads", draw=False, names=acc)
    return jobs.rebuild(index, draw=draw)


def _index_with_uploads(spark: SparkSession, root: str) -> CorpusIndex:
    index = _stored_index(spark, root, with_df=False)
    acc = materialize(accepted(spark, root), "accepted")
    index.append_tf(uploads.upload_term_frequency(
        uploads.document_lines(tables.upload_lines(spark, root), acc)), "uploads")
    index.add_wordless(acc, index.tf_batch("uploads"))
    return index


def delete_documents(spark: SparkSession, root: str) -> DataFrame:
    index = _index_with_uploads(spark, root)
    return jobs.delete(index, uploads.deleted_names(tables.requests(spark, root)))


def delete_then_rebuild(spark: SparkSession, root: str, draw: bool = True) -> DataFrame:
    index = _index_with_uploads(spark, root)
    jobs.delete(index, uploads.deleted_names(tables.requests(spark, root)), refresh=False)
    return jobs.rebuild(index, draw=draw)


def replace_documents(spark: SparkSession, root: str, draw: bool = True) -> DataFrame:
    """The latest upload of each name replaces whatever was stored under it; all is scored again."""
    index = _stored_index(spark, root, with_df=False)
    latest = materialize(uploads.latest_uploads(tables.requests(spark, root)), "latest")
    stored = index.tf().select("name").distinct()
    index.report("replaced", materialize(latest.join(stored, "name", "left_semi").union(
        latest.where("versions > 1").join(stored, "name", "left_anti")), "replaced"))
    jobs.delete(index, latest, refresh=False)
    lines = uploads.document_lines(tables.upload_lines(spark, root), latest)
    index.append_tf(uploads.upload_term_frequency(lines), "uploads")
    return jobs.rebuild(index, draw=draw, names=latest)


def monthly_clouds(spark: SparkSession, root: str, draw: bool = True) -> DataFrame:
    """The 200 words that set each month's uploads apart from the corpus, with a cloud per month."""
    acc = materialize(accepted(spark, root), "accepted")
    new = materialize(uploads.upload_term_frequency(
        uploads.document_lines(tables.upload_lines(spark, root), acc)), "new-counts")
    df = document_frequency(stored_counts(spark, root).unionByName(new))
    months = acc.join(uploads.upload_months(tables.requests(spark, root)), "request_id").select(
        "name", F.col("month").alias("group"))
    scores = materialize(scoring.group_scores(new, months, df), "month-scores")
    if draw:
        CorpusIndex.create(spark).put_clouds(jobs.draw_clouds(scores))
    return scoring.top_terms(scores).withColumnRenamed("name", "month")


def theme_clouds(spark: SparkSession, root: str, draw: bool = True) -> DataFrame:
    """Documents of the index by theme: each theme's size and 200 best words, with a cloud per theme."""
    tf = stored_counts(spark, root).unionByName(new_counts(spark, root)).groupBy("name", "word").agg(
        F.sum("counts").alias("counts"))
    tf = materialize(tf, "counts")
    groups = materialize(themes.document_themes(tf), "themes").withColumnRenamed("theme", "group")
    scores = scoring.group_scores(tf, groups, document_frequency(tf, distinct_names=False))
    top = materialize(scoring.top_terms(scores), "theme-words")
    if draw:
        CorpusIndex.create(spark).put_clouds(jobs.draw_clouds(top))
    sizes = groups.groupBy(F.col("group").alias("name")).agg(F.count(F.lit(1)).alias("documents"))
    return top.join(sizes, "name").select(F.col("name").alias("theme"), "documents", "word", "tfidf", "rank")


def clear_corpus(spark: SparkSession, root: str) -> DataFrame:
    index = _stored_index(spark, root)
    listed = (tables.cloud_files(spark, root).where(F.col("file_name").endswith(".png"))
              .select(F.expr("substring(file_name, 1, char_length(file_name) - 4)").alias("name"),
                      F.lit("").alias("svg")))
    index.replace_clouds(listed)
    return jobs.clear(index)


# -- index checks and summaries -----------------------------------------------------------
def validation(spark: SparkSession, root: str) -> DataFrame:
    return quality.index_validation(tables.term_counts(spark, root))


def drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.df_drift(tables.df_snapshot(spark, root), stored_counts(spark, root))


def stats(spark: SparkSession, root: str) -> DataFrame:
    return quality.corpus_stats(stored_counts(spark, root))


def rare(spark: SparkSession, root: str) -> DataFrame:
    return quality.rare_words(stored_counts(spark, root))


def common(spark: SparkSession, root: str) -> DataFrame:
    return quality.common_words(stored_counts(spark, root))


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_vocabulary_size(stored_counts(spark, root))


def df_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.approx_df_quantiles(stored_counts(spark, root))


# -- the shared documents table as a corpus ------------------------------------------------
def documents_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return scoring.tfidf_batch(corpus_counts(spark, root), distinct_names=False)


def documents_top_terms(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return scoring.top_terms(documents_tfidf(spark, root), k)


def search_documents(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten documents that score highest for the words of each search text of the benchmark table."""
    docs = tokens.spread(tables.read_table(spark, root, "documents"))
    return search.search(docs, tables.read_table(spark, root, "benchmark"), k)


def ingest_corpus(spark: SparkSession, stored_docs: DataFrame, new_docs: DataFrame,
                  draw: bool = False) -> DataFrame:
    """Index ``stored_docs`` (name, text) with exact frequencies, then ingest ``new_docs`` as one batch."""
    stored = term_frequency(tokens.text_words(tokens.by_document(stored_docs, "name")))
    index = CorpusIndex.create(spark)
    index.append_tf(stored, "stored")
    index.replace("df", document_frequency(index.tf(), distinct_names=False))
    new = term_frequency(tokens.text_words(tokens.by_document(new_docs, "name")))
    return jobs.ingest(index, new, batch="new", draw=draw)


def delete_from_corpus(spark: SparkSession, docs: DataFrame, deleted: DataFrame) -> DataFrame:
    """Index ``docs`` (name, text), then delete the names in ``deleted``; returns refreshed frequencies."""
    index = CorpusIndex.create(spark)
    index.append_tf(term_frequency(tokens.text_words(tokens.by_document(docs, "name"))), "stored")
    return jobs.delete(index, deleted)


def replay_log(spark: SparkSession, root: str) -> DataFrame:
    return replay.replay_request_log(tables.requests(spark, root), tables.upload_lines(spark, root),
                              stored_counts(spark, root))


def delete_clouds(spark: SparkSession, root: str) -> DataFrame:
    """Remove the pictures of documents named by delete requests; returns the removed rows.

    A picture goes if its file name is exactly the name of a held document and '.png'.
    """
    files = tables.cloud_files(spark, root)
    held = stored_counts(spark, root).select("name").union(
        duplicates(spark, root).where(F.col("status") == "accepted").select("name"))
    gone = uploads.deleted_names(tables.requests(spark, root)).join(held, "name", "left_semi").select(
        F.concat("name", F.lit(".png")).alias("file_name"))
    removed = materialize(files.join(gone, "file_name", "left_semi"), "clouds-removed")
    materialize(files.join(removed, "file_name", "left_anti"), "cloud-files")
    return removed.select("file_name", "size_bytes", "modified_at")


# -- streams ------------------------------------------------------------------------------
def _arriving(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The requests and the uploaded lines as streams."""
    # A pattern that only the table matches: streams take it whether it is a file or a folder.
    return (table_stream(spark, f"{root.rstrip('/')}/requests.parque[t]", schemas.REQUESTS),
            table_stream(spark, f"{root.rstrip('/')}/upload_lines.parque[t]", schemas.UPLOAD_LINES))


def _stream(spark: SparkSession, root: str, outputs: set, draw: bool = True) -> UploadStreamJob:
    return run_upload_stream(spark, *_arriving(spark, root), stored_counts(spark, root),
                             tables.df_snapshot(spark, root), outputs=outputs, draw=draw)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the upload stream over the tables' request and line files; return the stored frequencies."""
    return _stream(spark, root, {"tf", "df", "clouds"}).index.df()


def stream_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Run the upload stream; return the stored counts (earlier documents plus accepted uploads)."""
    return _stream(spark, root, {"tf"}, draw=False).index.tf()


def stream_arrival_scores(spark: SparkSession, root: str) -> DataFrame:
    """Run the upload stream; return each upload's score as of its arrival."""
    return _stream(spark, root, {"arrival"}, draw=False).arrival_scores()


def stream_cloud_updates(spark: SparkSession, root: str) -> DataFrame:
    """Run the upload stream; return which micro-batch last drew each upload's cloud."""
    return _stream(spark, root, {"clouds"}).cloud_updates()


# -- building blocks over the stored tables -----------------------------------------------
def stacked_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """The stored frequencies stacked on the new documents' presence marks, duplicates kept."""
    return tables.df_snapshot(spark, root).select("word", "df").unionByName(
        document_presence(new_counts(spark, root)))


def clustered_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored counts clustered by word, as written before a store; rows are unchanged."""
    return cluster_by_word(stored_counts(spark, root))


def labelled_totals(spark: SparkSession, root: str) -> DataFrame:
    """Corpus totals per word labelled as one document, the pseudo-document's counts."""
    return label_document(stored_global_term_frequency(spark, root), GLOBAL)


def scores_through_sql(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """One document's scores selected with SQL over named views, the name bound as a parameter."""
    tf = stored_counts(spark, root)
    if name is None:
        name = busiest_name(tf) or GLOBAL
    view = f"tf_{uuid.uuid4().hex[:8]}"
    tf.createOrReplaceTempView(view)
    try:
        return spark.sql(f"""
            WITH mine AS (SELECT word, counts FROM {view} WHERE name = :name),
            frequencies AS (SELECT word, count(DISTINCT name) AS df FROM {view}
                            WHERE word IN (SELECT word FROM mine) GROUP BY word)
            SELECT word, CAST(counts AS DOUBLE) / df AS tfidf FROM mine JOIN frequencies USING (word)
            """, args={"name": name})
    finally:
        spark.catalog.dropTempView(view)
