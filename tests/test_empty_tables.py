"""Every query runs on tables without rows and returns no rows, or zero counts."""

import os

import pyarrow.parquet as pq
import pytest

from termdex.plans import queries as q

TABLES = ["requests", "upload_lines", "term_counts", "df_snapshot", "cloud_files", "documents", "benchmark"]

QUERIES = [
    q.tokenize, q.min_length_filter, q.term_frequency_of_uploads, q.document_presence_of_uploads,
    q.merged_frequencies, q.stored_document_frequency, q.stored_global_term_frequency,
    q.stored_tf_with_global, q.stored_tfidf_batch, q.stored_tfidf_global, q.ingest_uploads,
    q.rebuild_index, q.ingest_then_rebuild, q.delete_documents, q.delete_then_rebuild, q.replay_log,
    q.stored_top_terms, q.stored_weight_map, q.stored_cloud_weights,
    q.stored_counts_weighted_terms, q.stored_document_scores, q.stored_distinct_documents,
    q.upload_scores, q.stored_word_top_documents, q.naming, q.admission, q.duplicates, q.new_lines,
    q.quarantined_lines, q.validation, q.drift, q.stored_draw_clouds, q.stored_cloud_layout,
    q.stored_cloud_render, q.stored_cloud_sink, q.new_document_stats, q.rare, q.common,
    q.documents_top_terms, q.documents_tfidf, q.df_quantiles,
    q.stacked_frequencies, q.clustered_counts, q.labelled_totals, q.scores_through_sql,
    q.stream_term_counts, q.replace_documents, q.monthly_clouds, q.stream_cloud_updates,
    q.theme_clouds, q.search_documents,
]


@pytest.fixture(scope="module")
def empty_root(data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty-tables")
    for t in TABLES:
        table = pq.read_table(os.path.join(data_dir, "sf0.001", f"{t}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(root, f"{t}.parquet"))
    return str(root)


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_no_rows(spark, empty_root, fn):
    assert fn(spark, empty_root).count() == 0


def test_zero_summaries(spark, empty_root):
    assert list(q.stats(spark, empty_root).first()) == [0, 0, 0, 0, 0]
    assert {r.name: r.distinct_words for r in q.vocabulary_size(spark, empty_root).collect()} == {"global": 0}
    assert {r.row_count for r in q.clear_corpus(spark, empty_root).collect()} == {0}
    assert [r.name for r in q.picture_status(spark, empty_root).collect()] == ["global"]
