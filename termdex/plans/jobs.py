"""The index jobs: ingest new documents, rebuild all scores, delete documents, clear.

Each job reads the stored tables it needs, writes its results back through
:class:`~termdex.plans.index.CorpusIndex` and returns a DataFrame over what it
stored.  Results written once are read back rather than recomputed, which
also cuts the lineage of long jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.operators.clouds import cloud_layout, cloud_render, with_empty_clouds
from termdex.operators.frequencies import df_merge, document_frequency, word_stats
from termdex.operators.scoring import (TOP_K, cloud_weights, score_documents, scores_with_global,
                                       top_terms)
from termdex.plans.index import CorpusIndex
from termdex.schemas import GLOBAL
from termdex.session import materialize


def draw_clouds(scores: DataFrame, k: int = TOP_K) -> DataFrame:
    """(name, svg) for every name of ``scores``: top-k, relative weights, layout, picture."""
    return cloud_render(cloud_layout(cloud_weights(top_terms(scores, k))))


def ingest(index: CorpusIndex, new_tf: DataFrame, batch: str | None = None,
           draw: bool = True, names: DataFrame | None = None) -> DataFrame:
    """Add new documents' counts to the index and score them.

    The counts are appended as one batch, the stored frequencies are replaced
    by the stored ones plus the new documents' presence (one merge for the
    whole batch), and the new documents are scored against the merged
    frequencies.  Earlier documents keep their scores and clouds.  ``names`` are
    the new documents; those without words get an empty cloud.
    """
    batch = batch or uuid.uuid4().hex[:12]
    index.append_tf(new_tf, batch)
    added = index.tf_batch(batch)
    index.replace("df", df_merge(index.df(), added), reads_itself=True)
    scores = score_documents(added, index.df())
    if names is not None:
        index.add_wordless(names, added)
    if draw:
        drawn = draw_clouds(scores)
        if names is not None:
            drawn = with_empty_clouds(materialize(drawn, "clouds"), names)
        index.put_clouds(drawn)
    return scores


def rebuild(index: CorpusIndex, draw: bool = True, label: str = GLOBAL,
            names: DataFrame | None = None) -> DataFrame:
    """Recompute frequencies, every score and every cloud from the stored counts.

    The index keeps one row per (name, word), so one aggregate by word gives both
    the frequencies and the totals of the pseudo-document.  Documents without
    words get an empty cloud: those the index knows of and any among ``names``.
    """
    tf = index.tf()
    stats = materialize(word_stats(tf, distinct_names=False), "word-stats")
    index.replace("df", stats)
    index.replace("tfidf", scores_with_global(tf, stats, label))
    scores = index.tfidf()
    if draw:
        if names is not None:
            index.add_wordless(names, tf)
        index.replace_clouds(with_empty_clouds(materialize(draw_clouds(scores), "clouds"), index.wordless()))
    return scores


def delete(index: CorpusIndex, names: DataFrame, refresh: bool = True) -> DataFrame:
    """Remove documents by exact name: their counts and clouds.

    The frequencies are refreshed too, unless a rebuild follows that does it.
    """
    index.delete_names(names)
    index.drop_clouds(names)
    if refresh:
        index.replace("df", document_frequency(index.tf(), distinct_names=False))
    return index.df()


def clear(index: CorpusIndex) -> DataFrame:
    """Empty counts, frequencies, scores and clouds; return each table's row count."""
    index.clear()
    return index.counts()
