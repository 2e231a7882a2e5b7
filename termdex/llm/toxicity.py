"""Toxic documents, and the sentences that make them so, learnt from document labels only.

Multiple-instance learning: a document is toxic if at least one of its sentences
is.  A logistic model scores each sentence by its words, and noisy-or combines
them: 1 minus the product of (1 - sentence score).  Both are fitted together to
the documents' labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termdex.llm.hashing import LOWER, Words
from termdex.llm.labelled import sample_labels
from termdex.llm.tokenizing import slices

BUCKETS = 1 << 18
# A sentence's log odds before fitting.
FIRST_BIAS = -10.0
# Standard deviations by which a feature must be more frequent in toxic documents to count.
SIGNIFICANT = 3.0
# Bytes of a word's beginning that count as its stem.
STEM = 4
# Bytes that count in a word: ASCII letters and digits, and everything beyond ASCII.
LETTER = np.array([chr(i).isalnum() or i > 127 for i in range(256)])
SENTENCE_END = np.isin(np.arange(256), list(b".!?"))


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of each sentence: buckets of its words and of their first letters.

    Returns the buckets, where each sentence begins in them, and its first word.
    A sentence ends with a word that ends in a full stop, question or
    exclamation mark, at a line end, or with the text.
    """
    small, letter = LOWER[words.data], LETTER[words.data]
    count = np.cumsum(letter, dtype=np.int32)
    before = np.concatenate([[0], count[words.first] - letter[words.first]])
    place = count - np.repeat(before, np.diff(words.first, prepend=0, append=len(count)))
    whole = words.spans(small, letter) % np.uint64(BUCKETS // 2)
    stem = words.spans(small, letter & (place <= STEM)) % np.uint64(BUCKETS // 2)
    last = SENTENCE_END[words.data[words.last - 1]] | (words.data[words.last] == 10)
    first = np.union1d(np.flatnonzero(last) + 1, words.starts)
    first = first[first < len(whole)].astype(np.int64)
    of = np.repeat(np.arange(len(first)), np.diff(first, append=len(whole))) * BUCKETS
    keys = np.unique(np.concatenate([of + whole.astype(np.int64),
                                     of + stem.astype(np.int64) + BUCKETS // 2]))
    starts = np.searchsorted(keys, np.arange(len(first)) * BUCKETS)
    return (keys % BUCKETS).astype(np.int32), starts, first


class ToxicityModel:
    """``weights`` by word bucket and a ``bias`` for a sentence."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def sentence_scores(self, buckets: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0)
        return logistic(self.bias + np.add.reduceat(self.weights[buckets].astype(float), starts))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def noisy_or(scores: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """1 minus the product of (1 - score) over each range of scores; 0 for an empty range."""
    logs = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(scores, 1 - 1e-9)))])
    return np.clip(-np.expm1(logs[ends] - logs[starts]), 0.0, 1.0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 5_000, passes: int = 80,
                 rate: float = 0.3, decay: float = 1e-4) -> ToxicityModel:
    """Fit the model to at most ``rows`` labelled documents (doc_id, toxic).

    Only their word buckets reach the driver.  Without documents of both labels
    the model scores every text close to 0.
    """
    chosen = F.broadcast(sample_labels(labels, "toxic", rows, 0.3))  # at most ``rows`` rows

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in slices(texts):
                w = Words(texts[a:b])
                found, starts, first = sentences(w)
                bounds, out = np.append(starts, len(found)), []
                for x, y in np.searchsorted(first, np.stack([w.starts, w.ends], 1)):
                    out.append((found[bounds[x]:bounds[y]].tobytes(),
                                (starts[x:y] - bounds[x]).astype(np.int32).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][a:b], batch["label"][a:b], pa.array([o[0] for o in out], pa.binary()),
                     pa.array([o[1] for o in out], pa.binary())],
                    names=["doc_id", "label", "words", "starts"])

    found = (docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
             .join(chosen, "doc_id").mapInArrow(
                 buckets, "doc_id long, label int, words binary, starts binary")
             .toPandas().sort_values(["doc_id", "words"]))
    found = found[found.words.str.len() > 0]
    if found.label.nunique() < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -12.0)
    sizes = found.words.str.len().to_numpy() // 4
    base = np.cumsum(sizes) - sizes
    words = np.frombuffer(b"".join(found.words), np.int32)
    parts = [np.frombuffer(s, np.int32) for s in found.starts]
    starts = np.concatenate([s + b for s, b in zip(parts, base, strict=True)])
    ends = np.cumsum([len(s) for s in parts])
    return _fit(words, starts, ends, found.label.to_numpy(), passes, rate, decay)


def _fit(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, label: np.ndarray, passes: int,
         rate: float, decay: float) -> ToxicityModel:
    """Gradient descent with a step size per weight (Adam) on the noisy-or's log loss."""
    counts = np.diff(starts, append=len(words))
    of = np.repeat(np.arange(len(starts)), counts)
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    # Only features that toxic documents hold significantly more often take part; the rest weigh 0.
    pairs = np.unique(words.astype(np.int64) * len(ends) + doc[of])
    feature, toxic = pairs // len(ends), label[pairs % len(ends)] == 1
    held = np.stack([np.bincount(feature[toxic], minlength=BUCKETS),
                     np.bincount(feature[~toxic], minlength=BUCKETS)]).astype(float)
    size = np.array([(label == 1).sum(), (label != 1).sum()], float)
    share = held.sum(0) / size.sum()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / size).sum())
    used = np.flatnonzero((held[0] / size[0] - held[1] / size[1]) / spread >= SIGNIFICANT)
    place = np.full(BUCKETS, len(used))
    place[used] = np.arange(len(used))
    at = place[words]
    first = np.concatenate([[0], ends[:-1]])
    theta = np.zeros(len(used) + 2)
    theta[-1] = FIRST_BIAS
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    balance = np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9))
    for t in range(1, passes + 1):
        p = logistic(theta[-1] + np.add.reduceat(theta[at], starts))
        whole = np.maximum(noisy_or(p, first, ends), 1e-9)
        slope = np.where(label == 1, -(1 - whole) / whole, 1.0) * balance / len(label)
        per_sentence = slope[doc] * p
        gradient = np.append(np.bincount(at, per_sentence[of], len(used) + 1), per_sentence.sum())
        gradient[:-1] += decay * theta[:-1]
        gradient[-2] = 0
        m = 0.9 * m + 0.1 * gradient
        v = 0.99 * v + 0.01 * gradient**2
        theta -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-7)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = theta[:-2]
    return ToxicityModel(weights, float(theta[-1]))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Struct of score (0 to 1) and ``sentences``, those that score 0.5 or more.

    A null text or one without words scores 0.
    """
    def run(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        scores, told = [], []
        for a, b in slices(texts):
            w = Words(texts[a:b])
            buckets, starts, begins = sentences(w)
            p = model.sentence_scores(buckets, starts)
            first, end = np.searchsorted(begins, w.starts), np.searchsorted(begins, w.ends)
            scores.append(noisy_or(p, first, end))
            close = np.append(begins[1:], len(w.hashes)) - 1
            part: list[list[str]] = [[] for _ in range(b - a)]
            for s in np.flatnonzero(p >= 0.5):
                span = w.data[w.first[begins[s]]:w.last[close[s]]].tobytes()
                part[np.searchsorted(end, s, "right")].append(span.decode("utf-8", "replace"))
            told += part
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(scores or [[]]), pa.float64()), pa.array(told, pa.list_(pa.string()))],
            names=["score", "sentences"])

    return F.arrow_udf(run, "score double, sentences array<string>")(text)
