"""Document quality from two views that teach each other.

One classifier reads the text: its words and the shapes of its words.  The other
reads what a page record tells without the text: language, source, size and
layout figures.  Each labels the unlabelled documents that it is surest of, and
the other learns from them in its next round (co-training).  Held-back labelled
documents calibrate both views and weigh them against each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termdex.llm.hashing import LOWER, Words
from termdex.llm.labelled import sample_labels
from termdex.llm.tokenizing import slices
from termdex.llm.toxicity import LETTER, logistic

WORD_BUCKETS, SHAPE_BUCKETS = 1 << 15, 1 << 12
TEXT = WORD_BUCKETS + SHAPE_BUCKETS
CATEGORIES = 64
# Kinds of bytes for word shapes: upper case, lower case, digit; other bytes stand for themselves.
SHAPE = LOWER.copy()
SHAPE[65:91], SHAPE[97:123], SHAPE[48:58], SHAPE[128:] = 65, 97, 48, 97
METADATA = 10 + 2 * CATEGORIES


def text_view(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of each text: buckets, their weights, and where each text ends."""
    shape = SHAPE[words.data]
    changes = np.diff(shape, prepend=0) != 0
    changes[words.first] = True
    word = words.spans(LOWER[words.data], LETTER[words.data]) % np.uint64(WORD_BUCKETS)
    form = words.spans(shape, changes) % np.uint64(SHAPE_BUCKETS)
    of = np.repeat(np.arange(len(words.ends)), words.ends - words.starts) * TEXT
    keys, times = np.unique(np.concatenate([of + word.astype(np.int64),
                                            of + form.astype(np.int64) + WORD_BUCKETS]),
                            return_counts=True)
    ends = np.searchsorted(keys, np.arange(1, len(words.ends) + 1) * TEXT)
    size = np.maximum(words.ends - words.starts, 1)[keys // TEXT]
    return (keys % TEXT).astype(np.int32), np.sqrt(times / size).astype(np.float32), ends


def metadata_view(words: Words, langs: list[str | None], sources: list[str | None]) -> np.ndarray:
    """Dense features of each page record: size, layout figures, language and source."""
    data, n = words.data, len(words.ends)
    bounds = np.concatenate([[0], words.text_ends[:-1]]).astype(np.int64)
    sizes = np.diff(bounds, append=len(data))
    share = lambda what: np.add.reduceat(what.astype(np.int64), bounds) / sizes
    number = np.maximum(words.ends - words.starts, 1)
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in
                         zip(words.starts, words.ends, strict=True)]) / number
    lines = share(data == 10) * sizes
    out = np.zeros((n, METADATA))
    columns = [np.ones(n), np.log1p(sizes) / 10, np.log1p(lines) / 5, np.log1p(sizes / lines) / 10,
               share((data >= 65) & (data < 91)) * 4, share((data >= 48) & (data < 58)) * 4,
               share(~LETTER[data]) * 4, distinct * 2, sizes / number / 10, distinct**2]
    out[:, :10] = np.stack(columns, 1)
    for at, values in ((10, langs), (10 + CATEGORIES, sources)):
        out[np.arange(n), [at + zlib.crc32((v or "").encode()) % CATEGORIES for v in values]] = 0.3
    return out


@dataclass
class QualityModel:
    """Weights of both views, and (bias, text, metadata) to combine their logits."""

    text: np.ndarray
    metadata: np.ndarray
    combine: np.ndarray

    def logits(self, words: Words, langs: list, sources: list) -> np.ndarray:
        at, value, ends = text_view(words)
        total = np.concatenate([[0.0], np.cumsum(self.text[at] * value)])
        text = np.diff(total[ends], prepend=0.0) + self.text[-1]
        return np.stack([text, metadata_view(words, langs, sources) @ self.metadata], 1)

    def combined(self, logits: np.ndarray) -> np.ndarray:
        return logistic(self.combine[0] + np.clip(logits, -20, 20) @ self.combine[1:])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 3_000, pool: int = 2_000,
                rounds: int = 3, sure: float = 0.97) -> QualityModel:
    """Fit to at most ``rows`` labelled documents (doc_id, quality) and ``pool`` others.

    A fifth of the labelled rows is held back for calibration.  Without both
    labels, every document scores 0.5 or more.
    """
    known = sample_labels(labels, "quality", rows, 0.6)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null")
    others = ids.join(labels.select(F.col("doc_id").cast("long")), "doc_id", "left_anti") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(pool).select("doc_id", F.lit(-1).alias("label"))
    chosen = F.broadcast(known.union(others))  # at most ``rows + pool`` rows
    found = _rows(docs).join(chosen, "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in slices(texts):
                part, w = batch.slice(a, b - a), Words(texts[a:b])
                at, value, ends = text_view(w)
                begins = np.concatenate([[0], ends[:-1]])
                meta = metadata_view(w, part["lang"].to_pylist(), part["source"].to_pylist())
                spans = list(zip(begins, ends, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["label"], pa.array([at[x:y].tobytes() for x, y in spans]),
                     pa.array([value[x:y].tobytes() for x, y in spans]),
                     pa.array([m.tobytes() for m in meta])],
                    names=["doc_id", "label", "at", "value", "meta"])

    rows_ = found.mapInArrow(features, "doc_id long, label int, at binary, value binary, meta binary") \
        .toPandas().sort_values(["doc_id", "at"])
    label = rows_.label.to_numpy()
    held = np.array([zlib.crc32(str(i).encode()) % 5 == 1 for i in rows_.doc_id], bool) & (label >= 0)
    learn = (label >= 0) & ~held
    if len({*label[learn]}) < 2:
        return QualityModel(np.zeros(TEXT + 1), np.zeros(METADATA), np.zeros(3))
    views = [_sparse(rows_["at"], rows_["value"]),
             _dense(np.stack([np.frombuffer(m) for m in rows_.meta]))]
    taught = [np.where(learn, label, -1) for _ in views]
    for last in [False] * rounds + [True]:
        models = [fit(y) for (fit, _), y in zip(views, taught, strict=True)]
        scores = [score(m) for (_, score), m in zip(views, models, strict=True)]
        if not last:
            for one, other in ((0, 1), (1, 0)):
                p = logistic(scores[one])
                certain = (label < 0) & (np.maximum(p, 1 - p) >= sure)
                taught[other] = np.where(certain, p >= 0.5, taught[other])
    z = np.clip(np.stack(scores, 1), -20, 20)
    test = held if len({*label[held]}) == 2 else learn
    combine = _logistic_regression(np.column_stack([np.ones(test.sum()), z[test]]), label[test], 1e-3)
    return QualityModel(models[0], models[1], combine)


def _logistic_regression(x: np.ndarray, y: np.ndarray, decay: float) -> np.ndarray:
    """Newton's method for a few features."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = logistic(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + decay * len(y) * np.eye(len(w)),
                               x.T @ (p - y) + decay * len(y) * w)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return w


def _dense(x: np.ndarray):
    return (lambda y: _logistic_regression(x[y >= 0], y[y >= 0], 1e-5)), (lambda w: x @ w)


def _sparse(at: list[bytes], value: list[bytes], passes: int = 100, rate: float = 0.3):
    """Gradient descent with a step size per weight for sparse rows; the last weight is the bias."""
    sizes = np.array([len(a) // 4 for a in at])
    row = np.repeat(np.arange(len(sizes)), sizes)
    col, x = np.frombuffer(b"".join(at), np.int32), np.frombuffer(b"".join(value), np.float32)

    def score(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, w[col] * x, len(sizes)) + w[-1]

    def fit(y: np.ndarray) -> np.ndarray:
        w, past, known = np.zeros(TEXT + 1), np.full(TEXT + 1, 1e-8), y >= 0
        for _ in range(passes):
            slope = np.where(known, logistic(score(w)) - y, 0.0) / known.sum()
            g = np.append(np.bincount(col, slope[row] * x, TEXT), slope.sum()) + 1e-6 * w
            past += g * g
            w -= rate * g / np.sqrt(past)
        return w

    return fit, score


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       "lang", "source")


def quality(model: QualityModel, text: Column, lang: Column, source: Column) -> Column:
    """Struct of score (0 to 1, higher is better), text_score and metadata_score, each view's own.

    Null texts, languages and sources count as empty.
    """
    def run(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        texts, langs, sources = ([t or "" for t in c.to_pylist()] for c in (text, lang, source))
        z = np.concatenate([np.zeros((0, 2)), *(
            model.logits(Words(texts[a:b]), langs[a:b], sources[a:b]) for a, b in slices(texts))])
        return pa.StructArray.from_arrays(
            [pa.array(x) for x in (model.combined(z), *logistic(z).T)],
            names=["score", "text_score", "metadata_score"])

    return F.arrow_udf(run, "score double, text_score double, metadata_score double")(text, lang, source)
