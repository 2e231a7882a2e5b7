"""Exact ranked word search: sketches rule documents out, whole texts settle the rest.

The index keeps a sketch per document.  Every term of the document is hashed to
a place in each of two rows, and a place keeps the largest frequency that fell
on it.  A term's impact grows with its frequency, so the smaller of its two
places bounds its impact from above, and the sum over a query's terms bounds
the document's score.

A search first scores the documents with the highest bounds by their whole texts.
The k-th best score found is a threshold: only documents with a bound at or above
it can still get among the best, and these are scored too.

Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z
are lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.llm.counting import HashCounts
from termdex.llm.hashing import Words
from termdex.llm.tokenizing import slices
from termdex.session import fresh_dir, materialize

SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Places in each row of a sketch for every distinct term, before rounding up to a power of two.
PLACES = 80
# A sketch keeps frequencies up to this one, which stands for itself and all above.
MOST = 255
# Queries, and characters of them, handled at once.
BLOCK_QUERIES, BLOCK_CHARACTERS = 1_000, 1_000_000
# Cells of the tables in which the bounds of some documents are worked out.
CELLS = 2_000_000


def document_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term hash, frequency) of the distinct terms of each text."""
    doc = np.repeat(np.arange(len(words.ends)), words.ends - words.starts)
    terms, at = np.unique(words.hashes, return_inverse=True)
    pairs, times = np.unique(doc * max(len(terms), 1) + at, return_counts=True)
    doc, at = np.divmod(pairs, max(len(terms), 1))
    return doc, terms[at], times


def places(terms: np.ndarray, width: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where terms fall in the two rows of sketches of ``width``, a power of two up to 2**32."""
    mask = np.asarray(width).astype(np.uint64) - np.uint64(1)
    return (terms & mask).astype(np.int64), ((terms >> np.uint64(32)) & mask).astype(np.int64)


def sketches(documents: int, doc: np.ndarray, terms: np.ndarray, times: np.ndarray) -> list[pa.Array]:
    """The sketch of each document: its width, the filled places of both rows, and what they keep."""
    distinct = np.bincount(doc, minlength=documents)
    width = np.where(distinct, 1 << np.ceil(np.log2(np.maximum(distinct * PLACES, 8))).astype(np.int64), 0)
    starts = np.concatenate([[0], np.cumsum(2 * width)])
    data = np.zeros(starts[-1], np.uint8)
    kept = np.minimum(times, MOST).astype(np.uint8)
    one, two = places(terms, width[doc])
    np.maximum.at(data, starts[doc] + one, kept)
    np.maximum.at(data, starts[doc] + width[doc] + two, kept)
    filled = np.flatnonzero(data)
    cuts = np.searchsorted(filled, starts).astype(np.int32)
    at = (filled - np.repeat(starts[:-1], np.diff(cuts))).astype(np.uint32)
    return [pa.array(width), *[pa.Array.from_buffers(pa.binary(), documents, [
        None, pa.py_buffer(cuts * x.itemsize), pa.py_buffer(x)]) for x in (at, data[filled])]]


def build_index(docs: DataFrame) -> DataFrame:
    """Sketches and term counts of all documents, written to the shared work folder.

    ``docs`` has doc_id and text.  Rows with ``n`` hold one document: its id, number
    of terms and sketch.  The others hold term hashes and how many documents of one
    task have them.  A null text has no terms.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = HashCounts()

        def vocabulary() -> pa.RecordBatch:
            terms, counts = held.pop()
            return pa.RecordBatch.from_arrays(
                [*[pa.nulls(1, pa.int64())] * 3, *[pa.nulls(1, pa.binary())] * 2,
                 pa.array([terms.tobytes()]), pa.array([counts.astype(np.int64).tobytes()])], names=names)

        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in slices(texts):
                words = Words(texts[a:b], SEPARATOR)
                doc, terms, times = document_terms(words)
                held.add(terms, np.ones(len(terms), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][a:b], pa.array(words.ends - words.starts, pa.int64()),
                     *sketches(b - a, doc, terms, times), *[pa.nulls(b - a, pa.binary())] * 2], names=names)
            if held.full:
                yield vocabulary()
        yield vocabulary()

    names = ["doc_id", "n", "width", "places", "kept", "terms", "documents"]
    rows = _texts(docs).mapInArrow(run, "doc_id long, n long, width long, places binary, kept binary, "
                                        "terms binary, documents binary")
    path = fresh_dir(docs.sparkSession, "lexical-index")
    rows.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


class Queries:
    """A block of queries: their distinct ``terms``, and which of these, with what weight, each query has."""

    def __init__(self, texts: list[str]):
        query, terms, _ = document_terms(Words(texts, SEPARATOR))
        self.terms, at = np.unique(terms, return_inverse=True)
        self.picks = np.split(at, np.searchsorted(query, np.arange(1, len(texts))))
        self.weights, self.n_documents, self.n_terms = np.zeros(len(self.terms), np.int64), 0, 0

    def weigh(self, index: DataFrame) -> None:
        """Take the weights of the terms from the documents that hold them."""
        terms = self.terms

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for known, counts in zip(*(batch[c].to_pylist() for c in ("terms", "documents")), strict=True):
                    known, counts = np.frombuffer(known, np.uint64), np.frombuffer(counts, np.int64)
                    _, at, found = np.intersect1d(terms, known, assume_unique=True, return_indices=True)
                    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[found])], names=["at", "df"])

        total = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        self.n_documents, self.n_terms = total
        held = np.zeros(len(terms), np.int64)
        for row in index.where("n is null").select("terms", "documents").mapInArrow(
                run, "at long, df long").groupBy("at").agg(F.sum("df").alias("df")).collect():
            held[row.at] = row.df
        self.weights = np.array([math.floor(1000 * math.log((2 * self.n_documents + 2) / (2 * int(df) + 1)))
                                 for df in held], np.int64)

    def length(self, n: np.ndarray) -> np.ndarray:
        """What a document of ``n`` terms adds below the line of an impact."""
        return 20 * (50 + 50 * n * self.n_documents // max(self.n_terms, 1))

    def scores(self, impacts: np.ndarray) -> np.ndarray:
        """Scores (query, document) from impacts (term, document)."""
        return np.stack([self.weights[p] @ impacts[p] for p in self.picks])


def _bounded(index: DataFrame, block: Queries, least: np.ndarray, best: int | None = None) -> DataFrame:
    """(query, doc_id, bound) of bounds at or above ``least``; of each task only the ``best`` of a query, if given."""
    queries = len(block.picks)

    def bounds(width: int, at: list[bytes], values: list[bytes], n: np.ndarray) -> np.ndarray:
        table = np.zeros((len(n), 2 * width), np.uint8)
        row = np.repeat(np.arange(len(n)), [len(v) for v in values])
        table[row, np.frombuffer(b"".join(at), np.uint32)] = np.frombuffer(b"".join(values), np.uint8)
        one, two = places(block.terms, width)
        most = np.minimum(table[:, one], table[:, width + two]).T.astype(np.float64)
        impact = most * 1e9 / (most * 1000 + block.length(n))
        impact[most == MOST] = 1e6
        return block.scores(impact) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((queries, 0)), np.zeros((queries, 0), np.int64)
        for batch in batches:
            at, values = batch["places"].to_pylist(), batch["kept"].to_pylist()
            ids, n, widths = (batch[c].to_numpy() for c in ("doc_id", "n", "width"))
            for width in np.unique(widths).tolist():
                alike = np.flatnonzero(widths == width)
                step = max(1, CELLS // (len(block.terms) + width // 4))
                for some in np.split(alike, range(step, len(alike), step)):
                    found = bounds(width, [at[i] for i in some], [values[i] for i in some], n[some])
                    if best is None:
                        q, d = np.nonzero(found >= least[:, None])
                        yield out(q, ids[some][d], found[q, d])
                        continue
                    found = np.concatenate([kept[0], found], 1)
                    named = np.concatenate([kept[1], np.broadcast_to(ids[some], (queries, len(some)))], 1)
                    top = np.argsort(-found, 1, kind="stable")[:, :best]
                    kept = np.take_along_axis(found, top, 1), np.take_along_axis(named, top, 1)
        q, d = np.nonzero(kept[0] >= least[:, None])
        yield out(q, kept[1][q, d], kept[0][q, d])

    def out(q: np.ndarray, ids: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(q, pa.int32()), pa.array(ids, pa.int64()), pa.array(bound)],
                                          names=["query", "doc_id", "bound"])

    return index.where("n > 0 and doc_id is not null").select("doc_id", "n", "width", "places", "kept").mapInArrow(
        run, "query int, doc_id long, bound double")


def _scored(docs: DataFrame, pairs: DataFrame, block: Queries) -> DataFrame:
    """(query, doc_id, score) of the ``pairs`` (query, doc_id) with a score above 0, from whole texts."""
    # As many entries a document as the block has queries; when small, they are sent to the texts.
    wanted = materialize(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "candidates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch["text"].to_pylist(), batch["doc_id"].to_numpy()
            asked = batch["queries"].to_pylist()
            for a, b in slices(texts):
                words = Words(texts[a:b], SEPARATOR)
                doc, terms, times = document_terms(words)
                at = np.minimum(np.searchsorted(block.terms, terms), len(block.terms) - 1)
                hit = block.terms[at] == terms
                tf = np.zeros((len(block.terms), b - a), np.int64)
                tf[at[hit], doc[hit]] = times[hit]
                found = block.scores(1_000_000_000 * tf // (1000 * tf + block.length(words.ends - words.starts)))
                d = np.repeat(np.arange(b - a), [len(x) for x in asked[a:b]])
                q = np.array([x for some in asked[a:b] for x in some], np.int64)
                good = found[q, d] > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q[good], pa.int32()), pa.array(ids[a:b][d[good]]), pa.array(found[q, d][good])],
                    names=["query", "doc_id", "score"])

    return _texts(docs).join(wanted, "doc_id").mapInArrow(run, "query int, doc_id long, score long").groupBy(
        "query", "doc_id").agg(F.max("score").alias("score"))


def search(docs: DataFrame, queries: DataFrame, k: int = 50, index: DataFrame | None = None) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of ``docs`` for each query, scores above 0 only.

    ``queries`` has item_id and text; rows that share an id are one query with the
    terms of all.  ``index`` is what ``build_index`` made of ``docs``.  A term's weight
    is floor(1000 ln((2N + 2) / (2 df + 1))) and its impact falls with the document's length
    against the average; ranks of equal scores follow doc_id.  Documents without an id
    count in N and df and are not returned; those that share an id rank once, by the best of them.
    """
    spark = docs.sparkSession
    index = build_index(docs) if index is None else index
    asked = queries.groupBy("item_id").agg(F.array_join(F.collect_list("text"), "\n").alias("text"))
    found = [spark.createDataFrame([], queries.select("item_id").schema).selectExpr(
        "item_id", "0 as rank", "0L as doc_id", "0L as score")]
    for items in _blocks(asked):
        block = Queries([r.text for r in items])
        if len(block.terms):
            block.weigh(index)
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(items)],
                                          f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}")
            found.append(_best(docs, index, block, k).join(F.broadcast(names), "query").select(
                "item_id", "rank", "doc_id", "score"))
    out = found[0]
    for part in found[1:]:
        out = out.union(part)
    return out


def _blocks(asked: DataFrame) -> Iterator[list]:
    """Queries in blocks of bounded size, one at a time on the driver; a longer one is its own block."""
    block, size = [], 0
    for row in asked.toLocalIterator():
        size += len(row.text)
        if block and (len(block) == BLOCK_QUERIES or size > BLOCK_CHARACTERS):
            yield block
            block, size = [], len(row.text)
        block.append(row)
    if block:
        yield block


def _best(docs: DataFrame, index: DataFrame, block: Queries, k: int) -> DataFrame:
    """(query, rank, doc_id, score) of one block, written to the shared work folder."""
    def ranked(rows: DataFrame, by: str, n: int) -> DataFrame:
        order = f"row_number() over (partition by query order by {by} desc, doc_id)"
        return rows.withColumn("rank", F.expr(order)).where(F.col("rank") <= n)

    none = np.full(len(block.picks), 2.0)  # a bound is one above the sum, and a score at least 1
    first = ranked(_bounded(index, block, none, 2 * k), "bound", 2 * k)
    kth = ranked(_scored(docs, first, block), "score", k).where(F.col("rank") == k)
    least = none.copy()
    for row in kth.select("query", "score").collect():
        least[row["query"]] = row.score
    rest = _scored(docs, _bounded(index, block, least), block)
    return materialize(ranked(rest, "score", k).select("query", "rank", "doc_id", "score"), "ranked")
