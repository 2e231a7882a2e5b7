"""Near copies among documents: MinHash candidates, confirmed on the whole shingle sets.

1. Each document's set of word shingles is sketched by one permutation: the
   hash range is cut into slots, and a slot keeps its smallest hash.  An empty
   slot borrows from a filled one, chosen by that slot's own random order.
2. Documents with equal sets form one class, so copies cost nothing further.
3. Bands of slots are bucket keys.  Each bucket adds a star of edges from its
   smallest document, never all pairs; connected stars form a family.
4. Links are confirmed on the whole sets.  Every document of a family is first
   compared with the family's first one.  Only documents that this leaves apart are
   then compared with the others, in blocks, each pair of blocks being a task of its
   own.  A task returns edges that connect what it found linked, at most one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termdex.llm.components import components
from termdex.llm.hashing import PLACE, Words, mix, shingles
from termdex.llm.tokenizing import slices
from termdex.session import materialize

BANDS, ROWS = 24, 6
SLOTS = BANDS * ROWS
_order = np.random.default_rng(7)
# For each slot, the order in which it tries the others when it is empty.
BORROW = np.stack([_order.permutation(SLOTS) for _ in range(SLOTS)])
EDGES = np.array([(i << 64) // SLOTS for i in range(SLOTS)], np.uint64)
# Shingles and documents that one block of a large family holds at most.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_500_000, 400


def bands(hashes: np.ndarray) -> np.ndarray:
    """Bucket keys of a sorted, non-empty set of 64-bit hashes."""
    at = np.searchsorted(hashes, EDGES)
    filled = np.diff(at, append=len(hashes)) > 0
    values = hashes[np.minimum(at, len(hashes) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        full = np.flatnonzero(filled)
        values[empty] = values[full[BORROW[np.ix_(empty, full)].argmin(1)]]
    keys = (values.reshape(BANDS, ROWS) * PLACE[:ROWS]).sum(1, dtype=np.uint64)
    return mix(keys + PLACE[ROWS] * np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def sketch(docs: DataFrame, words: int = 5) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint (h1, h2) of the set, and its bucket keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in slices(texts):
                sets = shingles(Words(texts[a:b]), words)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][a:b], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets],
                                      np.uint64).view(np.int64)),
                    pa.array([bands(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "h1", "h2", "keys"])

    return _texts(docs).mapInArrow(
        run, "doc_id long, n_shingles long, h1 long, h2 long, keys array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def near_copies(docs: DataFrame, percent: int = 85, words: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked when 100 * |intersection| >= ``percent`` * |union| of
    their shingle sets.  ``component_id`` is the smallest id reachable by links,
    and ``kept`` marks the document that bears it.  A text without words links
    with nothing.  Rows that share an id are one document: what links to one
    links to all.  A row without an id links with nothing and has no component.
    """
    sketches = materialize(sketch(docs, words), "sketch")
    alike = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(alike.groupBy("h1", "h2").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"),
        F.any_value("keys").alias("keys")), "classes")
    keyed = classes.select("first_id", F.explode("keys").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("top"))
    stars = keyed.join(buckets.where("hub != top"), "key").where("first_id != hub")
    families = components(stars.select(F.col("hub").alias("a"), F.col("first_id").alias("b")))
    links = _confirmed(docs, classes, families, percent, words)
    # An id with several texts belongs to several classes and joins them.
    same = alike.join(classes, ["h1", "h2"]).select(F.col("first_id").alias("a"),
                                                   F.col("doc_id").alias("b")).where("a != b")
    repeated = alike.groupBy("doc_id").agg(F.min("h1").alias("x"), F.max("h1").alias("y")) \
        .where("x != y").select(F.col("doc_id").alias("b"))
    linked = components(links.union(same.join(repeated, "b", "left_semi").select("a", "b")))
    found = classes.join(linked, classes.first_id == linked.id, "left").select(
        "h1", "h2", F.coalesce("component", "first_id").alias("class_component"))
    out = sketches.join(found, ["h1", "h2"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id"))
        .when(F.col("doc_id").isNotNull(), F.col("class_component")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _confirmed(docs: DataFrame, classes: DataFrame, families: DataFrame, percent: int,
               words: int) -> DataFrame:
    """Edges (a, b) that connect all linked documents of each family."""
    members = materialize(classes.join(families, classes.first_id == families.id).select(
        "id", F.col("component").alias("family"), "size"), "families")
    totals = members.groupBy("family").agg(F.sum("size").alias("s"), F.count("*").alias("n"))
    members = members.join(totals.select("family", _blocks("s", "n").alias("blocks")), "family")
    first = _compared(docs, members.withColumn(
        "apart", (F.col("blocks") == 1) | (F.col("id") == F.col("family"))), percent, words)
    met = first.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("met", F.lit(True))
    rest = members.where("blocks > 1").join(met, "id", "left").withColumn(
        "apart", F.col("met").isNull() & (F.col("id") != F.col("family"))).drop("met")
    return first.union(_compared(docs, rest, percent, words))


def _blocks(shingle_count: str, documents: str) -> Column:
    """Blocks into which so many documents are cut, 1 at least."""
    return F.greatest(F.ceil(F.col(shingle_count) / BLOCK_SHINGLES), F.ceil(F.col(documents) / BLOCK_DOCUMENTS),
                      F.lit(1)).cast("int")


def _compared(docs: DataFrame, members: DataFrame, percent: int, words: int) -> DataFrame:
    """Edges (a, b) that connect each member marked ``apart`` with what it is linked to.

    ``members`` has id, family, size, blocks and apart.  Blocks of those apart meet all
    blocks of their family, so a text is copied once for each block it is compared with.
    """
    asked = members.where("apart").groupBy("family").agg(F.sum("size").alias("s"), F.count("*").alias("n")).select(
        "family", _blocks("s", "n").alias("asking"))
    plan = materialize(members.join(asked, "family"), "comparisons")
    # Small families share tasks; the number of those follows the number of shingles.
    small = plan.where("blocks = 1").agg(F.sum("size")).first()[0] or 0
    shared = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(max(32, -(-small // BLOCK_SHINGLES)))))

    def meetings(side: str, other: str, left: bool) -> DataFrame:
        mine, met = F.pmod(F.xxhash64("id"), F.col(side)).cast("int"), F.sequence(F.lit(0), F.col(other) - 1)
        rows = plan.where("apart") if left else plan.where("blocks > 1 or not apart")
        rows = rows.withColumn("mine", mine).withColumn("met", F.explode(met))
        i, j = ("mine", "met") if left else ("met", "mine")
        return rows.select("id", "family", F.coalesce(shared, F.col("family")).alias("task"), F.col(i).alias("i"),
                           F.col(j).alias("j"), F.lit(left).alias("left"))

    tasks = meetings("asking", "blocks", True).union(meetings("blocks", "asking", False))
    # The comparisons grow with the corpus, so they are not to be broadcast at any size.
    rows = _texts(docs).hint("merge").join(tasks, F.col("doc_id") == F.col("id")).drop("id")

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("family")
        family, ids = table["family"].to_numpy(), table["doc_id"].to_numpy()
        left = table["left"].to_numpy()
        texts, sets = table["text"].to_pylist(), []
        for a, b in slices(texts):
            sets += shingles(Words(texts[a:b]), words)
        cuts = np.flatnonzero(np.diff(family, prepend=family[0] - 1, append=family[-1] + 1))
        found: list[tuple[int, int]] = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            found += _links(sets[a:b], ids[a:b], np.flatnonzero(left[a:b]), percent)
        return pa.table([pa.array([x[0] for x in found], pa.int64()),
                         pa.array([x[1] for x in found], pa.int64())], names=["a", "b"])

    return materialize(rows.groupBy("task", "i", "j").applyInArrow(run, "a long, b long"), "links")


def _links(sets: list[np.ndarray], ids: np.ndarray, left: np.ndarray,
           percent: int) -> list[tuple[int, int]]:
    """Edges of a spanning forest of the links between ``left`` and all sets.

    Sets that are connected already are not compared, nor those whose sizes differ too much.
    """
    sizes = np.array([len(s) for s in sets])
    universe, at = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(at, np.cumsum(sizes)[:-1])
    has = np.zeros(len(universe), bool)
    group, out = np.arange(len(sets)), []
    for x in left:
        close = 100 * np.minimum(sizes, sizes[x]) >= percent * np.maximum(sizes, sizes[x])
        others = np.flatnonzero(close & (group != group[x]))
        if not len(others):
            continue
        has[parts[x]] = True
        starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        shared = np.add.reduceat(has[np.concatenate([parts[o] for o in others])], starts, dtype=np.int64)
        has[parts[x]] = False
        near = others[100 * shared >= percent * (sizes[others] + sizes[x] - shared)]
        for g, y in zip(*np.unique(group[near], return_index=True), strict=True):
            out.append((int(ids[x]), int(ids[near[y]])))
            group[group == g] = group[x]
    return out
