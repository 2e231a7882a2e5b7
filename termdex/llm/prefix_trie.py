"""The trie of conversations that begin alike: what a cache of shared beginnings would save.

A node is a sequence of turns with which conversations begin, the root being the
empty one.  Prefixes are known by a running hash of their turns, so no task needs
the whole of a conversation; totals over subtrees come from tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termdex.llm.contraction import subtree_totals
from termdex.llm.ranking import earlier, numbered
from termdex.session import materialize

# Ids joined to one piece of text before they are hashed.
PIECE = 50_000
# Parents with more than this share of all nodes below them are sent to every task: a thousand at most.
HOT = 1_000


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, chars): one row for every beginning of each conversation.

    ``node`` and ``parent`` are 128-bit hashes of the turns up to this and the last
    one, with their number; ``chars`` is the length of the last text.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"),
        F.length(said[1]).cast("long").alias("chars"))
    placed = materialize(numbered(rows, "conv_id", F.col("turn").asc_nulls_first(), F.col("a"), F.col("b"))
                         .withColumn("a", F.xxhash64("place", "a")).withColumn("b", F.xxhash64("place", "b")), "turns")
    totals = placed.groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = totals.select("conv_id", "stretch", *[
        F.coalesce(F.bit_xor(c).over(earlier("conv_id")), F.lit(0)).alias(f"before_{c}") for c in "ab"])
    upto = Window.partitionBy("conv_id", "stretch").orderBy("place")
    whole = placed.select("*", *[F.bit_xor(c).over(upto).alias(f"upto_{c}") for c in "ab"]).join(
        before, ["conv_id", "stretch"])
    now = [F.col(f"upto_{c}").bitwiseXOR(F.col(f"before_{c}")) for c in "ab"]
    last = [n.bitwiseXOR(F.col(c)) for n, c in zip(now, "ab", strict=True)]
    return whole.select("conv_id", F.col("place").alias("depth"), _node(F.col("place"), *now).alias("node"),
                        _node(F.col("place") - 1, *last).alias("parent"), "chars")


def _node(depth, a, b):
    return F.struct(depth.cast("long").alias("depth"), a.cast("long").alias("a"), b.cast("long").alias("b"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has conv_id, turn, role and text, ``conversations`` the conv_id of all,
    also of those without turns; by default those that ``turns`` has.  Turns are taken by
    number, null first, equal numbers in an order that depends on what they say;
    null roles and texts are empty, and rows without a conv_id are left out.

    Columns: conv_id (the smallest that begins so), depth, parent_conv_id, n_convs,
    n_children, n_leaves (in the subtree), saved_tokens (characters of last texts that
    the subtree's conversations share, each counted once less than it occurs) and
    ends_sha256 (of the sorted ids of conversations that end here, joined by commas).
    Without conversations there are no nodes.
    """
    rows = materialize(prefixes(turns), "prefixes")
    ids = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long")).where(
        "conv_id is not null").distinct()
    root = _node(*[F.lit(0)] * 3)
    # A node's depth is part of its key, so conversations count once in each.
    inner = rows.groupBy("node").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("parent").alias("parent"),
        F.any_value("chars").alias("chars"))
    top = ids.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        root.alias("node"), "n_convs", "conv_id", F.lit(None).cast(inner.schema["parent"].dataType).alias("parent"),
        F.lit(0).cast("long").alias("chars"))
    nodes = inner.unionByName(top)
    children = inner.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))), "trie")
    totals = subtree_totals(nodes.select(
        F.col("node").alias("id"), "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = rows.groupBy("conv_id").agg(F.max("node").alias("node"))
    digests = end_digests(ids.join(ends, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node")))
    return _with_parents(nodes).join(totals.withColumnRenamed("id", "node"), "node").join(digests, "node", "left").select(
        "conv_id", "node.depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``.  Parents of very many nodes are broadcast, not shuffled to."""
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.col("n_children") * HOT > nodes.count()
    few = F.broadcast(parents.where(hot).drop("n_children"))
    rest = nodes.where("parent is not null")
    return rest.join(few, "parent").unionByName(
        rest.join(few, "parent", "left_anti").join(parents.where(~hot).drop("n_children"), "parent")).unionByName(
        nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long")))


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) from (node, conv_id).  Ids are joined in sorted pieces, and the pieces hashed in turn."""
    kind = ends.schema["node"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
            starts = [i for i in range(len(ids)) if not i or nodes[i] != nodes[i - 1] or i % PIECE == 0]
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(pa.array(starts, pa.int64())), pa.array([ids[i] for i in starts], pa.int64()),
                 pa.array([",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)],
                          pa.string())], names=["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None

        def out(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], schema), pa.array(
                [d[1] for d in done], pa.string())], names=["node", "ends_sha256"])

        schema = pa.struct([(f, pa.int64()) for f in ("depth", "a", "b")])
        for batch in batches:
            done = []
            for at, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if at == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = at, hashlib.sha256()
                state.update(ids.encode())
            yield out(done)
        if state:
            yield out([(node, state.hexdigest())])

    joined = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions(
        "node", "conv_id").mapInArrow(pieces, f"node {kind}, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(
        digest, f"node {kind}, ends_sha256 string")
