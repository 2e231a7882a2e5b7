"""Totals over the subtree of every node of a forest, by parallel tree contraction.

Each round first rakes: leaves hand their totals to their parents and go.  Then it
compresses: of nodes with one child left, those go whose random number is below that
of parent and child, and the child moves up to the parent with what lay between.
So a tree of any shape is gone after a number of rounds that follows the logarithm of
its size.  Played back from the last round, every compressed node gets its total from
the child it left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.session import materialize


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(id, *values): the sums of ``values`` over each node and all below it.

    ``nodes`` has unique ids, the ``parent`` of each (null for a root) and long
    values.  No step gathers the children of a node in one place.
    """
    live = materialize(nodes.select("id", "parent", *values, *[F.lit(0).cast("long").alias(f"over_{v}")
                                                              for v in values]), "tree")
    rounds = []
    while not live.isEmpty():
        done = materialize(_compress(_rake(live, values), values), "tree-round")
        rounds.append(done)
        live = done.where("state = 'live'").select(*live.columns)
    found = None
    for done in reversed(rounds):
        total = done.where("state = 'raked'").select("id", *values)
        if found is not None:
            below = found.select(F.col("id").alias("child"), *[F.col(v).alias(f"below_{v}") for v in values])
            total = total.union(done.where("state = 'compressed'").join(below, "child").select(
                "id", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values]))
        total = materialize(total, "tree-totals")
        found = total if found is None else found.union(total)
    return nodes.select("id", *values) if found is None else found


def _rake(live: DataFrame, values: list[str]) -> DataFrame:
    """``live`` with ``state``: leaves are raked, and their totals added to their parents."""
    inner = live.where("parent is not null").select(F.col("parent").alias("id")).distinct()
    marked = materialize(live.join(inner.withColumn("state", F.lit("live")), "id", "left").withColumn(
        "state", F.coalesce("state", F.lit("raked"))), "tree-leaves")
    given = marked.where("state = 'raked' and parent is not null").groupBy(F.col("parent").alias("id")).agg(
        *[F.sum(F.col(v) + F.col(f"over_{v}")).alias(f"given_{v}") for v in values])
    return marked.join(given, "id", "left").select(
        "id", "parent", "state", *[(F.col(v) + F.coalesce(f"given_{v}", F.lit(0))).alias(v) for v in values],
        *[f"over_{v}" for v in values])


def _compress(raked: DataFrame, values: list[str]) -> DataFrame:
    """``raked`` after some nodes with one child are compressed; those have ``child`` and lack its total."""
    raked = materialize(raked, "tree-raked")
    rest, over = raked.where("state = 'live'"), [f"over_{v}" for v in values]
    only = rest.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", *over)).alias("below")).where("n = 1")
    luck = F.xxhash64("id")
    gone = rest.where("parent is not null").join(only, "id").where(
        (luck < F.xxhash64("parent")) & (luck < F.xxhash64("below.id")))
    gone = materialize(gone.select(
        "id", "parent", F.lit("compressed").alias("state"),
        *[(F.col(v) + F.col(f"below.over_{v}")).alias(v) for v in values], *over,
        F.col("below.id").alias("child")), "tree-compressed")
    # What lies over the child now: the node that goes, and what lay over either.
    moved = gone.select(F.col("child").alias("id"), F.col("parent").alias("up"), *[
        (F.col(v) + F.col(f"over_{v}")).alias(f"up_{v}") for v in values])
    kept = raked.join(gone.select("id"), "id", "left_anti").join(moved, "id", "left").select(
        "id", F.coalesce("up", "parent").alias("parent"), "state", *values,
        *[F.coalesce(f"up_{v}", f"over_{v}").alias(f"over_{v}") for v in values],
        F.lit(None).cast(gone.schema["child"].dataType).alias("child"))
    return kept.unionByName(gone)
