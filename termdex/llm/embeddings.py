"""Near copies among embedding vectors.

Spherical k-means, fitted on a bounded sample, puts every vector into the cell
of its nearest centre.  Only vectors of one cell are compared.  A vector close
to the border of another cell visits it, so that pairs across a border are
found.  A cell is compared in blocks, each pair of blocks being a task, and a
task returns counts and connecting edges, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.llm.components import components
from termdex.llm.vectors import matrix, whole_vectors
from termdex.session import materialize

# Vectors of one block, and how many of them are multiplied with the other block at once.
BLOCK, STEP = 6_000, 500


def spherical_kmeans(sample: np.ndarray, cells: int, passes: int = 12) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors; a group that runs empty keeps its centre."""
    centres = sample[:: max(1, len(sample) // cells)][:cells].copy()
    for _ in range(passes):
        nearest = np.concatenate([(sample[at:at + STEP] @ centres.T).argmax(1) for at in range(0, len(sample), STEP)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return np.unique(centres, axis=0)


def steps_across(cosine: float, centres: np.ndarray, sample: np.ndarray, spread: float = 1.0) -> list[np.ndarray]:
    """Centres on two scales; their distance on either is how far a step goes across the border between them.

    Two vectors at ``cosine`` differ by a step of length sqrt(1 - cosine**2).
    Steps are taken to go where the ``sample`` varies, since vectors may lie in
    far fewer directions than they have dimensions.  The part of a step that
    falls across a border is at least that of steps in all directions alike.
    """
    varied = sample - sample.mean(0)
    share, axes = np.linalg.eigh(varied.T @ varied / max(float((varied**2).sum()), 1e-9))
    step = spread * np.sqrt(1 - cosine**2)
    return [step * centres @ axes * np.sqrt(np.maximum(share, 0)), step * centres / np.sqrt(sample.shape[1])]


def margins(scales: list[np.ndarray], home: np.ndarray) -> np.ndarray:
    """How much nearer its ``home`` than each other centre a vector may be and still visit the other cell."""
    squares = [(c[home]**2).sum(1)[:, None] + (c**2).sum(1) - 2 * c[home] @ c.T for c in scales]
    return np.sqrt(np.maximum(np.maximum(*squares), 0))


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The root of every row once rows ``a`` and ``b`` are linked pairwise; rows of one group share a root."""
    a, b = root[a], root[b]
    apart = a != b
    a, b = a[apart], b[apart]
    up = np.arange(len(root))
    while len(a):
        before = up.copy()
        least = np.minimum(up[a], up[b])
        np.minimum.at(up, a, least)
        np.minimum.at(up, b, least)
        if (before == up).all():
            break
    return up[root]


def near_vectors(vectors: DataFrame, cosine: float = 0.9, sample_rows: int = 8_000,
                 per_cell: int = 1_000) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors at ``cosine`` or more, in double
    precision.  Vectors are compared with those of their own length; one that is
    null, zero or not finite throughout links with nothing.  Ids that repeat are one
    vector.  The centres are fitted on at most ``sample_rows`` vectors of each length, or
    eight a cell.  Cells hold ``per_cell`` vectors on average up to a million vectors; beyond,
    their number and size both grow with the square root of the vectors.
    """
    unit = whole_vectors(vectors).withColumn(
        "n", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).where(
        "n > 0 and n < double('Infinity')").select(
        "vec_id", F.transform("v", lambda x: x / F.col("n")).alias("v"))
    unit = materialize(unit, "vectors")
    ids = vectors.select(F.col("vec_id").cast("long"))
    found = unit.select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("root")).limit(0)
    for width, count in unit.groupBy(F.size("v")).count().where("count > 1").collect():
        found = found.union(_links(unit.where(F.size("v") == width), count, cosine, sample_rows, per_cell))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    out = ids.join(links, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _links(unit: DataFrame, count: int, cosine: float, sample_rows: int, per_cell: int) -> DataFrame:
    """(vec_id, links, root) from the comparisons of unit vectors of one length.

    ``root`` is another vector that this one is connected to.  A vector has a row for
    each comparison in which it has links.
    """
    cells = max(24, min(count // per_cell, math.isqrt(count)))
    fitted = np.array([r.v for r in unit.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
        max(sample_rows, 8 * cells)).collect()])
    centres = spherical_kmeans(fitted, min(cells, len(fitted)))
    scales = steps_across(cosine, centres, fitted)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = batch.slice(at, STEP)
                near = matrix(pa.chunked_array([part["v"]])) @ centres.T
                home, rows = near.argmax(1), np.arange(len(near))
                visits = near[rows, home][:, None] - near <= margins(scales, home)
                visits[rows, home] = False
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], part["v"], pa.array(home, pa.int32()),
                     pa.array([np.flatnonzero(x) for x in visits], pa.list_(pa.int32()))],
                    names=["vec_id", "v", "home", "visits"])

    placed = materialize(unit.mapInArrow(
        place, "vec_id long, v array<double>, home int, visits array<int>"), "cells")
    rows = placed.withColumn("cell", F.explode(F.concat(F.array("home"), "visits")))
    sizes = placed.select(F.explode(F.concat(F.array("home"), "visits")).alias("cell")) \
        .groupBy("cell").count()
    blocks = sizes.select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    tasks = rows.join(F.broadcast(blocks), "cell").withColumn(  # one row per cell
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        cell, i, j = (k.as_py() for k in key)
        x, ids = matrix(table["v"]), table["vec_id"].to_numpy()
        home, block = table["home"].to_numpy(), table["block"].to_numpy()
        lists = table["visits"].combine_chunks()
        visits = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()) * len(centres) \
            + lists.flatten().to_numpy()
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        others = x[right].T
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in range(0, len(left), STEP):
            a, b = np.nonzero(x[left[at:at + STEP]] @ others >= cosine)
            a, b = left[a + at], right[b]
            # Of two vectors with different homes that visit each other, only the smaller cell counts.
            counts = (home[a] == cell) | (home[b] == cell)
            if i == j:
                counts &= a < b
            a, b = a[counts], b[counts]
            elsewhere = np.where(home[a] == cell, home[b], home[a])
            resident = np.where(home[a] == cell, a, b)
            once = elsewhere >= cell
            once[~once] = ~np.isin(resident[~once] * len(centres) + elsewhere[~once], visits)
            a, b = a[once], b[once]
            links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
            root = joined(root, a, b)
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "root": ids[root[some]]})

    return materialize(tasks.select("cell", "i", "j", "block", "vec_id", "v", "home", "visits")
                       .groupBy("cell", "i", "j").applyInArrow(
                           compare, "vec_id long, links long, root long"), "links")
