"""Exact top-k search by inner product with the threshold algorithm.

Candidates are cut into blocks.  Within a block, each dimension has its list of
vectors, sorted by component.  A query walks down all lists together, from the
end that its own component favours, and scores each vector it meets in full.
No vector further down can score more than the sum of the components reached,
so the walk stops when this bound is below the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termdex.llm.vectors import matrix

CANDIDATES, QUERIES = 4_000, 2_000
FEWEST_BLOCKS = 24


def best_in_block(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int,
                  order: np.ndarray, ranked: np.ndarray) -> list[tuple[int, int]]:
    """The k best (score, id) of a block for one query, without its ``own`` id.

    ``order`` has the rows of each dimension by ascending component, ``ranked``
    those components.  Equal scores go to the smaller id.
    """
    n, seen = len(ids), np.zeros(len(ids), bool)
    used = np.flatnonzero(query)
    up = query[used] > 0
    best_ids, best = np.zeros(0, ids.dtype), np.zeros(0)
    depth, done = min(n, 4 * k), 0
    while True:
        met = np.zeros(n, bool)
        met[order[used[up], n - depth:n - done]] = True
        met[order[used[~up], done:depth]] = True
        if depth == n:
            met[:] = True
        new = np.flatnonzero(met & ~seen)
        seen |= met
        best = np.concatenate([best, vectors[new] @ query])
        best_ids = np.concatenate([best_ids, ids[new]])
        other = best_ids != own
        best, best_ids = best[other], best_ids[other]
        if len(best) > k:
            some = best >= np.partition(best, len(best) - k)[len(best) - k]
            best, best_ids = best[some], best_ids[some]
            first = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[first], best_ids[first]
        reached = np.where(up, ranked[used, n - depth], ranked[used, depth - 1])
        if depth == n or len(best) == k and best.min() > query[used] @ reached:
            return list(zip(best.astype(np.int64).tolist(), best_ids.tolist(), strict=True))
        done, depth = depth, min(n, depth * 8)


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best candidates of each query.

    Both tables have vec_id and v, an array of whole numbers, each id once.  A
    query is never its own candidate.  Vectors of different lengths don't meet.
    Scores are exact while they stay below 2**53.  Queries and candidates are
    dealt to a grid of blocks, so no task holds all of either.
    """
    size = F.size("v").alias("width")
    counts = [max(least, -(-t.count() // most)) for t, most, least in
              ((candidates, CANDIDATES, FEWEST_BLOCKS), (queries, QUERIES, 1))]

    def dealt(rows: DataFrame, mine: int, other: int, names: tuple[str, str], asks: bool) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(counts[mine])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(counts[other] - 1)))
        return rows.select("vec_id", "v", size, F.lit(asks).alias("asks"), place.alias(names[0])) \
            .withColumn(names[1], every)

    grid = dealt(candidates, 0, 1, ("c", "q"), False).unionByName(
        dealt(queries, 1, 0, ("q", "c"), True))

    def search(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        x, ids = matrix(table["v"]).astype(np.float64), table["vec_id"].to_numpy()
        vectors, own = x[~asks], ids[~asks]
        found = []
        if len(own):
            order = np.ascontiguousarray(vectors.argsort(0, kind="stable").T)
            ranked = np.take_along_axis(vectors.T, order, 1)
            for query, i in zip(x[asks], ids[asks].tolist(), strict=True):
                found += [(i, *f) for f in best_in_block(vectors, own, query, i, k, order, ranked)]
        columns = list(zip(*found, strict=True)) or [[]] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns],
                        names=["query_id", "score", "vec_id"])

    near = grid.groupBy("width", "c", "q").applyInArrow(search, "query_id long, score long, vec_id long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
