"""Word search, language model and conversation trie against plain Python versions."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from termdex.llm.contraction import subtree_totals
from termdex.llm.lexical import search
from termdex.llm.prefix_trie import prefix_trie
from termdex.llm.ranking import numbered

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(rng, words):
    return " ".join(f"W{x}" + ",\n"[:x % 3] for x in (rng.pareto(0.6, words) * 3).astype(int).tolist())


def texts(seed, n):
    """Made-up texts with nulls, empty ones, copies, a very long one and one word in very many of them."""
    rng = np.random.default_rng(seed)
    rows = [(i, prose(rng, int(rng.integers(1, 120))) + " Común") for i in range(n)]
    rows[7:10] = [(7, None), (8, ""), (9, " ?! ")]
    rows[20:24] = [(i, rows[19][1]) for i in range(20, 24)]
    return [*rows, (n, "w1 " * 20_000 + prose(rng, 3_000))]


def test_search_ranks_like_brute_force(documents, spark):
    rows = texts(1, 400)
    items = [(1, rows[19][1]), (2, "w3 COMÚN común w5"), (3, None), (4, "absent"), (5, "w1"), (None, "w2 w9"),
             (6, "w1 w4"), (6, "w7")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = search(documents(rows), queries, 20).collect()
    docs = [(i, c) for i, c in ((i, Counter(TERM.findall(lower(t)))) for i, t in rows) if c]
    n, terms = len(docs), sum(c.total() for _, c in docs)
    df, asked, want = Counter(t for _, c in docs for t in c), defaultdict(set), []
    for item, text in items:
        asked[item] |= set(TERM.findall(lower(text)))
    for item, words in asked.items():
        scores = []
        for doc_id, c in docs:
            m = 50 + 50 * c.total() * n // terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in words if c[t]), doc_id))
        want += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:20]) if s < 0]
    assert Counter(map(tuple, got)) == Counter(want)
    assert search(documents(rows[:2]).limit(0), queries).count() == search(documents(rows), queries.limit(0)).count() == 0


def test_trie_matches_brute_force(spark):
    # Made-up chats that share beginnings, one of them very long; some have odd rows.
    said = {c: [("user", f"q{c % 3}"), ("assistant", "yes" * (c % 2)), ("user", f"more {c % 5}")][:c % 4] for c in range(60)}
    said[70] = [("user", "q1"), *[("assistant", "on")] * 90]
    rows = [(c, i, *t, "x") for c, v in said.items() for i, t in enumerate(v)]
    rows += [(80, None, None, None, "x"), (80, 1, "user", "q1", "x"), (None, 1, "user", "lost", "x")]
    said[80] = [("", ""), ("user", "q1")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    members, ends, leaves, saved = defaultdict(list), defaultdict(list), Counter(), Counter()
    for c, v in said.items():
        ends[tuple(v)].append(c)
        for d in range(len(v) + 1):
            members[tuple(v[:d])].append(c)
    children = Counter(p[:-1] for p in members if p)
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    want = [(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, m in members.items()]
    assert Counter(map(tuple, prefix_trie(turns, ids).collect())) == Counter(want)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_contraction_of_a_chain_and_a_star(spark):
    nodes = [(0, None, 1), *[(i, i - 1, i) for i in range(1, 40)], *[(i, 20, 1) for i in range(100, 160)], (500, None, 7)]
    got = dict(subtree_totals(spark.createDataFrame(nodes, "id long, parent long, v long"), ["v"]).collect())
    total = {i: v for i, _, v in nodes}
    for i, parent, _ in sorted(nodes, key=lambda n: -n[0]):
        if parent is not None:
            total[parent] += total[i]
    assert got == total


def test_numbering_within_one_large_key(spark):
    rows = spark.range(0, 3_000, numPartitions=6).select(F.lit(1).alias("k"), (F.col("id") * 7 % 3_000).alias("v"))
    assert numbered(rows, "k", F.col("v")).where("place != v + 1").count() == 0
