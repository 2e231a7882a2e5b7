"""Replaying the request log equals a one-request-at-a-time simulation."""

import datetime as dt
import random
from collections import Counter

from termdex.functions.text import MIN_WORD_LENGTH
from termdex.operators.replay import replay_request_log
from termdex.schemas import REQUESTS, TF, UPLOAD_LINES

T0 = dt.datetime(2026, 1, 1)


def _simulate(requests, lines, stored):
    import re
    held = {n: ("stored", None) for n, _, _ in stored}
    seen = set()
    for rid, _, kind, path, size in sorted(requests):
        if rid in seen:
            continue
        seen.add(rid)
        base = path.replace("\\", "/").rsplit("/", 1)[-1]
        name = base.split(".", 1)[0]
        if kind == "upload":
            ok = "." in base and base.rsplit(".", 1)[1].lower() == "txt" and (size is None or size <= 64 << 20)
            if ok and name not in ("", "global") and name not in held:
                held[name] = ("upload", rid)
        elif kind == "delete":
            held.pop(name, None)
    out = Counter()
    for n, how in held.items():
        if how[0] == "stored":
            for sn, w, c in stored:
                if sn == n:
                    out[(n, w)] += c
        else:
            got = {}
            for u, no, text in lines:
                if u == how[1] and text is not None:
                    got[no] = text
            for text in got.values():
                for w in re.findall(r"[^\W]{%d,}" % MIN_WORD_LENGTH, text.lower()):
                    out[(n, w)] += 1
    return dict(out)


def test_replay_matches_simulation(spark):
    rng = random.Random(5)
    names = ["alpha", "beta", "gamma", "global"]
    stored = [("alpha", "stored", 2), ("alpha", "words", 1), ("delta", "kept", 4)]
    requests, lines = [], []
    for rid in range(1, 40):
        kind = rng.choice(["upload", "upload", "delete", "view"])
        name = rng.choice(names + ["delta"])
        ext = rng.choice([".txt", ".TXT", ".md", ".v2.txt"])
        requests.append((rid, T0, kind, f"dir/{name}{ext}", None))
        if kind == "upload":
            for no in range(1, rng.randint(1, 4)):
                lines.append((rid, no, " ".join(rng.choice(["data", "text", "cloud", "it", "Data"])
                                                for _ in range(4))))
    requests.append(requests[3])  # a replayed request
    lines.append(lines[0])  # a replayed line
    req = spark.createDataFrame(requests, REQUESTS)
    ln = spark.createDataFrame(lines, UPLOAD_LINES)
    tf = spark.createDataFrame(stored, TF)
    got = {(r.name, r.word): r.counts for r in replay_request_log(req, ln, tf).collect()}
    assert got == _simulate(requests, lines, stored)
