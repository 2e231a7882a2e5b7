"""Hashes of the words of many texts at once, with NumPy over UTF-8 bytes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_random = np.random.default_rng(20)
BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP, BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """Word hashes of a list of texts: ``hashes``, and ``ends``, the last word's end per text.

    ``first`` and ``last`` are the byte ranges of the words in ``data``, the
    texts one after the other with a line feed after each, ending at ``text_ends``.
    ``space`` marks the bytes that separate words; a line feed must be among them.
    """

    def __init__(self, texts: list[str], space: np.ndarray = SPACE):
        raw = [t.encode("utf-8", "replace") for t in texts]
        self.data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
        space = space[self.data]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        self.first, self.last = edge[0::2], edge[1::2]
        self.hashes = self.spans(LOWER[self.data])
        self.text_ends = np.cumsum([len(r) + 1 for r in raw])
        self.ends = np.searchsorted(self.first, self.text_ends)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)

    def spans(self, letters: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
        """A hash per word of its ``letters``, of the ``counted`` bytes only if given."""
        if not len(self.first):
            return np.zeros(0, np.uint64)
        value = BYTE[letters]
        n = len(letters)
        if counted is None:
            power, back = powers(STEP, n), powers(BACK, n)[self.first]
        else:
            value = np.where(counted, value, np.uint64(0))
            at = np.cumsum(counted) - counted
            power, back = powers(STEP, n)[at], powers(BACK, n)[at[self.first]]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value * power, dtype=np.uint64)])
        return mix((total[self.last] - total[self.first]) * back)


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``size`` words of each text.

    A text with fewer words has one, of all its words; a text without words none.
    """
    h, out = words.hashes, []
    runs = np.zeros(max(len(h) - size + 1, 0), np.uint64)
    for j in range(size):
        runs += h[j:len(runs) + j] * PLACE[j]
    runs = mix(runs)
    for a, b in zip(words.starts.tolist(), words.ends.tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            out.append(mix((h[a:b] * PLACE[:b - a]).sum(keepdims=True, dtype=np.uint64)
                           + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
