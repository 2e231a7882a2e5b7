"""Totals per 64-bit key, kept small enough for one task."""

from __future__ import annotations

import numpy as np


class HashCounts:
    """Adds up counts per key; ``full`` tells when so many keys are held that they should go out.

    Each key has ``columns`` counts of its own.
    """

    def __init__(self, columns: int = 1, limit: int = 4_000_000):
        self.columns, self.limit = columns, limit
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.waiting = self.held = 0

    def add(self, keys: np.ndarray, *counts: np.ndarray) -> None:
        self.parts.append((keys, *counts))
        self.waiting += len(keys)
        if self.waiting > self.limit:
            self._merge()

    @property
    def full(self) -> bool:
        return self.held > self.limit // 2

    def pop(self) -> tuple[np.ndarray, ...]:
        """The sorted keys and their counts; nothing is held afterwards."""
        self._merge()
        (found,), self.parts, self.held = self.parts, [], 0
        return found

    def _merge(self) -> None:
        self.parts = [merged(self.parts, self.columns)]
        self.held, self.waiting = len(self.parts[0][0]), 0


def merged(parts: list[tuple[np.ndarray, ...]], columns: int = 1) -> tuple[np.ndarray, ...]:
    """One (keys, counts...) of several, with sorted distinct keys and added counts."""
    if not parts:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * columns)
    keys = np.concatenate([p[0] for p in parts])
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0) if len(keys) else np.zeros(0, np.int64)
    totals = [np.add.reduceat(np.concatenate([p[i] for p in parts])[order], first) if len(keys)
              else np.zeros(0, np.int64) for i in range(1, columns + 1)]
    return (keys[first], *totals)
