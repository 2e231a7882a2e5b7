"""Packing of tokenised documents into training sequences of one length.

Each document, after its full windows are cut off, goes to the open window at
the fill level that keeps the sum of squared counts of partly filled windows
smallest.  An array holds how many windows are open at every level.  What is
still open at the end of a task is cut once more, so that all but the last few
sequences are full; the rest is cut into powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.llm.tokenizing import Encoder, slices

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


class Packer:
    """Sum-of-squares placement into windows of ``size`` tokens, four bytes a token.

    A piece is (doc_id, start, doc_tokens, ids).  ``closed`` gathers finished
    windows, each a list of pieces.
    """

    def __init__(self, size: int):
        self.size = size
        self.open = np.zeros(size + 1, np.int64)
        self.windows: list[list[list]] = [[] for _ in range(size + 1)]
        self.closed: list[list] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, full = len(ids) // 4, self.size * 4
        cut = len(ids) - len(ids) % full
        for at in range(0, cut, full):
            self.closed.append([(doc_id, at // 4, total, ids[at:at + full])])
        if cut < len(ids):
            self.place((doc_id, cut // 4, total, ids[cut:]))

    def place(self, piece: tuple) -> None:
        """Moving a window from level h to h + n changes the sum by 2 (N[h+n] - N[h] + 1)."""
        n, size, count = len(piece[3]) // 4, self.size, self.open
        change = count[n:] - count[:size + 1 - n] + 1.0
        change[count[:size + 1 - n] == 0] = np.inf
        change[0] = count[n] + 0.5  # a new window
        change[-1] -= count[size] + 0.5 if n < size else 0  # a full window counts no more
        level = int(change.argmin())
        window = self.windows[level].pop() if level else []
        count[level] -= level > 0
        window.append(piece)
        if level + n == size:
            self.closed.append(window)
        else:
            self.windows[level + n].append(window)
            count[level + n] += 1

    def finish(self) -> None:
        """Fill the fullest open windows with cuts of the emptiest."""
        rest = [w for level in reversed(self.windows) for w in level]
        full = sum(len(p[3]) for w in rest for p in w) // 4 // self.size
        spare = [p for w in rest[full:] for p in w]
        for window in rest[:full]:
            missing = self.size - sum(len(p[3]) for p in window) // 4
            self.closed.append(window + take(spare, missing))
        left = sum(len(p[3]) for p in spare) // 4
        while left:
            part = 1 << (left.bit_length() - 1)
            self.closed.append(take(spare, part))
            left -= part


def take(pieces: list[tuple], tokens: int) -> list[tuple]:
    """Remove ``tokens`` tokens from the end of the list, cutting a piece if need be."""
    got = []
    while tokens:
        doc_id, start, total, ids = pieces.pop()
        if len(ids) > tokens * 4:
            pieces.append((doc_id, start + tokens, total, ids[tokens * 4:]))
            ids = ids[:tokens * 4]
        got.append((doc_id, start, total, ids))
        tokens -= len(ids) // 4
    return got


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document in a sequence, ``ids`` being its little-endian tokens.

    Every task packs the documents it reads, without a shuffle.  A null text is
    an empty one and still carries its end id; repeated rows are packed each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, end = Encoder(tokenizer), Packer(size), np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        done = 0

        def rows() -> pa.RecordBatch:
            nonlocal done
            out = []
            for window in packer.closed:
                offset = 0
                for doc_id, start, total, ids in window:
                    n = len(ids) // 4
                    out.append((doc_id, start, n, total, first + done, offset, ids))
                    offset += n
                done += 1
            packer.closed = []
            kinds = [pa.int64()] * 6 + [pa.binary()]
            columns = list(zip(*out, strict=True)) or [[]] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            texts, keys = batch["text"].to_pylist(), batch["doc_id"].to_pylist()
            for a, b in slices(texts):
                for doc_id, ids in zip(keys[a:b], encoder.encode(texts[a:b]), strict=True):
                    packer.add(doc_id, ids + end)
                yield rows()
        packer.finish()
        yield rows()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, PIECES)
