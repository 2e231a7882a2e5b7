"""Tag clouds: weights, word placement, SVG pictures and picture bookkeeping.

A name's cloud is drawn from its top-k words (k = 200 by default), so every
group handed to pandas is bounded no matter how large the corpus or how large
the 'global' vocabulary grows.  Placement follows the usual tag-cloud recipe:
words in decreasing weight, font size proportional to weight and never
increasing, each word put at the free spot nearest the centre.  Every word is
placed: the fonts of a cloud shrink until all of them fit.  A monospace font makes box sizes follow from word length
alone.  Tie-breaking jitter is seeded from a stable hash of the name, so a
cloud does not depend on partitioning or on the run.
"""

from __future__ import annotations

import math
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termdex.functions.names import picture_name
from termdex.schemas import LAYOUT

WIDTH = 1000
HEIGHT = 500
MAX_FONT = 110
MIN_FONT = 8
# Width of a monospace glyph and line height, relative to the font size.
GLYPH_WIDTH = 0.6
LINE_HEIGHT = 1.15
# About one word in ten is drawn vertically.
ROTATE_EVERY = 10
# Placement grid cell, in pixels; boxes are whole cells, so boxes never overlap.
CELL = 5
# Names whose layouts a task returns together.
AT_ONCE = 100
# Cells of a grid row, and one more that is never free, so that no box runs on into the next row.
ACROSS = WIDTH // CELL + 1
# Steps of a cell's distance from the centre, and the bits that they take.
STEPS, BITS = 2, 16
# Share of the canvas that boxes fill at the first font scale tried.
FILLED = 0.45


def _bitmap(marks: np.ndarray) -> int:
    """A number whose bit i tells whether mark i is set."""
    return int.from_bytes(np.packbits(marks, bitorder="little").tobytes(), "little")


def _room(free: int, size: int, step: int) -> int:
    """Of a bitmap, the places from which on ``size`` places, ``step`` apart, are all free."""
    reach = 1
    while reach < size:
        more = min(reach, size - reach)
        free &= free >> more * step
        reach += more
    return free


@lru_cache(10_000)
def _narrow(letters: int) -> float:
    """Length of a word of so many narrow letters, added up as :func:`glyphs` does."""
    return sum([GLYPH_WIDTH] * letters)


def glyphs(word: str) -> float:
    """Length of a word, relative to the font size."""
    if word.isascii():
        return _narrow(len(word))
    return sum(1.0 if unicodedata.east_asian_width(c) in "WF" else GLYPH_WIDTH for c in word)


def box(glyph_length: float, size: int, rotated: bool) -> tuple[int, int]:
    """Height and width, in grid cells, of the box of a word as long as :func:`glyphs` tells.

    East Asian wide characters are as wide as the font is high.  A word longer
    than the canvas is squeezed into it when drawn.
    """
    length, line = glyph_length * size, LINE_HEIGHT * size
    w, h = (line, min(length, HEIGHT)) if rotated else (min(length, WIDTH), line)
    return max(1, math.ceil(h / CELL)), max(1, math.ceil(w / CELL))


def place_words(pdf: pd.DataFrame) -> pd.DataFrame:
    """Lay out all of one name's words; input columns name, word, weight, rank."""
    pdf = pdf.sort_values(["rank"], kind="mergesort")
    return pd.DataFrame(placed_words(pdf["name"].iloc[0], pdf["word"], pdf["weight"]), columns=LAYOUT.fieldNames())


def placed_words(name: str, words: Iterable[str], weights: Iterable[float]) -> list[tuple]:
    """Rows of the layout of one name's words, given in the order of their ranks.

    Fonts start at a scale at which the boxes fill less than half the canvas.
    Should a word find no room, everything is placed again at a smaller scale.  Words
    that don't fit in the smallest font are squeezed into shelves of equal boxes.
    """
    todo = []
    for i, (word, weight) in enumerate(zip(words, weights, strict=True)):
        rotated = bool(i and len(word) < 30
                       and zlib.crc32(f"{name}\x00{word}".encode("utf-8")) % ROTATE_EVERY == 0)
        todo.append((word, float(weight), rotated, glyphs(word)))
    area = sum(math.prod(box(length, max(MIN_FONT, round(MAX_FONT * weight)), r)) for _, weight, r, length in todo)
    scale = min(1.0, math.sqrt(FILLED * (HEIGHT // CELL) * (WIDTH // CELL) / area))
    grid = _Grid(name)
    while True:
        placed = _place(name, todo, scale, grid)
        if placed is None and MAX_FONT * scale < 1:
            placed = _shelve(name, todo)
        if placed is not None:
            return placed
        scale *= 0.8


def _shelve(name: str, words: list[tuple[str, float, bool, float]]) -> list[tuple]:
    """Rows of a layout in equal boxes, row by row; there is room for as many words as the grid has cells."""
    columns = -(-len(words) // (HEIGHT // CELL))
    height = HEIGHT // CELL // -(-len(words) // columns) * CELL
    width = WIDTH // CELL // columns * CELL
    out, size = [], MAX_FONT
    for i, (word, weight, _, length) in enumerate(words):
        size = max(1, min(size, int(height / LINE_HEIGHT), int(width / length)))
        out.append((name, word, i % columns * width, i // columns * height, width, height, size, False,
                    int(round(200 - 170 * weight))))
    return out


@lru_cache(10_000)
def _box_cells(height: int, width: int) -> int:
    """The cells of a box in the first corner of the grid."""
    return sum(((1 << width) - 1) << row * ACROSS for row in range(height))


class _Grid:
    """The cells of the canvas in their order from the centre, with a small jitter seeded by the name.

    Sets of cells are numbers with a bit for each cell, which finds room for a box in a few operations.
    """

    # Which cells a box may take, and their distances to the canvas centre, wider than high.
    row, column = np.mgrid[0:HEIGHT // CELL, 0:ACROSS].astype(np.float64)
    free = _bitmap(column < ACROSS - 1)
    distance = (2.0 * (row + 0.5 - len(row) / 2.0)) ** 2 + (column + 0.5 - (ACROSS - 1) / 2.0) ** 2

    def __init__(self, name: str):
        rng = np.random.default_rng(zlib.crc32(name.encode("utf-8")))
        cost = self.distance.copy()
        cost[:, :-1] += rng.random((len(cost), ACROSS - 1)) * 2.0
        self.cost = cost.ravel()
        steps = (self.cost * STEPS).astype(np.uint16)
        # For each bit of the steps, the highest first, the cells that don't have it.
        self.nearer = [_bitmap(steps & (1 << bit) == 0) for bit in reversed(range(BITS))]

    def first(self, cells: int) -> int:
        """The nearest of some cells."""
        for nearer in self.nearer:
            cells = cells & nearer or cells
        found = []
        while cells:
            found.append(cells.bit_length() - 1)
            cells ^= 1 << found[-1]
        return min(found, key=self.cost.__getitem__) if len(found) > 1 else found[0]


def _place(name: str, words: list[tuple[str, float, bool, float]], scale: float, grid: _Grid) -> list[tuple] | None:
    """Rows of the layout at one font scale, or None if a word finds no room.

    A word is centred on the cell nearest the canvas centre around which its box is free.
    Fonts go below MIN_FONT only at scales so small that nothing else helps.
    """
    free = grid.free
    least = max(1, min(MIN_FONT, round(MAX_FONT * scale)))
    font_cap = MAX_FONT
    out, full = [], set()
    for word, weight, rotated, length in words:
        size = min(font_cap, max(least, round(MAX_FONT * weight * scale)))
        while True:
            ch, cw = box(length, size, rotated)
            # Cells are never freed again, so boxes that found no room once need no other look.
            room = (ch, cw) not in full and _room(_room(free, ch, ACROSS), cw, 1)
            if room:
                break
            full.add((ch, cw))
            if size == least:
                return None
            size = max(least, min(size - 1, int(size * 0.8)))
        to_centre = ch // 2 * ACROSS + cw // 2
        corner = grid.first(room << to_centre) - to_centre
        free ^= _box_cells(ch, cw) << corner
        r0, c0 = divmod(corner, ACROSS)
        font_cap = size
        shade = int(round(200 - 170 * weight))
        out.append((name, word, c0 * CELL, r0 * CELL, cw * CELL, ch * CELL, size, rotated, shade))
    return out


def cloud_layout(weights: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per-name placement of (name, word, weight, rank) rows; groups must be top-k bounded.

    Placement is CPU-bound Python while its input is tiny, so adaptive
    execution would merge the input into very few tasks; an explicit hash
    repartition on the name (which the grouping then reuses) keeps every core
    busy.  ``partitions`` defaults to four tasks per core, or the shuffle
    partitions when those are more, so uneven groups still balance.
    """
    spark = weights.sparkSession
    if partitions is None:
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                         4 * spark.sparkContext.defaultParallelism)
    ranked = F.sort_array(F.collect_list(F.struct("rank", "word", "weight")))
    names = weights.repartition(partitions, "name").groupBy("name").agg(ranked.alias("ranked")).select(
        "name", F.col("ranked.word").alias("words"), F.col("ranked.weight").alias("weights"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), AT_ONCE):
                some = frame.iloc[first:first + AT_ONCE]
                yield pd.DataFrame([row for name in zip(some["name"], some["words"], some["weights"], strict=True)
                                    for row in placed_words(*name)], columns=LAYOUT.fieldNames())

    return names.mapInPandas(run, schema=LAYOUT)


def _xml_escape(c):
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


HEAD = (f'<svg xmlns="http://www.w3.org/2000/svg" width="{WIDTH}" height="{HEIGHT}" '
        f'viewBox="0 0 {WIDTH} {HEIGHT}" font-family="monospace">')


def with_empty_clouds(clouds: DataFrame, names: DataFrame) -> DataFrame:
    """Add an empty canvas for every one of ``names`` (name) that has no cloud."""
    missing = names.select("name").distinct().join(clouds.select("name"), "name", "left_anti")
    return clouds.unionByName(missing.select("name", F.lit(HEAD + "</svg>").alias("svg")))


def cloud_render(layout: DataFrame) -> DataFrame:
    """(name, svg): one grey-on-transparent SVG of WIDTH x HEIGHT per name.

    Each word becomes a <text> element with built-in string functions; a
    name's elements are gathered with a bounded collect_list, ordered by font
    size and word so the picture is deterministic.
    """
    baseline_x = F.when(F.col("rotated"), F.col("x") + (F.col("width") * 0.8).cast("int")).otherwise(F.col("x"))
    baseline_y = F.when(F.col("rotated"), F.col("y") + F.col("height")).otherwise(
        F.col("y") + (F.col("font_size") * 0.9).cast("int"))
    transform = F.when(F.col("rotated"),
                       F.format_string(' transform="rotate(-90 %d %d)"', baseline_x, baseline_y)
                       ).otherwise(F.lit(""))
    longest = F.greatest("width", "height")
    squeezed = F.when((longest >= F.when(F.col("rotated"), HEIGHT).otherwise(WIDTH))
                      | (F.length("word") * F.col("font_size") * GLYPH_WIDTH > longest),
                      F.format_string(' textLength="%d" lengthAdjust="spacingAndGlyphs"',
                                      longest)).otherwise(F.lit(""))
    element = F.format_string(
        '<text x="%d" y="%d" font-size="%d" fill="rgb(%d,%d,%d)"%s%s>%s</text>',
        baseline_x, baseline_y, F.col("font_size"), F.col("shade"), F.col("shade"), F.col("shade"),
        squeezed, transform, _xml_escape(F.col("word")))
    per_name = layout.select("name", F.struct(
        (-F.col("font_size")).alias("o1"), F.col("word").alias("o2"), element.alias("e")).alias("t"))
    return per_name.groupBy("name").agg(
        F.concat(F.lit(HEAD),
                 F.array_join(F.transform(F.sort_array(F.collect_list("t")), lambda s: s["e"]), ""),
                 F.lit("</svg>")).alias("svg"))


def cloud_status(documents: DataFrame, cloud_files: DataFrame) -> DataFrame:
    """(name, ready): whether each document has a picture named exactly name + '.png'."""
    pics = cloud_files.select(F.col("file_name").alias("cloud_file")).distinct() \
        .withColumn("ready", F.lit(True))
    docs = documents.select("name").distinct().withColumn("cloud_file", picture_name("name"))
    return (docs.join(pics, "cloud_file", "left")
            .select("name", F.coalesce("ready", F.lit(False)).alias("ready")))


def orphan_clouds(cloud_files: DataFrame, documents: DataFrame) -> DataFrame:
    """Picture rows ending in '.png' whose stem names no document."""
    pngs = cloud_files.where(F.col("file_name").endswith(".png")).withColumn(
        "stem", F.expr("substring(file_name, 1, char_length(file_name) - 4)"))
    docs = documents.select(F.col("name").alias("stem")).distinct()
    return pngs.join(docs, "stem", "left_anti").select("file_name", "size_bytes", "modified_at")
