"""Cloud layout invariants and the SVG picture."""

import time
import xml.etree.ElementTree as ET

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from termdex.operators.clouds import (ACROSS, CELL, HEIGHT, WIDTH, _Grid, cloud_layout, cloud_render, place_words,
                                      placed_words, with_empty_clouds)
from termdex.operators.scoring import cloud_weights, tfidf_batch, top_terms


def _weights(n=200, name="doc"):
    return pd.DataFrame({"name": name, "word": [f"w{i:03d}" + "x" * (i % 7) for i in range(n)],
                         "weight": [1.0 - i / (n + 1) for i in range(n)], "rank": range(1, n + 1)})


def test_boxes_stay_on_canvas_and_do_not_overlap():
    out = place_words(_weights())
    assert len(out) == 200
    for r in out.itertuples():
        assert 0 <= r.x and r.x + r.width <= WIDTH and 0 <= r.y and r.y + r.height <= HEIGHT
    boxes = list(out[["x", "y", "width", "height"]].itertuples(index=False))
    for i, a in enumerate(boxes):
        for b in boxes[i + 1:]:
            assert a.x + a.width <= b.x or b.x + b.width <= a.x or \
                a.y + a.height <= b.y or b.y + b.height <= a.y


@pytest.mark.parametrize("letters,words", [("x", 200), ("\u6587", 200), ("x", 101), ("x", 1)])
def test_very_long_words_are_all_placed(letters, words):
    rows = pd.DataFrame({"name": "doc", "word": [f"{i:03d}" + letters * 2_000 for i in range(words)],
                         "weight": 1.0, "rank": range(1, words + 1)})
    start = time.monotonic()
    out = place_words(rows)
    assert time.monotonic() - start < 5 and len(out) == words
    taken = np.zeros((HEIGHT, WIDTH), int)
    for r in out.itertuples():
        assert r.x + r.width <= WIDTH and r.y + r.height <= HEIGHT and r.width and r.height
        taken[r.y:r.y + r.height, r.x:r.x + r.width] += 1
    assert taken.max() == 1


def test_size_never_rises_as_weight_falls():
    out = place_words(_weights())
    sizes = list(out["font_size"])
    assert sizes == sorted(sizes, reverse=True)


def test_layout_is_deterministic_and_independent_of_partitioning(spark):
    rows = pd.concat([_weights(60, f"n{i}") for i in range(6)])
    df = spark.createDataFrame(rows)
    a = cloud_layout(df, partitions=1).orderBy("name", "word").collect()
    b = cloud_layout(df.repartition(5), partitions=7).orderBy("name", "word").collect()
    assert a == b


def test_svg_parses_and_escapes(spark):
    # A made-up word with XML special characters.
    rows = pd.DataFrame({"name": "x", "word": ["a<b&c\"d'e", "plain"], "weight": [1.0, 0.5],
                         "rank": [1, 2]})
    svg = cloud_render(cloud_layout(spark.createDataFrame(rows))).first().svg
    root = ET.fromstring(svg)
    assert root.attrib["width"] == str(WIDTH) and root.attrib["height"] == str(HEIGHT)
    texts = [t.text for t in root.iter("{http://www.w3.org/2000/svg}text")]
    assert "a<b&c\"d'e" in texts and "plain" in texts


def test_weights_are_relative_to_the_best_word(spark):
    tf = spark.createDataFrame([("a", "spark", 2), ("a", "data", 1), ("b", "data", 3)],
                               "name string, word string, counts long")
    w = cloud_weights(top_terms(tfidf_batch(tf)))
    firsts = w.where("rank = 1").select(F.min("weight"), F.max("weight")).first()
    assert firsts[0] == 1.0 and firsts[1] == 1.0
    assert w.where("weight <= 0 OR weight > 1").count() == 0


def test_every_word_is_placed():
    # Made-up words: equal weights, one of 300 letters, and Chinese text.
    for words in ([f"word{i:04d}" for i in range(200)], ["x" * 300, "short"], ["x" * 40_000],
                  [chr(0x4E00 + i) * 8 for i in range(200)],
                  [f"{i:03d}" + "long" * 12 for i in range(200)]):
        rows = pd.DataFrame({"name": "n", "word": words, "weight": 1.0, "rank": range(1, len(words) + 1)})
        out = place_words(rows)
        assert sorted(out["word"]) == sorted(words)
        assert (out.x + out.width <= WIDTH).all() and (out.y + out.height <= HEIGHT).all()


def test_documents_without_words_get_an_empty_cloud(spark):
    clouds = spark.createDataFrame([("a", "<svg/>")], "name string, svg string")
    names = spark.createDataFrame([("a",), ("b",)], "name string")
    got = {r.name: r.svg for r in with_empty_clouds(clouds, names).collect()}
    assert got["a"] == "<svg/>" and len(ET.fromstring(got["b"])) == 0


def test_a_task_lays_out_many_names_at_once(spark):
    rows = pd.concat([_weights(5, f"n{i}") for i in range(250)])
    layout = cloud_layout(spark.createDataFrame(rows), partitions=1)
    assert "MapInPandas" in layout._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroups" not in layout._jdf.queryExecution().optimizedPlan().toString()
    assert layout.where("name = 'n7'").toPandas().drop(columns="name").equals(
        place_words(_weights(5, "n7")).drop(columns="name").astype(layout.toPandas().dtypes.drop("name")))


def test_every_word_takes_the_nearest_free_place():
    words = [f"word{'s' * (i % 7)}{i}" for i in range(15)]
    grid, taken = _Grid("nearest"), np.zeros((HEIGHT // CELL, WIDTH // CELL), bool)
    for row in placed_words("nearest", words, [1 / (i + 1) for i in range(15)]):
        column, top, width, height = (v // CELL for v in row[2:6])
        free = [(grid.cost[(r + height // 2) * ACROSS + c + width // 2], r, c)
                for r in range(taken.shape[0] - height + 1) for c in range(taken.shape[1] - width + 1)
                if not taken[r + height // 2, c + width // 2] and not taken[r:r + height, c:c + width].any()]
        assert min(free)[1:] == (top, column)
        taken[top:top + height, column:column + width] = True
