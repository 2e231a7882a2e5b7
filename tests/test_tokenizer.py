"""Tokeniser cases: Unicode word classes, case mapping, lengths and separators."""

import pytest
from pyspark.sql import functions as F

from termdex.functions.text import is_token, pieces, tokens

CASES = [
    ("Größe ÜBER café", ["größe", "über", "café"]),
    ("don't well-known it's", ["well", "known"]),
    ("snake_case 2022 3.14159 _very_", ["snake_case", "2022", "14159", "_very_"]),
    ("the cat sat", []),
    ("area²² ½cup", ["area²²", "½cup"]),
    ("cafe\N{COMBINING ACUTE ACCENT}s", ["cafe"]),
    ("ΟΔΟΣ", ["οδος"[:-1] + "ς"]),
    ("İSTANBUL", ["stanbul"]),
    ("数据分析 数据", ["数据分析"]),
    ("𠀀𠀁 𠀀𠀁𠀂𠀃", ["𠀀𠀁𠀂𠀃"]),
    ("good😀news", ["good", "news"]),
    ("hyphen-\r\nated", ["hyphen", "ated"]),
    ("", []),
]


def test_tokens(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r.i: r.w for r in df.select("i", tokens("t").alias("w")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]


def test_null_text_has_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(F.explode(tokens("t"))).count() == 0


def test_pieces_keep_short_ones(spark):
    df = spark.createDataFrame([("Spark, data; don't 3.14 café",)], "t string")
    assert df.select(pieces("t")).first()[0] == ["spark", "data", "don", "t", "3", "14", "café"]


@pytest.mark.parametrize("word,ok", [("data", True), ("Data", False), ("dat", False),
                                     ("da-ta", False), ("abcd\n", False), ("größe", True),
                                     ("𠀀𠀁𠀂𠀃", True), ("½cup", True)])
def test_is_token(spark, word, ok):
    df = spark.createDataFrame([(word,)], "w string")
    assert df.select(is_token("w")).first()[0] is ok
