"""Operators on documents against plain Python versions, odd rows included."""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from termdex.llm import mixing
from termdex.llm.components import components
from termdex.llm.near_copies import near_copies
from termdex.llm.packing import pack
from termdex.llm.token_files import find_documents, read_tokens, with_checksum, write_tokens
from termdex.llm.tokenizing import Encoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"word{i}" for i in range(200))
# Made-up texts: null, empty, blank, short, copies, near copies, repeated ids and a very long one.
ROWS = [(1, None), (2, ""), (3, " \n "), (4, "One two"), (5, "one TWO"), (6, BASE), (7, BASE + " end"),
        (8, BASE.upper()), (9, BASE.replace("word100 ", "other ")), (10, "é<|endoftext|>  a\n b, it's 12."),
        (11, "long " * 30_000), (11, "long " * 30_000), (12, "another text"), (12, BASE), (None, BASE)]


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder = Encoder(tokenizer_file(name))
    texts = [t or "" for _, t in ROWS] + ["a b.\nC d", "x%%% ", " ,", "\u00df. \u4e2d\u6587 ok\n\n", "e\u0301. I'LL."]
    texts += ["a" + " \u00a0" * n + end for n in (1, 2, 4, 9) for end in (" b", "b", "")] + ["a\u00a0 \u00a0 b\n \n c"]
    want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_every_character_next_to_punctuation(name):
    encoder = Encoder(tokenizer_file(name))
    letters = [chr(c) for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}. {c}b, {c}\n{c}" for c in letters[i:i + 16]) for i in range(0, len(letters), 16)]
    texts += ["BELED\u0130YES\u0130.", "\u0995\u09df, \u0958!"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_token_files_round_trip(spark, documents, scratch):
    path, file = f"{scratch}/tokens", tokenizer_file("byte_bpe_50k.json")
    write_tokens(documents(ROWS), path, file, shards=3)
    got = with_checksum(read_tokens(spark, path)).orderBy("start").collect()
    encoder, start = Encoder(file), 0
    order = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    for row, (doc_id, text) in zip(got, order, strict=True):
        ids = encoder.encode([text or ""])[0] + b"\0\0\0\0"
        assert tuple(row) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert [r.doc_id for r in find_documents(spark, path, [4]).collect()] == [4]


def test_near_copies_match_brute_force(documents):
    got = {(r.doc_id, r.n_shingles): r for r in near_copies(documents(ROWS)).collect()}
    linked = {6: 6, 7: 6, 8: 6, 9: 6, 4: 4, 5: 4, 1: 1, 2: 2, 3: 3, 10: 10, 11: 11, 12: 6}
    for doc_id, text in ROWS:
        row = got[doc_id, len(shingles(text))]
        assert row.component_id == linked.get(doc_id)
        assert row.kept == (doc_id is None or doc_id == linked[doc_id])


def test_large_families_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr("termdex.llm.near_copies.BLOCK_DOCUMENTS", 7)
    rng = np.random.default_rng(9)
    rows, words = [], [f"v{i}" for i in range(120)]
    for i in range(90):  # a made-up text that drifts: neighbours are close, the ends are not
        words[int(rng.integers(120))] = f"n{i}"
        rows.append((i, " ".join(words[:120 - i % 3])))
    sets, root = [shingles(t) for _, t in rows], list(range(90))
    for i in range(90):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    assert {r.doc_id: r.component_id for r in near_copies(documents(rows)).collect()} == dict(enumerate(root))
    assert len(set(root)) < 60


def test_components_of_a_long_path(spark):
    edges = spark.range(0, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components(edges).collect()} == {0}
    assert components(edges.limit(0)).count() == 0


def test_packing_keeps_every_token_once(documents):
    file = tokenizer_file("word_bpe_49k.json")
    pieces = pack(documents(ROWS), file, size=64).collect()
    encoder, seen, filled = Encoder(file), {}, {}
    for p in pieces:
        seen.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, bytes(p.ids)))
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, text in ROWS:
        ids = encoder.encode([text or ""])[0] + (1).to_bytes(4, "little")
        times = sum(r == (doc_id, text) for r in ROWS)
        assert b"".join(x for _, x in sorted(seen[doc_id, len(ids) // 4])[::times]) == ids
    for parts in filled.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or ends[-1] & (ends[-1] - 1) == 0


def test_mix_reaches_its_targets_and_limits(spark):
    rows = [(i, s, 1 + i % 50) for i in range(3_000) for s in [("a", "b", None)[min(i % 10, 2)]]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(docs, mixing.cycled_weights(docs, (5, 2, 1)), share=1.5).toPandas()
    assert (got.taken <= 2 * got["size"]).all()
    for source, part in got.groupby("source", dropna=False):
        assert abs(part.taken.sum() - part.target.iloc[0]) < 0.01 * part.target.iloc[0]
        assert part.target.iloc[0] <= 2 * part["size"].sum()
    assert abs(got.taken.sum() - 1.5 * got["size"].sum()) < 0.01 * got["size"].sum()


def test_mix_repeats_whole_rows(documents):
    docs = documents([(i, f" a{i}  b\tc d ") for i in range(400)] + [(500, None)])
    clashing = docs.select("*", *[F.lit(c).alias(c) for c in ("target", "taken", "repeats", "first_words", "row",
                                                              "source_size", "_slice", "weight")])
    out = mixing.repeated(clashing, mixing.cycled_weights(docs, (1,)), share=1.4)
    assert out.columns == clashing.columns
    assert set(out.where("text is not null").collect()) == set(clashing.where("text is not null").collect())
    assert abs(out.count() - 560) <= 2


def test_pipeline_stages(spark, documents):
    docs = documents([(i, f"a b c d{i}") for i in range(40)])
    assert corpus_pipeline.mix_sources(spark, docs, "").count() == 60
    copies = documents([(1, BASE), (2, BASE + " end"), (3, "one two"), (3, "one two"), (4, None), (None, BASE)])
    kept = corpus_pipeline.drop_copies(spark, copies, "")
    assert kept.columns == copies.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4]


def test_whole_pipeline(spark, scratch):
    # Made-up corpus: insults are toxic, shouted texts poor; ten copies of one text.
    rng = np.random.default_rng(5)
    def prose(n):
        return " ".join(f"w{x}" + "." * (x % 7 == 0) for x in rng.integers(0, 300, n).tolist())
    rows, same = [], prose(80)
    for i in range(600):
        text = same if i % 60 == 1 else prose(80)
        text = text + " You vile brute. " + prose(9) if i % 6 == 0 else text.upper().replace(" ", "!! ") if i % 6 == 3 else text
        rows.append((i, text, "en", "ab"[i % 2], len(text), "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, target string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 != 3), int(i % 6 == 0)) for i in range(600)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").distinct().collect()}
    clean = {i for i in range(600) if i % 3 and i % 60 != 1} | {1}
    assert len(found - clean) <= 10 and len(found & clean) >= 0.8 * len(clean)


def test_empty_tables(documents, scratch):
    none = documents([(1, "a")]).where("doc_id = 2").drop("size")
    assert near_copies(none).count() == 0 and pack(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    sized = none.withColumn("size", mixing.word_count("text"))
    assert mixing.mix(sized, mixing.cycled_weights(none, (1,))).count() == 0
