"""File folders, the JDBC round trip, SQL views with bound values, and cluster exports."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from termdex.operators.frequencies import cluster_by_word, label_document
from termdex.plans.folders import folder_documents, list_corpus_files, read_upload_files
from termdex.plans.index import CorpusIndex
from termdex.schemas import TF
from termdex.sources.files import read_text_files


def _write(root, rel, data):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def _folder(scratch):
    root = os.path.join(scratch, "uploads")
    _write(root, "1/a.txt", b"Spark spark data the\n")
    _write(root, "2/B.TXT", b"data cloud CLOUD cloud\r\n")
    _write(root, "3/book.v2.txt", b"book words\rmore text\n")
    _write(root, "4/my book.txt", b"spaced name\n")
    _write(root, "5/sub/c.txt", b"Spark, data; data! word\n")
    _write(root, "6/x.txt.md", b"not admitted\n")
    _write(root, "7/txt", b"not admitted\n")
    _write(root, "8/global.txt", b"reserved name\n")
    _write(root, "9/a.txt", b"second upload of a\n")
    _write(root, "10/empty.txt", b"")
    _write(root, "11/_u.txt", b"skipped by spark\n")
    _write(root, "12/.h.txt", b"skipped by spark\n")
    # Deliberately invalid UTF-8, made up for the test.
    _write(root, "13/bad.txt", b"caf\xe9 latte\n")
    return root


def test_folder_lines_and_names(spark, scratch):
    root = _folder(scratch)
    rows = read_upload_files(spark, root).collect()
    names = {r.name for r in rows}
    assert {"a", "B", "book", "my book", "c", "x", "global", "bad"} <= names
    assert "u" not in names and "h" not in names and "empty" not in names
    book = sorted(r.line for r in rows if r.name == "book")
    assert book == ["book words", "more text"]
    assert [r.line for r in rows if r.name == "B"] == ["data cloud CLOUD cloud"]
    last = {r.name for r in read_text_files(spark, root, last_dot=True).collect()}
    assert "book.v2" in last


def test_folder_admission_and_status(spark, scratch):
    root = _folder(scratch)
    stored = spark.createDataFrame([("c", "word", 1)], TF)
    lines, status = folder_documents(spark, root, stored)
    st = {(r.path.split("/uploads/")[1], r.status) for r in status.collect()}
    assert ("1/a.txt", "accepted") in st and ("9/a.txt", "repeat") in st
    assert ("8/global.txt", "reserved") in st and ("5/sub/c.txt", "stored") in st
    assert ("6/x.txt.md", "extension") in st and ("7/txt", "extension") in st
    assert ("10/empty.txt", "accepted") in st and ("11/_u.txt", "hidden") in st
    words = lines.select(F.explode(F.regexp_extract_all("line", F.lit(r"[\p{L}\p{N}_]{4,}"), 0)))
    assert "latte" in {r[0] for r in words.collect()}


def test_listing_includes_empty_files(spark, scratch):
    root = _folder(scratch)
    listed = list_corpus_files(spark, root).collect()
    rows = {r.file_name: r.size_bytes for r in listed}
    assert rows["empty.txt"] == 0 and rows["_u.txt"] == 17
    assert len({r.path for r in listed}) == len(listed) == 13


@pytest.fixture()
def database_of_its_own():
    """An in-memory database inside this process."""
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_views_take_bound_values(spark):
    index = CorpusIndex.create(spark)
    index.append_tf(spark.createDataFrame([("x'; DROP TABLE tf; --", "data", 1)], TF), "b")
    index.views(prefix="t_")
    got = spark.sql("SELECT counts FROM t_tf WHERE name = :name",
                    args={"name": "x'; DROP TABLE tf; --"}).collect()
    assert [r.counts for r in got] == [1]


def test_export_and_clustering(spark, scratch):
    index = CorpusIndex.create(spark)
    index.replace_clouds(spark.createDataFrame([("a", "<svg/>"), ("b", "<svg></svg>")],
                                               "name string, svg string"))
    out = os.path.join(scratch, "export")
    index.export_clouds(spark.createDataFrame([("a",)], "name string"), out)
    assert os.path.isdir(os.path.join(out, "name=a")) and not os.path.exists(os.path.join(out, "name=b"))
    counts = label_document(spark.createDataFrame([("data", 2), ("word", 1)], "word string, counts long"), "n")
    clustered = cluster_by_word(counts, 2)
    assert sorted(clustered.collect()) == sorted(counts.collect())
