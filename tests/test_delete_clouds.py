"""Pictures that delete requests remove."""

from datetime import datetime

from termdex.plans import queries as q


def test_only_held_documents_lose_their_picture(spark, scratch):
    at = datetime(2026, 1, 1)
    rows = [(1, at, "delete", "docs/book.txt", None), (2, at, "delete", "gone.txt", None),
            (3, at, "delete", "global.txt", None), (4, at, "upload", "new.txt", 5),
            (5, at, "delete", "new.txt", None), (6, at, "delete", None, None)]
    tables = {
        "requests": (rows, "request_id long, at timestamp, kind string, file_path string, size_bytes long"),
        "term_counts": ([("book", "word", 1), ("kept", "word", 1), ("global", "word", 2)],
                        "name string, word string, counts long"),
        "cloud_files": ([(f"{n}.png", 1, at) for n in ("book", "gone", "global", "new", "kept", "book.v2", "Book")],
                        "file_name string, size_bytes long, modified_at timestamp")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    assert {r.file_name for r in q.delete_clouds(spark, scratch).collect()} == {"book.png", "new.png"}
