import pytest


@pytest.fixture()
def documents(spark):
    """Make a documents table from (doc_id, text) rows, with an extra column named like an internal one."""
    def make(rows):
        full = [(i, t, "en", "s", len(t or ""), "x") for i, t in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long, size string")
    return make
