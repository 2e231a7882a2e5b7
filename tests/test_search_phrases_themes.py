"""Searches, phrases and themes on rows made up for the purpose."""
from termdex.operators.search import search
from termdex.operators.themes import OTHER, document_themes
from termdex.schemas import TF


def test_search_sums_the_scores_of_distinct_words(spark):
    docs = spark.createDataFrame([(1, "blue blue whale"), (2, "blue bird"), (3, None), (4, "Whale"), (10, "whale")],
                                 "doc_id long, text string")
    texts = spark.createDataFrame([(7, "whale, BLUE whale unknown"), (8, None), (9, "none"), (None, "bird")],
                                  "item_id long, text string")
    got = {(r.item_id, r["rank"]): (r.doc_id, round(r.score, 6), r.matched) for r in search(docs, texts, 3).collect()}
    assert got == {(7, 1): (1, 1.333333, 2), (7, 2): (2, 0.5, 1), (7, 3): (4, 0.333333, 1), (None, 1): (2, 1.0, 1)}


def test_documents_about_one_thing_share_a_theme(spark):
    about = [["river", "water", "fish", "boat"], ["engine", "wheel", "road", "brake"]]
    rows = [(f"{i}-{n}", w, 1) for i, words in enumerate(about) for n in range(8) for w in words if w != words[n % 4]]
    found = dict(document_themes(spark.createDataFrame(rows + [("lone", "unheard", 3)], TF), themes=2).collect())
    assert len(found) == 17 and found.pop("lone") == OTHER
    assert len(set(found.values())) == 2
    assert all(len({t for n, t in found.items() if n[0] == i}) == 1 for i in "01")
