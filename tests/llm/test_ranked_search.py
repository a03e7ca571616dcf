import math
import re
from collections import Counter

from starloom.llm import ranked_search
from starloom.llm.ranked_search import best_documents

from tests.llm.helpers import documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_ranking(texts, items, k):
    """All scores by the formula, sorted."""
    counts = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    documents_, total = len(counts), sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, query in items.items():
        scores = []
        for doc, c in counts.items():
            m = 10 + 90 * c.total() * documents_ // total
            score = sum(math.floor(1000 * math.log((2 * documents_ + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(query)))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_ranking_equals_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET_DOCUMENTS", 16)
    texts = {i: sentence(i % 250, 5 + i * 7 % 90) for i in range(400)}  # repeated texts tie
    texts |= {500: None, 501: "", 502: "?!", 503: "Ça İstanbul W1,w2;W3", 504: sentence(1, 20000), 505: "ça w1 w1 w1"}
    items = {i: sentence(i, 30) for i in range(12)} | {50: "ÇA w1 w1", 51: "ça istanbul", 52: "nowhere", 53: "--"}
    table = spark.createDataFrame([*items.items(), (0, items[0]), (60, None)], "item_id long, text string")
    docs = documents(spark, {**texts, None: "w1"}).repartition(3)
    expected = plain_ranking(texts, items, 10)
    assert sorted(map(tuple, best_documents(docs, table).collect())) == expected
    monkeypatch.setattr(ranked_search, "PART_CHARS", 500)
    assert sorted(map(tuple, best_documents(docs, table).collect())) == expected


def test_empty_tables_and_text_ids(spark):
    table = spark.createDataFrame([("a", "w1 w2"), (None, "w3")], "item_id string, text string")
    docs = documents(spark, {1: "w1 w3", 2: "w9"})
    assert sorted(map(str, (r.item_id for r in best_documents(docs, table).collect()))) == ["None", "a"]
    assert best_documents(docs.where("false"), table).count() == 0
    assert best_documents(docs, table.where("false")).count() == 0
