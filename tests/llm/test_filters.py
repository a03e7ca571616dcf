import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from starloom.llm import decontamination
from starloom.llm.decontamination import benchmark_passages, without_benchmark
from starloom.llm.quality import fit_grades, graded_documents

from tests.llm.helpers import documents, sentence


def test_benchmark_passages_and_paraphrases(spark):
    items = {i: sentence(1000 + i, 25 + i) for i in range(12)}
    table = spark.createDataFrame([*items.items(), (90, None), (91, "short")], "item_id long, text string")
    words = items[3].split()
    loose = " ".join(w for i, w in enumerate(words) if i % 4 or i > 18)  # drops a fifth, keeps the end
    texts = {i: sentence(i, 300) for i in range(60)}
    texts |= {100: sentence(7, 333) + " " + items[0].upper() + ". " + sentence(8, 70), 101: items[5], 102: loose,
              103: " ".join(words[:9]) + " " + sentence(5, 80), 104: None, 105: "",
              106: sentence(9, 20000) + " " + items[11], None: sentence(77, 9)}
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(docs, table).collect()}
    assert found == {(100, 0), (101, 5), (102, 3), (106, 11)}
    kept = without_benchmark(docs, table)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == texts.keys() - {100, 101, 102, 106}
    assert benchmark_passages(docs, table.where("false")).count() == 0
    assert benchmark_passages(docs.where("false"), table).count() == 0


@pytest.mark.parametrize("share", [0.34, 0.6])
def test_passages_that_many_documents_share(spark, share):
    item = sentence(4000, 20)
    table = spark.createDataFrame([(1, item), (2, sentence(5000, 30))], "item_id long, text string")
    texts = {i: f"{sentence(10 + i, 50 + i % 16)} {item if i < 100 * share else ''} {sentence(-i, 40)}"
             for i in range(100)}
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(documents(spark, texts), table).collect()}
    assert found == {(i, 1) for i in range(100) if i < 100 * share}


def test_parts_of_a_benchmark_give_the_rows_of_one_search(spark, monkeypatch):
    items = {i: sentence(1000 + i, 20 + i % 9) for i in range(40)}
    table = spark.createDataFrame([(f"item {i}", text) for i, text in items.items()], "item_id string, text string")
    docs = documents(spark, {i: f"{sentence(i, 90)} {items[i]} {items[(i + 7) % 40]}" for i in range(40)})
    whole = sorted(benchmark_passages(docs, table).collect())
    assert [(r.doc_id, r.item_id) for r in whole] == sorted(
        (i, f"item {item}") for i in range(40) for item in (i, (i + 7) % 40))
    monkeypatch.setattr(decontamination, "PART_CHARS", 2000)
    monkeypatch.setattr(decontamination, "SEARCHED_ITEMS", 4)
    sizes, of = [], decontamination.Vocabulary.items
    monkeypatch.setattr(decontamination.Vocabulary, "items",
                        lambda self, some: sizes.append(some.count()) or of(self, some))
    parts = sorted(benchmark_passages(docs, table).collect())
    assert sum(sizes) == 40 and max(sizes) < 25
    assert [(r.doc_id, r.item_id, r.matched_share) for r in parts] == [
        (r.doc_id, r.item_id, r.matched_share) for r in whole]
    assert np.allclose([r.cosine for r in parts], [r.cosine for r in whole], atol=1e-4)


def test_most_paraphrases_are_found(spark):
    """Made-up paraphrases: a quarter of the words replaced, one in eight left out, the answer kept."""
    draw = random.Random(3)
    items = {i: sentence(1000 + i, 24 + i % 30) for i in range(200)}

    def paraphrase(text):
        words = text.split()
        loose = [(f"other{draw.randrange(900)}" if draw.random() < 0.25 else w) for w in words[:-5]
                 if draw.random() > 0.125]
        return " ".join(loose + words[-5:])

    texts = {i: f"{sentence(i, 60)} {paraphrase(items[i])} {sentence(-i, 60)}" for i in items}
    expected = {i for i in items if words_in_order(items[i], texts[i]) >= decontamination.PARAPHRASED}
    assert len(expected) > 100
    table = spark.createDataFrame([*items.items()], "item_id long, text string")
    found = {r.doc_id for r in benchmark_passages(documents(spark, texts), table).collect() if r.doc_id == r.item_id}
    assert len(found & expected) >= 0.9 * len(expected)


def words_in_order(item, text):
    """Share of the item's words that recur in order, by plain dynamic programming."""
    item, text = item.split(), text.split()
    best = [0] * (len(item) + 1)
    for word in text:
        best = [0, *_next_row(item, word, best)]
    return best[-1] / len(item)


def _next_row(item, word, above):
    left = 0
    for at, own in enumerate(item):
        left = above[at] + 1 if own == word else max(left, above[at + 1])
        yield left


def test_singular_vectors_come_from_all_documents(spark):
    items = {i: sentence(i, 12, f"t{i}x") for i in range(90)}
    table = spark.createDataFrame([*items.items()], "item_id long, text string")
    vocabulary = decontamination.Vocabulary.of(table)
    own = decontamination.encoded(table, "item_id", vocabulary)
    last = spark.range(4100).orderBy(F.xxhash64("id").desc()).first().id
    fits = []
    for text in ("nothing", items[89]):
        docs = documents(spark, {i: text if i == last else "nothing" for i in range(4100)})
        fits.append(decontamination.latent_words(decontamination.encoded(docs, "doc_id", vocabulary), own, vocabulary))
    assert not np.allclose(*fits, atol=0.1)


def test_short_items_count_when_all_words_stand_in_a_row(spark):
    table = spark.createDataFrame([(1, "Who wrote Zauberberg?"), (2, "w1 w2 w3 w4 w5 w6 w7"), (3, "?!"),
                                   (4, sentence(4000, 30))], "item_id long, text string")
    texts = {1: f"{sentence(1, 47)} who wrote 'Zauberberg'", 2: "who really wrote zauberberg", 3: "who wrote",
             4: "w1 w2 w3 w4 w5 w6 w8", 5: "w0 w1 w2 w3 w4 w5 w6 w7 w8", 6: "zauberberg"}
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(documents(spark, texts), table).collect()}
    assert found == {(1, 1), (5, 2)}


def test_grades_of_unseen_documents(spark):
    # Made-up ratings: texts that hold the word "grumblefish" are bad, "splendid" ones are good.
    texts, grades = {}, []
    for i in range(600):
        kind = i % 3
        texts[i] = f"{sentence(i, 40)} {('grumblefish', 'ordinary', 'splendid')[kind]} {sentence(-i, 40)}"
        if i < 450:
            grades.append((i, kind))
    docs = documents(spark, {**texts, 900: None, 901: ""})
    ratings = spark.createDataFrame([*grades, (900, None), (None, 1)], "doc_id long, grade int")
    rows = {r.doc_id: r for r in graded_documents(docs, fit_grades(docs, ratings, 2)).collect()}
    unseen = range(450, 600)
    right = sum(rows[i].selected == (i % 3 == 2) for i in unseen)
    assert right >= 0.95 * len(unseen)
    mean = [sum(rows[i].expected_grade for i in unseen if i % 3 == k) / 50 for k in range(3)]
    assert mean[0] < mean[1] < mean[2]
    assert all(0 <= r.tail_probability <= r.expected_grade <= 2 for r in rows.values())
    unrated = graded_documents(docs, fit_grades(docs, ratings.where("false"), 2))
    assert unrated.where(~F.col("selected")).count() == 0
