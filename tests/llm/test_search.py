import numpy as np
from pyspark.sql import functions as F
from starloom.llm import vector_search
from starloom.llm.language_id import identified_languages

from tests.llm.helpers import documents


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_PER_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERIES_PER_GROUP", 7)
    vectors = np.random.default_rng(1).normal(0, 0.2, (400, 40)).astype(np.float32)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [float("nan")] * 40), (1040, [None] * 40), (1060, [float("inf")] * 40)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, 20).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    grid = np.floor(vectors.astype(float) * 64).astype(int)
    for query in range(0, 400, 20):
        scores = sorted((-int(grid[query] @ grid[i]), i) for i in range(400) if i != query)[:20]
        assert found.pop(query) == [(-s, i) for s, i in scores]
    assert not found


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    rows = vector_search.nearest_vectors(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in rows] == [(0, 1, 1, 64 * 128)]
    assert vector_search.nearest_vectors(table, F.lit(True)).count() == 2
    assert vector_search.nearest_vectors(table.where("false"), F.lit(True)).count() == 0


def test_each_row_of_a_repeated_query_has_its_own_neighbours(spark):
    rows = [(0, [1.0]), (0, [1.0]), (0, [-1.0]), *((i, [i / 64]) for i in range(1, 9))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") == 0, 3).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == sorted([(1, 8), (2, 7), (3, 6)] * 2 + [(1, 1), (2, 2), (3, 3)])


def test_languages_of_held_out_texts(spark):
    english = "the quick brown fox jumps over the lazy dog and then runs with the others through the woods"
    german = "der schnelle braune fuchs springt über den faulen hund und läuft dann mit den anderen durch den wald"
    texts = {i: " ".join((english, german)[i % 2].split()[i % 5:]) for i in range(60)}
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en").otherwise("de"))
    odd = documents(spark, {100: None, 101: "", 102: "123 !?", 103: "the dog " * 30000}, lang=None)
    found = {r.doc_id: r for r in identified_languages(docs.union(odd), F.col("doc_id") % 3 == 0).collect()}
    assert all(found[i].lang_pred == ("en", "de")[i % 2] for i in texts)
    assert [found[i].lang_pred for i in range(100, 104)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert identified_languages(odd, F.lit(True)).where("lang_pred <> 'und'").count() == 0
