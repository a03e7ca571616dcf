"""Corpus stages keep every column of their input, whatever its name."""

from pyspark.sql import functions as F

from starloom.llm.decontamination import without_benchmark
from starloom.llm.identifiers import without_identifiers
from starloom.llm.quality import GradeModel, graded_documents, selected_documents
from starloom.llm.quality import FEATURES
from starloom.llm.simhash import without_near_duplicates

import numpy as np

from tests.llm.helpers import documents, sentence

NAMES = ["hit", "spans", "base_spans", "selected", "expected_grade", "quality_score", "score", "document", "row", "words",
         "changed", "fingerprint", "component_id", "item_id", "cosine", "learned"]


def test_columns_with_clashing_names_are_kept(spark):
    texts = {i: f"{sentence(i, 40)} mail someone{i}@example.org" for i in range(6)} | {9: None}
    docs = documents(spark, texts).select("*", *(F.lit(7).alias(name) for name in NAMES))
    table = spark.createDataFrame([(1, sentence(99, 20))], "item_id long, text string")
    model = GradeModel(np.zeros(FEATURES), np.zeros(2))
    for result in (without_identifiers(docs), selected_documents(docs, model), without_benchmark(docs, table),
                   without_near_duplicates(docs)):
        assert result.columns == docs.columns
        rows = result.collect()
        assert len(rows) == 7 and all(r[name] == 7 for r in rows for name in NAMES)
    cleaned = {r.doc_id: r for r in without_identifiers(docs).collect()}
    assert cleaned[1].text == f"{sentence(1, 40)} mail [EMAIL]" and cleaned[1].n_chars == len(cleaned[1].text)
    assert cleaned[9].text is None
    assert all(r.selected is True for r in graded_documents(docs, model).collect())
