"""The corpus operators over the tables of one folder.

Each function takes a session and the folder that holds ``<table>.parquet``,
works on all rows of its table with the operators' standard parameters, and
returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (decontamination, identifiers, language_id, main_text, packing, phrases, quality,
                          ranked_search, secrets, simhash, vector_search, web_archive)
from starloom.session import fresh_folder


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def rank_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def page_archives(spark: SparkSession, location: str) -> DataFrame:
    """Archive all pages and describe every record as read back from the archives."""
    return web_archive.archived_pages(table(spark, location, "pages"), fresh_folder(spark, "archives"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out of the learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return language_id.identified_languages(table(spark, location, "documents"), held_out)


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items that they hold."""
    return decontamination.benchmark_passages(table(spark, location, "documents"),
                                              table(spark, location, "benchmark"))


def personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data and other identifiers in every document."""
    return identifiers.identifier_report(table(spark, location, "documents"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.GradeModel:
    """A model of the ``labels`` of ``docs``: one point for good quality, one for no toxicity."""
    grade = F.col("quality") + 1 - F.col("toxic")
    return quality.fit_grades(docs, labels.select("doc_id", grade.alias("grade")), top_grade=2)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Expected grade, probability of the highest grade, and selection of every document."""
    docs = table(spark, location, "documents")
    return quality.graded_documents(docs, quality_model(docs, table(spark, location, "labels"))) \
        .select("doc_id", "expected_grade", "tail_probability", "selected")


def similar_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest_vectors(table(spark, location, "embeddings"),
                                         F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extracted_text(table(spark, location, "pages"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.packed_documents(table(spark, location, "documents"), rank_file())


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(table(spark, location, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document, by fixed patterns and by a model that learned from them."""
    return secrets.secret_report(table(spark, location, "documents"))


def benchmark_ranking(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(table(spark, location, "documents"), table(spark, location, "benchmark"))


def frequent_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, location, "documents"))
