"""From raw documents to packed training sequences.

Each stage takes (spark, docs, location), where ``location`` is the folder of
the tables, and returns a DataFrame.  All but the last return the columns of
``documents``.  Every stage's result is stored and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import decontamination, identifiers, packing, quality, simhash
from starloom.llm.queries import quality_model, rank_file, table
from starloom.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality classifier selects."""
    return quality.selected_documents(docs, quality_model(docs, table(spark, location, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark(docs, table(spark, location, "benchmark"))


def anonymous_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind."""
    return identifiers.without_identifiers(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The pieces of the training sequences that hold the documents."""
    return packing.packed_documents(docs, rank_file())


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("personal data", anonymous_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents in ``location``."""
    docs = table(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
