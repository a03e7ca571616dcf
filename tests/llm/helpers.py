"""Small made-up tables for the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: dict[int | None, str | None], lang: str = "en") -> DataFrame:
    rows = [(i, t, lang, None, None if t is None else len(t)) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS)


def sentence(seed: int, words: int, prefix: str = "w") -> str:
    """Invented words that are the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(f"{prefix}{draw.randrange(5000)}" for _ in range(words))
