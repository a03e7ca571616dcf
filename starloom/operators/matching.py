"""Matching of texts that differ by a slip of the pen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_letter_less(text: Column) -> Column:
    """``text`` itself and every text that leaves out one of its characters; digits always stay."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.when(
        ~F.substring(text, i, F.lit(1)).rlike("[0-9]"),
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.array_append(F.array_compact(shorter), text))


def near_matches(values: DataFrame, column: str, min_length: int = 5) -> DataFrame:
    """Pairs of different texts that become equal once each leaves out at most one character.

    That covers a missing, added, exchanged or moved letter and two swapped
    ones.  Texts are joined on what is left of them, so only likely pairs meet
    and never all pairs.  Digits must agree: they tell numbered members apart.
    Returns ``column`` and ``other``, each pair once with the smaller text
    first.  NULLs and texts below ``min_length`` characters have no match.
    """
    known = values.select(F.col(column).alias("value")).where(F.length("value") >= min_length).distinct()
    keyed = known.select("value", F.explode(one_letter_less(F.col("value"))).alias("rest"))
    others = keyed.select(F.col("value").alias("other"), "rest")
    return keyed.join(others, "rest").where("value < other") \
        .select(F.col("value").alias(column), "other").distinct()
