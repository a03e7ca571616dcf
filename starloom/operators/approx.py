"""Approximate aggregates backed by Spark's mergeable sketches.

Both run as ordinary partial/final aggregations: each task builds a small
sketch per group (HyperLogLog++ registers, or a quantile summary) and only the
sketches are shuffled, so memory per group is bounded whatever the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str | Column], value: Column, name: str,
                    rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` per group (HyperLogLog++, relative standard deviation ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).cast("long").alias(name))


def approx_quantiles(df: DataFrame, keys: Sequence[str | Column], value: str,
                     quantiles: dict[str, float], accuracy: int = 10_000,
                     count_name: str | None = "rows") -> DataFrame:
    """Approximate quantiles per group, each within 1/accuracy of the target rank.

    ``quantiles`` maps output names to probabilities.  The exact row count is
    returned alongside when ``count_name`` is given.
    """
    probs = list(quantiles.values())
    aggs = [F.percentile_approx(value, probs, accuracy).alias("__q")]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).cast("long").alias(count_name))
    grouped = df.groupBy(*keys).agg(*aggs)
    names = [k if isinstance(k, str) else None for k in keys]
    return grouped.select(*[c for c in grouped.columns if c != "__q"],
                          *[F.col("__q")[i].alias(n) for i, n in enumerate(quantiles)]) \
        if all(names) else grouped
