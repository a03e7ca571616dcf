"""Counting measures and ratio-of-sums rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import indicator, percent


def highest(columns: Sequence[str]) -> list[Column]:
    """Aggregates that keep the highest value of each column under its own name."""
    return [F.max(c).alias(c) for c in columns]


def conditional_count(df: DataFrame, keys: Sequence[str], predicate: Column,
                      name: str = "matches", weight: str | None = None,
                      latest: Sequence[str] = ()) -> DataFrame:
    """Rows per group where ``predicate`` holds; groups with none give 0, NULL keys group together.

    With ``weight``, each row stands for that many rows (pre-aggregated input).
    Columns in ``latest`` keep the highest value of all rows of the group.
    """
    hits = indicator(predicate) if weight is None else F.when(predicate, F.col(weight)).otherwise(0)
    return df.groupBy(*keys).agg(F.sum(hits).cast("long").alias(name), *highest(latest))


def capacity_measures(df: DataFrame, keys: Sequence[str], predicate: Column, capacity: str,
                      used: str = "used", free: str = "free", ratio: str = "ratio") -> DataFrame:
    """Used count per group, free = capacity - used, and the exact two-decimal percentage.

    ``capacity`` must be one of ``keys`` (it is an attribute of the group).
    """
    return free_capacity(conditional_count(df, keys, predicate, used), used, capacity, free, ratio)


def free_capacity(df: DataFrame, used: str, capacity: str, free: str = "free", ratio: str = "ratio") -> DataFrame:
    """Add free = capacity - used and the exact two-decimal percentage to counted rows.

    ``free`` is NULL where capacity is NULL and may be negative; the ratio is
    NULL where capacity is 0 or NULL and is not clamped.
    """
    return df.withColumns({
        free: F.col(capacity) - F.col(used),
        ratio: percent(F.col(used), F.col(capacity)),
    })


def usable_capacity(used: Column, free: Column) -> Column:
    """Capacity of a row given its used and free measures, NULL when it cannot count.

    A row counts toward a rate when its free measure is known and used + free
    is not zero.
    """
    total = used + free
    return F.when(free.isNotNull() & (total != 0), total)


def exact_ratio(part: Column, whole: Column) -> Column:
    """part / whole as an exact decimal with 17 fractional digits, for comparisons."""
    return (part.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")) / F.nullif(
        whole.cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
