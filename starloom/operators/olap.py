"""Analytical operators over a fact or report: roll-ups, pivots, semi-additive measures,
rankings, rolling windows, period comparisons and trend fits.

Every operator aggregates first and only then ranks or windows, so windows run
over aggregated rows (one per group and period), never over raw fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import percent
from starloom.operators.measures import usable_capacity


def hierarchy_grid(df: DataFrame, first: Sequence[Sequence[str]], second: Sequence[Sequence[str]],
                   aggs: Sequence[Column], first_level: str, second_level: str) -> DataFrame:
    """Aggregate at every pair of levels of two hierarchies in one grouping-sets pass.

    ``first`` and ``second`` list each hierarchy's levels as column sets, level 0
    usually being ``[]`` (all).  The result has one row per level pair and value
    combination, with the level numbers in ``first_level``/``second_level``;
    columns outside a level are NULL, and a NULL value inside a level is a real
    value told apart by the level numbers.  Rows are partially aggregated
    map-side before the shuffle.
    """
    cols = list(dict.fromkeys([c for s in [*first, *second] for c in s]))
    sets = [list(a) + [c for c in b if c not in a] for a, b in product(first, second)]
    grouped = df.groupingSets([[F.col(c) for c in s] for s in sets], *cols).agg(
        *aggs, F.grouping_id(*cols).alias("__gid"))
    n = len(cols)

    def gid(columns: Sequence[str]) -> int:
        return sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in columns)

    level_pairs = F.lit(None)
    for (i, a), (j, b) in product(enumerate(first), enumerate(second)):
        members = set(a) | set(b)
        level_pairs = F.when(F.col("__gid") == gid(members), F.array(F.lit(i), F.lit(j))) \
            .otherwise(level_pairs)
    return grouped.select(level_pairs[0].alias(first_level), level_pairs[1].alias(second_level),
                          *cols, *[c for c in grouped.columns if c not in cols and c != "__gid"])


def counted_sums(df: DataFrame, keys: Sequence[str], used: str, free: str,
                 used_name: str = "occupied", capacity_name: str = "capacity") -> DataFrame:
    """Per group, sums of used and of capacity (used + free) over rows that can count."""
    cap = usable_capacity(F.col(used), F.col(free))
    return (df.withColumn("__cap", cap).filter(F.col("__cap").isNotNull())
            .groupBy(*keys)
            .agg(F.sum(used).cast("long").alias(used_name),
                 F.sum("__cap").cast("long").alias(capacity_name)))


def closing_balance(df: DataFrame, entity: Sequence[str], period: Sequence[str], time: str,
                    measure: str, groups: Sequence[str], name: str) -> DataFrame:
    """Semi-additive measure: each entity's value at its latest time in the period, summed.

    Per (groups, period, entity) the value at the latest ``time`` is taken with
    ``max_by`` (partial aggregation, no sort); the values are then summed per
    (groups, period).  NULL values are skipped; all NULL gives NULL.
    """
    last = df.groupBy(*groups, *period, *entity).agg(F.max_by(measure, time).alias("__last"))
    return last.groupBy(*groups, *period).agg(F.sum("__last").cast("long").alias(name))


def pivot_report(df: DataFrame, rows: Sequence[str], column: str, values: Sequence,
                 measure: Column, names: Sequence[str]) -> DataFrame:
    """Cross-tab with one output column per listed value (explicit values: no extra pass)."""
    pivoted = df.groupBy(*rows).pivot(column, list(values)).agg(measure)
    return pivoted.select(*rows, *[F.col(str(v)).alias(n) for v, n in zip(values, names)])


def activity_span(df: DataFrame, entity: Sequence[str], time: str) -> DataFrame:
    """First and last day, inclusive span in days and distinct active days per entity."""
    return (df.groupBy(*entity)
            .agg(F.min(time).alias("first_date"), F.max(time).alias("last_date"),
                 F.count_distinct(time).cast("long").alias("report_days"))
            .withColumn("days_span", (F.datediff("last_date", "first_date") + 1).cast("int"))
            .select(*entity, "first_date", "last_date", "days_span", "report_days"))


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str,
                k: int | None = None) -> DataFrame:
    """Competition rank (ties share, next skips) within each partition; keep rank <= k."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    ranked = df.withColumn(name, F.rank().over(w).cast("int"))
    return ranked.filter(F.col(name) <= k) if k is not None else ranked


def peak_period(df: DataFrame, entity: Sequence[str], period: str, measure: str,
                name: str) -> DataFrame:
    """Each entity's period(s) with the largest total of ``measure``; ties kept."""
    totals = df.groupBy(*entity, period).agg(F.sum(measure).cast("long").alias(name))
    best = F.max(name).over(Window.partitionBy(*entity))
    return totals.withColumn("__best", best).filter(F.col(name) == F.col("__best")).drop("__best")


def rolling_rate(sums: DataFrame, entity: Sequence[str], month_index: str, span: int,
                 used: str, capacity: str, rate: str) -> DataFrame:
    """Sums over the current and ``span - 1`` preceding months (a range frame on a month
    index, so missing months contribute nothing) and their rate."""
    w = Window.partitionBy(*entity).orderBy(month_index).rangeBetween(-(span - 1), 0)
    return sums.withColumns({
        used: F.sum(used).over(w).cast("long"),
        capacity: F.sum(capacity).over(w).cast("long"),
    }).withColumn(rate, percent(F.col(used), F.col(capacity)))


def prior_period(df: DataFrame, entity: Sequence[str], period: str, value: str,
                 name: str, lag: int = 1) -> DataFrame:
    """The entity's ``value`` exactly ``lag`` periods earlier (NULL when absent)."""
    w = Window.partitionBy(*entity).orderBy(period).rangeBetween(-lag, -lag)
    return df.withColumn(name, F.max(value).over(w))


def linear_trend(points: DataFrame, entity: Sequence[str], x: str, y: str) -> DataFrame:
    """Ordinary least-squares line per entity: points, slope and intercept.

    Computed from sufficient statistics (n, sums of x, y, x^2, xy) in one
    aggregation, with the centred form for numerical stability; slope and
    intercept are NULL with fewer than two distinct x.
    """
    stats = points.groupBy(*entity).agg(
        F.count(F.lit(1)).cast("long").alias("months"),
        F.avg(x).alias("__mx"), F.avg(y).alias("__my"),
        F.var_pop(x).alias("__vx"), F.covar_pop(x, y).alias("__cxy"))
    slope = F.when(F.col("__vx") > 0, F.col("__cxy") / F.col("__vx"))
    return stats.select(*entity, "months", slope.alias("slope"),
                        (F.col("__my") - slope * F.col("__mx")).alias("intercept"))
