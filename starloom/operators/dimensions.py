"""Dimension building: member lists, keyed dimensions, reloads and merges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import month_abbrev, year_number
from starloom.operators.keys import assign_keys, next_key_after


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct attribute tuples (NULLs compare equal), pre-aggregated before the shuffle."""
    return df.select(*columns).distinct()


def time_dimension(df: DataFrame, date: str, key: str = "time_id") -> DataFrame:
    """Keyed distinct days of ``date`` with month abbreviation and year, in day order."""
    days = distinct_members(df.filter(F.col(date).isNotNull()), [date])
    attrs = days.withColumns({"the_month": month_abbrev(date), "the_year": year_number(date)})
    return assign_keys(attrs, key, [date])


def new_members(incoming: DataFrame, existing: DataFrame, columns: Sequence[str],
                null_safe: Sequence[str] = ()) -> DataFrame:
    """Incoming tuples not yet in ``existing`` (the not-matched branch of a merge)."""
    inc = incoming.alias("i")
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(f"i.{c}") == F.col(f"e.{c}"))
    for c in null_safe:
        cond = cond & F.col(f"i.{c}").eqNullSafe(F.col(f"e.{c}"))
    return inc.join(existing.alias("e"), cond, "left_anti")


def build_dimension(incoming: DataFrame, natural_key: Sequence[str], key: str,
                    existing: DataFrame | None = None, null_safe: Sequence[str] = ()) -> DataFrame:
    """Keyed dimension: existing members keep their keys, new ones continue the numbering.

    ``natural_key`` lists the columns matched with ``=``, ``null_safe`` those
    where NULL equals NULL.  New members are numbered from the highest existing
    key plus one in natural-key order (NULLs last).  Reloading the same input
    changes nothing.
    """
    order = list(natural_key) + list(null_safe)
    members = distinct_members(incoming, order)
    if existing is None:
        return assign_keys(members, key, order)
    fresh = new_members(members, existing.select(*order), natural_key, null_safe)
    added = assign_keys(fresh, key, order, start=next_key_after(existing, key))
    return existing.select(key, *order).unionByName(added)


def merge_rows(target: DataFrame, source: DataFrame, key: Sequence[str],
               update: Mapping[str, Column] | None = None, update_if: Column | None = None,
               insert: bool = True, insert_if: Column | None = None) -> DataFrame:
    """``MERGE``: the next state of ``target`` after matching ``source`` on ``key``.

    Expressions in ``update``/``update_if``/``insert_if`` refer to target columns
    as ``t.<name>`` and source columns as ``s.<name>``.  Matched rows satisfying
    ``update_if`` take the ``update`` assignments; unmatched source rows satisfying
    ``insert_if`` are inserted with their own values for the target's columns.
    One full outer join does both branches.  Duplicate source keys are
    rejected, as a merge that matches a target row twice is undefined.
    """
    dup = source.groupBy(*key).count().filter("count > 1").limit(1).count()
    if dup:
        raise ValueError(f"merge source has repeated keys on {list(key)}")
    t = target.withColumn("__t", F.lit(True)).alias("t")
    s = source.withColumn("__s", F.lit(True)).alias("s")
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}"))
    joined = t.join(s, cond, "full_outer")
    matched = F.col("t.__t").isNotNull() & F.col("s.__s").isNotNull()
    only_source = F.col("t.__t").isNull()
    do_update = matched & (F.coalesce(update_if, F.lit(True)) if update_if is not None else F.lit(True))
    do_insert = only_source & (F.coalesce(insert_if, F.lit(False)) if insert_if is not None
                               else F.lit(insert))
    cols = []
    for c in target.columns:
        new = (update or {}).get(c)
        value = F.col(f"t.{c}")
        if new is not None:
            value = F.when(do_update, new).otherwise(value)
        src_value = F.col(f"s.{c}") if c in source.columns else F.lit(None)
        value = F.when(do_insert, src_value).otherwise(value)
        cols.append(value.cast(target.schema[c].dataType).alias(c))
    return joined.filter(F.col("t.__t").isNotNull() | do_insert).select(*cols)
