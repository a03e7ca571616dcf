"""Fact loading: surrogate-key lookups, rejects, star joins and incremental merges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_keys, next_key_after

# A lookup: (dimension, columns matched with =, columns matched NULL-safely,
#            dimension key column, name of the foreign key in the fact).
Lookup = tuple[DataFrame, Sequence[str], Sequence[str], str, str]


def resolve_keys(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Attach each dimension's surrogate key by natural key; misses keep a NULL key.

    Every lookup is a left equi-join on the natural key (NULL-safe columns
    compare NULL with NULL).  A dimension holds one member per natural key, so
    no row is multiplied.  Spark broadcasts a dimension when its measured size
    is small and shuffles otherwise.
    """
    out = df
    for i, (dim, columns, null_safe, dim_key, fk) in enumerate(lookups):
        alias = f"__d{i}"
        renamed = dim.select(F.col(dim_key).alias(fk),
                             *[F.col(c).alias(f"{alias}_{c}") for c in [*columns, *null_safe]])
        cond = F.lit(True)
        for c in columns:
            cond = cond & (out[c] == renamed[f"{alias}_{c}"])
        for c in null_safe:
            cond = cond & out[c].eqNullSafe(renamed[f"{alias}_{c}"])
        out = out.join(renamed, cond, "left").drop(*[f"{alias}_{c}" for c in [*columns, *null_safe]])
    return out


def load_fact(stage: DataFrame, lookups: Sequence[Lookup], measures: Mapping[str, Column],
              key: str | None, order_by: Sequence[str], start: int = 1) -> tuple[DataFrame, DataFrame]:
    """Split stage rows into keyed fact rows and rejects (rows with a missing member).

    Returns ``(fact, rejects)``: the fact has ``key``, the foreign keys in
    lookup order and the measures; rejects keep the stage columns.  Without a
    ``key`` the fact is not numbered, as for a merge that gives the keys itself.
    """
    resolved = resolve_keys(stage, lookups)
    fks = [fk for *_, fk in lookups]
    found = F.lit(True)
    for fk in fks:
        found = found & F.col(fk).isNotNull()
    loaded = resolved.filter(found).select(*order_by, *fks, *[
        expr.alias(name) for name, expr in measures.items()])
    fact = loaded.select(*fks, *measures) if key is None else \
        assign_keys(loaded, key, list(order_by), start=start).select(key, *fks, *measures)
    rejects = resolved.filter(~found).select(*stage.columns)
    return fact, rejects


def star_join(fact: DataFrame, dimensions: Sequence[tuple[DataFrame, str, str, Sequence[str]]]
              ) -> DataFrame:
    """Join the fact to each dimension on its surrogate key, keeping the named attributes.

    Each entry is (dimension, fact foreign key, dimension key, attributes).
    """
    out = fact
    for dim, fk, dim_key, attrs in dimensions:
        out = out.join(dim.select(F.col(dim_key).alias(fk), *attrs), fk, "inner")
    return out


def merge_facts_since(kept: DataFrame, recomputed: DataFrame, grain: Sequence[str], key: str,
                      day: str, since: dt.date, order_by: Sequence[str]) -> DataFrame:
    """Upsert recomputed facts for days from ``since`` into a kept fact table.

    Kept rows before ``since`` stay as they are.  From ``since`` on, rows of the
    same grain take the recomputed measures but keep their ``key``; kept rows
    the recomputation no longer has are dropped (the recomputation is the full
    truth for those days); new grains are numbered after the highest kept key.
    Both inputs carry the grain columns.  Rerunning with the same input changes
    nothing.
    """
    since_day = F.lit(since.isoformat()).cast("date")
    fresh = recomputed.filter(F.col(day) >= since_day)
    old = kept.filter(F.col(day) >= since_day)
    keys = old.select(*grain, key)
    fresh = fresh.drop(key)
    matched = fresh.join(keys, list(grain), "inner")
    unmatched = fresh.join(keys.select(*grain), list(grain), "left_anti")
    numbered = assign_keys(unmatched, key, list(order_by), start=next_key_after(kept, key))
    before = kept.filter(F.col(day) < since_day)
    columns = kept.columns
    return before.select(*columns).unionByName(matched.select(*columns)).unionByName(
        numbered.select(*columns))


def merge_changed_facts(kept: DataFrame, recomputed: DataFrame, grain: Sequence[str], key: str,
                        measure: str) -> DataFrame:
    """Put recomputed facts, whatever their day, into a kept fact table and say what changed.

    Facts of a kept grain keep their ``key``, others are numbered after the
    highest one in the order of ``grain``.  ``change`` is ``added`` for new
    grains, ``changed`` where ``measure`` differs NULL-safely, and ``kept``
    for all others.  A second merge of the same facts changes nothing.
    """
    keys = list(grain)
    columns = [*kept.columns, "change"]
    unseen = recomputed.join(kept.select(*keys), keys, "left_anti")
    added = assign_keys(unseen, key, keys, start=next_key_after(kept, key)).withColumn("change", F.lit("added"))
    values = [c for c in kept.columns if c not in (*keys, key)]
    fresh = recomputed.select(*keys, *[F.col(c).alias(f"__new_{c}") for c in values], F.lit(True).alias("__found"))
    found = F.col("__found").isNotNull()
    same = F.col(measure).eqNullSafe(F.col(f"__new_{measure}"))
    held = kept.join(fresh, keys, "left").withColumn("change", F.when(found & ~same, "changed").otherwise("kept"))
    updated = held.withColumns({c: F.when(found, F.col(f"__new_{c}")).otherwise(F.col(c)) for c in values})
    return updated.select(*columns).unionByName(added.select(*columns))
