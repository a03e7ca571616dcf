"""Type 2 slowly changing dimensions: first load, one-snapshot apply, replay and as-of lookups.

A version row carries ``valid_from``, ``valid_to`` (NULL while open) and
``current_flag`` ('Y' for the open version).  Changes to the tracked attribute
are compared NULL-safely, so a change to or from NULL counts.  A change of an
untracked attribute alone changes nothing, and members absent from a snapshot
stay open.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import load_timestamp
from starloom.operators.dimensions import merge_rows
from starloom.operators.keys import assign_keys, next_key_after


def _open(df: DataFrame, valid_from: Column) -> DataFrame:
    return df.withColumns({
        "valid_from": valid_from.cast("timestamp_ntz"),
        "valid_to": F.lit(None).cast("timestamp_ntz"),
        "current_flag": F.lit("Y"),
    })


def first_load_versions(members: DataFrame, natural_key: Sequence[str], run_ts: dt.datetime,
                        key: str) -> DataFrame:
    """One open version per member, stamped with the load instant, keyed in natural-key order."""
    attrs = [c for c in members.columns]
    opened = _open(members, load_timestamp(run_ts))
    keyed = assign_keys(opened, key, list(natural_key))
    return keyed.select(key, *attrs, "valid_from", "valid_to", "current_flag")


def scd2_apply(dim: DataFrame, snapshot: DataFrame, natural_key: Sequence[str], tracked: str,
               run_ts: dt.datetime, key: str, name: str | None = None) -> DataFrame:
    """Apply one snapshot (one row per member) to a type 2 dimension; returns its next state.

    * a member never seen before opens a version (unless its ``name`` is NULL);
    * a current version whose ``tracked`` value differs NULL-safely from the
      snapshot is closed at ``run_ts`` and a new version opens with the
      snapshot's values;
    * everything else is left alone, so applying the same snapshot twice
      changes nothing.

    New version keys continue after the highest existing key, ordered by the
    natural key.
    """
    nk = list(natural_key)
    attrs = [c for c in snapshot.columns if c not in nk]
    ts = load_timestamp(run_ts)
    current = dim.filter(F.col("current_flag") == "Y")
    changed = (snapshot.alias("s").join(current.alias("c"), nk, "inner")
               .filter(~F.col(f"s.{tracked}").eqNullSafe(F.col(f"c.{tracked}")))
               .select(*nk, *[F.col(f"s.{a}").alias(a) for a in attrs],
                       F.col(f"c.{key}").alias("__closed")))
    unseen = snapshot.join(dim.select(*nk).distinct(), nk, "left_anti")
    if name is not None:
        unseen = unseen.filter(F.col(name).isNotNull())
    opened = _open(changed.select(*snapshot.columns).unionByName(unseen), ts)
    numbered = assign_keys(opened, key, nk, start=next_key_after(dim, key))
    closing = changed.select(F.col("__closed").alias(key), ts.cast("timestamp_ntz").alias("valid_to"),
                             F.lit("N").alias("current_flag"))
    return merge_rows(dim, numbered.select(*dim.columns).unionByName(closing, allowMissingColumns=True),
                      [key], update={"valid_to": F.col("s.valid_to"),
                                     "current_flag": F.col("s.current_flag")})


def replay_history(appearances: DataFrame, natural_key: Sequence[str], run: str, tracked: str,
                   name: str, key: str) -> DataFrame:
    """Type 2 history from applying every snapshot in ``run`` order to an empty dimension.

    ``appearances`` holds at most one row per member and run.  The result equals
    applying :func:`scd2_apply` run by run, computed in closed form with windows
    per member (each window holds one member's appearances, at most the number
    of runs): a member becomes known at its first appearance with a name; from
    then on a version opens at the first appearance and at every appearance
    whose tracked value differs, NULL-safely, from the previous appearance (the
    open version always holds the previous appearance's value).  A version
    closes when the next one opens.
    """
    nk = list(natural_key)
    by_member = Window.partitionBy(*nk).orderBy(run)
    attrs = [c for c in appearances.columns if c not in (*nk, run)]
    known = appearances.withColumn(
        "__known_from", F.min(F.when(F.col(name).isNotNull(), F.col(run))).over(
            Window.partitionBy(*nk)))
    active = known.filter(F.col(run) >= F.col("__known_from"))
    flagged = active.withColumn("__prev", F.lag(tracked).over(by_member)).withColumn(
        "__first", F.row_number().over(by_member) == 1)
    opens = flagged.filter(F.col("__first") | ~F.col(tracked).eqNullSafe(F.col("__prev")))
    versions = opens.select(*nk, *attrs, F.col(run).cast("timestamp_ntz").alias("valid_from"))
    versions = versions.withColumn(
        "valid_to", F.lead("valid_from").over(Window.partitionBy(*nk).orderBy("valid_from")))
    versions = versions.withColumn(
        "current_flag", F.when(F.col("valid_to").isNull(), F.lit("Y")).otherwise(F.lit("N")))
    keyed = assign_keys(versions, key, ["valid_from", *nk])
    return keyed.select(key, *nk, *attrs, "valid_from", "valid_to", "current_flag")


def continue_history(dim: DataFrame, appearances: DataFrame, natural_key: Sequence[str], run: str,
                     tracked: str, name: str, key: str) -> DataFrame:
    """``dim`` after further snapshots, however many, in one pass.

    The open versions stand for each member's last appearance, and the history
    goes on from there as in :func:`replay_history`: the result equals a replay
    of all snapshots.  ``appearances`` holds snapshots later than every version
    of ``dim``, at most one row per member and run.  New versions are numbered
    after the highest key, by time and member.
    """
    nk = list(natural_key)
    held = dim.where(F.col("current_flag") == "Y").select(
        *[F.col("valid_from").alias(c) if c == run else F.col(c) for c in appearances.columns],
        F.col(key).alias("__key"))
    rows = appearances.withColumn("__key", F.lit(None).cast(dim.schema[key].dataType)).unionByName(held)
    member = Window.partitionBy(*nk)
    counts = F.col(name).isNotNull() | F.col("__key").isNotNull()
    known = rows.withColumn("__known_from", F.min(F.when(counts, F.col(run))).over(member)) \
        .where(F.col(run) >= F.col("__known_from"))
    opens = known.withColumns({"__n": F.row_number().over(member.orderBy(run)),
                               "__before": F.lag(tracked).over(member.orderBy(run))}) \
        .where((F.col("__n") == 1) | ~F.col(tracked).eqNullSafe(F.col("__before")))
    versions = opens.withColumn("valid_to", F.lead(run).over(member.orderBy(run)).cast("timestamp_ntz"))
    fresh = versions.where(F.col("__key").isNull()).withColumns({
        "valid_from": F.col(run).cast("timestamp_ntz"),
        "current_flag": F.when(F.col("valid_to").isNull(), "Y").otherwise("N")})
    closed = versions.where("__key is not null and valid_to is not null") \
        .select(F.col("__key").alias(key), F.col("valid_to").alias("__closed"))
    numbered = assign_keys(fresh.select(*[c for c in dim.columns if c != key]), key, ["valid_from", *nk],
                           start=next_key_after(dim, key))
    return dim.join(closed, key, "left").withColumns({
        "valid_to": F.coalesce("valid_to", "__closed"),
        "current_flag": F.when(F.col("__closed").isNotNull(), "N").otherwise(F.col("current_flag"))}) \
        .select(*dim.columns).unionByName(numbered)


def with_effective_from(dim: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Add ``__eff_from``: NULL (the beginning of time) for each member's earliest version."""
    earliest = F.min("valid_from").over(Window.partitionBy(*natural_key))
    return dim.withColumn("__eff_from", F.when(F.col("valid_from") == earliest, F.lit(None))
                          .otherwise(F.col("valid_from")))


def version_as_of(df: DataFrame, dim: DataFrame, natural_key: Sequence[str], time: Column,
                  take: dict[str, str]) -> DataFrame:
    """Attach the version of each row's member in force at ``time``; NULLs when none is.

    Intervals are half open (``valid_from <= t < valid_to``, NULL end open) and
    a member's earliest version counts as valid from the beginning of time.
    The join is an equi-join on the member key; the interval test is a join
    condition over that member's few versions.  ``take`` maps version columns
    to output names.
    """
    versions = with_effective_from(dim, natural_key).select(
        *[F.col(c).alias(f"__v_{c}") for c in natural_key],
        "__eff_from", F.col("valid_to").alias("__valid_to"),
        *[F.col(c).alias(out) for c, out in take.items()])
    probe = df.withColumn("__t", time.cast("timestamp_ntz"))
    cond = F.lit(True)
    for c in natural_key:
        cond = cond & (probe[c] == versions[f"__v_{c}"])
    cond = (cond & (versions["__eff_from"].isNull() | (versions["__eff_from"] <= probe["__t"]))
            & (versions["__valid_to"].isNull() | (probe["__t"] < versions["__valid_to"])))
    joined = probe.join(versions, cond, "left")
    return joined.select(*df.columns, *take.values())


def history_events(dim: DataFrame, group: Sequence[str], measure: str) -> DataFrame:
    """Opening and closing events of versions: +1/-1 member and +/-measure at each instant."""
    nonnull = F.when(F.col(measure).isNotNull(), F.lit(1)).otherwise(F.lit(0))
    value = F.coalesce(F.col(measure), F.lit(0))
    opens = dim.select(*group, F.col("valid_from").alias("at"), F.lit(1).alias("d_members"),
                       value.alias("d_total"), nonnull.alias("d_known"))
    closes = dim.filter(F.col("valid_to").isNotNull()).select(
        *group, F.col("valid_to").alias("at"), F.lit(-1).alias("d_members"),
        (-value).alias("d_total"), (-nonnull).alias("d_known"))
    return (opens.unionByName(closes).groupBy(*group, "at")
            .agg(F.sum("d_members").alias("d_members"), F.sum("d_total").alias("d_total"),
                 F.sum("d_known").alias("d_known")))


def open_totals_at(dim: DataFrame, instants: DataFrame, group: Sequence[str], at: str,
                   measure: str) -> DataFrame:
    """Open members and the sum of ``measure`` over them at each instant of ``instants``.

    ``instants`` lists (group..., at) rows, one per reporting instant, and must
    include every instant at which a version opens or closes.  Events are
    aggregated per instant and turned into running totals with a window per
    group over the instants (one row per instant).  The sum is NULL when every
    open member's measure is NULL.
    """
    events = history_events(dim, group, measure).withColumnRenamed("at", at)
    grid = instants.join(events, [*group, at], "left").na.fill(
        0, ["d_members", "d_total", "d_known"])
    upto = Window.partitionBy(*group).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        *group, at,
        F.sum("d_members").over(upto).cast("long").alias("members"),
        F.when(F.sum("d_known").over(upto) > 0, F.sum("d_total").over(upto))
        .cast("long").alias("total"))
