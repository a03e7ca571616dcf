"""Loading runs of the occupancy mart: the first load, reloads and the recurring refresh.

The first load writes every log, dimension and the fact to a folder of its
own, then publishes the report as a view over the stored tables.  A rerun
writes a new folder, so a run stopped half way never leaves appended
duplicates behind; the view is switched only once all writes succeeded.

The recurring refresh keeps earlier keys: days, centres and wards already in
the dimensions keep their surrogate keys, the ward dimension records capacity
changes as type 2 versions, and facts are recomputed from a ``since`` day and
merged into the kept fact on its grain (day, source, ward), keeping report ids.

A catch-up run needs no ``since`` day: it recomputes the ward-days of all rows
recorded since the last run, however old, and rewrites only the report's years
that changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import round_to_integer
from starloom.operators.conform import union_sources
from starloom.operators.dimensions import build_dimension
from starloom.operators.facts import (
    Lookup,
    load_fact,
    merge_changed_facts,
    merge_facts_since,
    resolve_keys,
)
from starloom.operators.keys import assign_keys, next_key_after
from starloom.operators.quality import (
    change_log,
    check_constraints,
    check_foreign_keys,
    stage_counts,
)
from starloom.plans.occupancy import (
    DEFAULT_RUN_TS,
    REPORT_VIEW,
    OccupancyMart,
    occupancy_report,
)
from starloom.plans.ward_history import apply_later_runs, ward_history
from starloom.session import fresh_folder
from starloom.sources.regional import Sources
from starloom.sources.sinks import (
    append_typed,
    cluster_interleaved,
    cluster_sorted,
    export_csv,
    materialize_partitioned,
    publish_view,
    publish_years,
    read_years,
    stage_table,
)

FACT_GRAIN = ["admission_date", "datasource", "ward_no"]
# Maximum text lengths declared for the mart's dimension columns.
MAX_LENGTHS = {"the_month": 3, "care_centre_name": 100, "town": 100, "ward_name": 100}
# First day whose facts the example refresh recomputes.
REFRESH_SINCE = dt.date(2024, 6, 1)


@dataclass
class MartTables:
    """The stored tables a refresh keeps between runs."""

    time_dim: DataFrame
    centre_dim: DataFrame
    ward_dim: DataFrame
    fact: DataFrame

    @property
    def report(self) -> DataFrame:
        return occupancy_report(self.fact, self.time_dim, self.centre_dim, self.ward_dim)


def store_mart(m: OccupancyMart, folder: str) -> MartTables:
    """Write the first load's stage, logs, dimensions, fact and rejects; return the stored tables."""
    m.store_stage(folder)
    for name, df in [("date_error_log", m.date_errors), ("other_error_log", m.other_errors),
                     ("update_audit_log", m.audit_log), ("fact_rejects", m.rejects)]:
        stage_table(df, folder, name)
    return MartTables(
        time_dim=stage_table(m.time_dim, folder, "time_dimension"),
        centre_dim=stage_table(m.centre_dim, folder, "care_centre_dimension"),
        ward_dim=stage_table(m.ward_dim, folder, "ward_dimension"),
        fact=stage_table(m.fact, folder, "bed_occupancy_fact"),
    )


def first_load(sources: Sources, run_ts: dt.datetime = DEFAULT_RUN_TS,
               folder: str | None = None) -> DataFrame:
    """The whole first run: every table stored, the report published as a view."""
    spark = sources.spark
    target = folder or fresh_folder(spark, "initial-load")
    tables = store_mart(OccupancyMart(sources, run_ts), target)
    return publish_view(tables.report, REPORT_VIEW)


def fact_grain(fact: DataFrame, time_dim: DataFrame, ward_dim: DataFrame) -> DataFrame:
    """Fact rows with their grain (day, source, ward number) looked up from the dimensions."""
    return (fact.join(time_dim.select(F.col("time_id").alias("fk1_time_id"), "admission_date"),
                      "fk1_time_id")
            .join(ward_dim.select(F.col("ward_id").alias("fk3_ward_id"), "datasource",
                                  "ward_no"), "fk3_ward_id"))


def next_dimensions(kept: MartTables, staged: DataFrame, extracts: DataFrame) -> MartTables:
    """``kept`` with the days and centres of ``staged`` and the later ward extracts.

    The ward extracts taken since the last run close the versions of wards whose
    capacity changed and open new ones.
    """
    time_dim = build_dimension(staged.select("admission_date"), ["admission_date"], "time_id",
                               existing=kept.time_dim.select("time_id", "admission_date"))
    time_dim = time_dim.withColumns({
        "the_month": F.upper(F.date_format("admission_date", "MMM")),
        "the_year": F.year("admission_date").cast("long")})
    centre_dim = build_dimension(staged.filter(F.col("care_centre_name").isNotNull()),
                                 ["care_centre_name"], "care_centre_id",
                                 existing=kept.centre_dim, null_safe=["town"])
    return MartTables(time_dim=time_dim.select(*kept.time_dim.columns), centre_dim=centre_dim,
                      ward_dim=apply_later_runs(kept.ward_dim, extracts), fact=kept.fact)


def fact_lookups(dims: MartTables) -> list[Lookup]:
    return [
        (dims.time_dim, ["admission_date"], [], "time_id", "fk1_time_id"),
        (dims.centre_dim, ["care_centre_name"], ["town"], "care_centre_id", "fk2_care_centre_id"),
        (dims.ward_dim.filter(F.col("current_flag") == "Y"), ["datasource", "ward_no"], [],
         "ward_id", "fk3_ward_id"),
    ]


def fact_measures() -> dict[str, Column]:
    return {
        "total_occupied_bed": F.col("total_occupied_beds"),
        "total_available_bed": F.col("total_available_beds"),
        "bed_to_ward_ratio": round_to_integer("bed_to_ward_ratio"),
    }


def refresh(kept: MartTables, sources: Sources, since: dt.date) -> MartTables:
    """The recurring run over rebuilt staging, keeping keys and ward history."""
    folder = fresh_folder(sources.spark, "refresh-stage")
    staged = stage_table(OccupancyMart(sources).members, folder, "daily")
    dims = next_dimensions(kept, staged, sources["ward_extracts"])
    dims = replace(dims, ward_dim=stage_table(dims.ward_dim, folder, "ward_dimension"))
    recomputed, _ = load_fact(
        staged.filter(F.col("admission_date") >= F.lit(since.isoformat()).cast("date")),
        lookups=fact_lookups(dims), measures=fact_measures(), key=None, order_by=FACT_GRAIN)
    recomputed = stage_table(recomputed, folder, "recomputed_facts")
    merged = merge_facts_since(
        kept=fact_grain(kept.fact, kept.time_dim, kept.ward_dim),
        recomputed=fact_grain(recomputed, dims.time_dim, dims.ward_dim),
        grain=FACT_GRAIN, key="report_id", day="admission_date", since=since,
        order_by=FACT_GRAIN)
    return replace(dims, fact=merged.select(*kept.fact.columns))


def touched_ward_days(sources: Sources, new_wards: DataFrame, recorded_since: dt.date) -> DataFrame:
    """Daily rows that a row recorded on or after ``recorded_since`` belongs to, and all those of ``new_wards``.

    Source rows are marked before they are counted, so one pass gives the figures and tells which days to keep.
    """
    stamp = F.lit(recorded_since.isoformat()).cast("timestamp_ntz")
    marked = sources.replace(**{name: sources[name].withColumn("is_recent", F.col("recorded_at") >= stamp)
                                for name in ("nyr_admission", "wyr_reservation")})
    daily = OccupancyMart(marked, latest=["is_recent"]).members
    return daily.join(new_wards.withColumn("is_new", F.lit(True)), new_wards.columns, "left") \
        .where(F.col("is_recent") | F.col("is_new")).select(daily.columns).drop("is_recent")


def catch_up(kept: MartTables, sources: Sources, recorded_since: dt.date, folder: str
             ) -> tuple[MartTables, DataFrame]:
    """Bring every fact up to date that rows recorded since the last run belong to.

    Days before a ward's first version have no fact, so all days of wards that
    only now have one are recomputed as well.  The result equals a full rebuild.
    Returns the stored tables, and the facts with their grain and ``change``.
    """
    wards = ["datasource", "ward_no"]
    ward_dim = stage_table(apply_later_runs(kept.ward_dim, sources["ward_extracts"]), folder, "ward_dimension")
    new_wards = ward_dim.select(*wards).distinct().join(kept.ward_dim.select(*wards), wards, "left_anti")
    touched = touched_ward_days(sources, new_wards, recorded_since)
    staged = stage_table(touched.dropDuplicates(FACT_GRAIN), folder, "touched_days")
    dims = replace(next_dimensions(kept, staged, sources["ward_extracts"].limit(0)), ward_dim=ward_dim)
    dims = replace(dims, time_dim=stage_table(dims.time_dim, folder, "time_dimension"),
                   centre_dim=stage_table(dims.centre_dim, folder, "care_centre_dimension"))
    lookups = fact_lookups(dims)
    resolved = resolve_keys(staged, lookups).dropna(subset=[fk for *_, fk in lookups])
    held = fact_grain(kept.fact, kept.time_dim, kept.ward_dim)
    recomputed = resolved.withColumns(fact_measures()).select(*[c for c in held.columns if c != "report_id"])
    facts = stage_table(merge_changed_facts(held, recomputed, FACT_GRAIN, "report_id", "total_occupied_bed"),
                        folder, "facts_with_changes")
    return replace(dims, fact=stage_table(facts.select(*kept.fact.columns), folder, "bed_occupancy_fact")), facts


def publish_changed_years(mart: MartTables, facts: DataFrame, folder: str, earlier: str | None = None) -> str:
    """Publish the report, rewriting only years with an added or changed fact.

    Readers keep the earlier version until the view is switched.  Returns the
    place of the new version; without an ``earlier`` one, all years are written.
    """
    changed = facts if earlier is None else facts.where("change <> 'kept'")
    years = [r[0] for r in changed.select(F.year("admission_date").cast("long")).distinct().collect()]
    version = publish_years(mart.report.where(F.col("the_year").isin(years)), folder, "the_year", years, earlier)
    publish_view(read_years(facts.sparkSession, version, mart.report.schema), REPORT_VIEW)
    return version


def recorded_before(sources: Sources, cutoff: dt.date) -> Sources:
    """The sources at ``cutoff``: admissions, bookings and ward extracts recorded earlier."""
    stamp = F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    return sources.replace(
        nyr_admission=sources["nyr_admission"].filter(F.col("recorded_at") < stamp),
        wyr_reservation=sources["wyr_reservation"].filter(F.col("recorded_at") < stamp),
        ward_extracts=sources["ward_extracts"].filter(F.col("extracted_at") < stamp))


def load_with_history(sources: Sources, folder: str) -> MartTables:
    """A first load whose ward dimension holds the history of all ward extracts so far."""
    wards = stage_table(ward_history(sources["ward_extracts"]), folder, "ward_history")
    return store_mart(OccupancyMart(sources, wards=wards), folder)


def example_refresh(spark: SparkSession, location: str, since: dt.date = REFRESH_SINCE
                    ) -> tuple[MartTables, MartTables]:
    """A first load of what was recorded before ``since``, then a refresh over everything.

    Returns the stored tables before and after the refresh.
    """
    sources = Sources(spark, location)
    folder = fresh_folder(spark, "refresh")
    kept = load_with_history(recorded_before(sources, since), f"{folder}/kept")
    refreshed = refresh(kept, sources, since)
    return kept, MartTables(
        time_dim=stage_table(refreshed.time_dim, f"{folder}/next", "time_dimension"),
        centre_dim=stage_table(refreshed.centre_dim, f"{folder}/next", "care_centre_dimension"),
        ward_dim=stage_table(refreshed.ward_dim, f"{folder}/next", "ward_dimension"),
        fact=stage_table(refreshed.fact, f"{folder}/next", "bed_occupancy_fact"),
    )


def mart_changes(before: MartTables, after: MartTables) -> DataFrame:
    """Every added, changed or removed row of the mart's tables, with old and new values."""
    return union_sources([
        change_log("time_dimension", before.time_dim, after.time_dim, "time_id"),
        change_log("care_centre_dimension", before.centre_dim, after.centre_dim, "care_centre_id"),
        change_log("ward_dimension", before.ward_dim, after.ward_dim, "ward_id"),
        change_log("bed_occupancy_fact", before.fact, after.fact, "report_id"),
    ])


def stale_facts(kept: MartTables, sources: Sources) -> DataFrame:
    """Facts that a full rebuild would add to ``kept`` or give another occupied count.

    They come from admissions recorded too late for the since day of a refresh.
    ``kept_occupied`` is NULL where ``kept`` lacks the fact.
    """
    rebuilt = (OccupancyMart(sources).members.where(F.col("care_centre_name").isNotNull())
               .join(kept.ward_dim.select("datasource", "ward_no").distinct(),
                     ["datasource", "ward_no"], "left_semi"))
    held = fact_grain(kept.fact, kept.time_dim, kept.ward_dim).select(
        *FACT_GRAIN, F.col("total_occupied_bed").alias("kept_occupied"))
    return (rebuilt.select(*FACT_GRAIN, F.col("total_occupied_beds").alias("full_occupied"))
            .join(held, FACT_GRAIN, "left")
            .where(~F.col("kept_occupied").eqNullSafe(F.col("full_occupied")))
            .select(*FACT_GRAIN, "kept_occupied", "full_occupied"))


def mart_violations(m: OccupancyMart) -> DataFrame:
    """Key, NOT NULL and length violations of the first load's tables.

    The fact comes first: it pins the keyed stage, from which the dimensions are then read.
    """
    fact = m.fact
    return union_sources([
        check_constraints("time_dimension", m.time_dim, "time_id", ["time_id"],
                          {"the_month": MAX_LENGTHS["the_month"]}),
        check_constraints("care_centre_dimension", m.centre_dim, "care_centre_id",
                          ["care_centre_id"],
                          {c: MAX_LENGTHS[c] for c in ["care_centre_name", "town"]}),
        check_constraints("ward_dimension_first_load", m.ward_dim, "ward_id", ["ward_id"],
                          {"ward_name": MAX_LENGTHS["ward_name"]}),
        check_constraints("bed_occupancy_fact", fact, "report_id",
                          ["report_id", "fk1_time_id", "fk2_care_centre_id", "fk3_ward_id"]),
    ])


def orphan_keys(m: OccupancyMart) -> DataFrame:
    """Fact rows whose foreign keys name no dimension member."""
    return check_foreign_keys(m.fact, "report_id", {
        "fk1_time_id": (m.time_dim, "time_id"),
        "fk2_care_centre_id": (m.centre_dim, "care_centre_id"),
        "fk3_ward_id": (m.ward_dim, "ward_id"),
    })


# Jobs: each takes a session and the folder holding the source tables.

def initial_load(spark: SparkSession, location: str) -> DataFrame:
    return first_load(Sources(spark, location))


def refresh_mart(spark: SparkSession, location: str) -> DataFrame:
    """The report after a refresh that recomputes facts from the example since day."""
    return publish_view(example_refresh(spark, location)[1].report, REPORT_VIEW)


def fact_merge_since(spark: SparkSession, location: str) -> DataFrame:
    """The fact after merging facts recomputed from the since day into the kept fact."""
    return example_refresh(spark, location)[1].fact


def stale_facts_after_refresh(spark: SparkSession, location: str) -> DataFrame:
    """What the example refresh left out of date, to plan a backfill."""
    return stale_facts(example_refresh(spark, location)[1], Sources(spark, location))


def mart_change_log(spark: SparkSession, location: str) -> DataFrame:
    """What the example refresh changed in each mart table, stored as a log."""
    before, after = example_refresh(spark, location)
    return stage_table(mart_changes(before, after), fresh_folder(spark, "change-log"), "mart_change_log")


def catch_up_refresh(spark: SparkSession, location: str, since: dt.date = REFRESH_SINCE) -> DataFrame:
    """The facts after a first load of earlier rows and a run that catches up on all later ones."""
    sources = Sources(spark, location)
    folder = fresh_folder(spark, "catch-up")
    kept = load_with_history(recorded_before(sources, since), f"{folder}/kept")
    held = fact_grain(kept.fact, kept.time_dim, kept.ward_dim)
    first = publish_changed_years(kept, held, f"{folder}/first-report")
    mart, facts = catch_up(kept, sources, since, f"{folder}/next")
    publish_changed_years(mart, facts, f"{folder}/next-report", first)
    return facts.select("report_id", *FACT_GRAIN, "total_occupied_bed",
                        "total_available_bed", "bed_to_ward_ratio", "change")


def centre_dimension_reload(spark: SparkSession, location: str) -> DataFrame:
    """Centre dimension reloaded over both regions on top of a North-only dimension."""
    sources = Sources(spark, location)
    empty_bridge = sources["wyr_bedassigned"].limit(0)
    existing = OccupancyMart(sources.replace(wyr_bedassigned=empty_bridge)).centre_dim
    incoming = OccupancyMart(sources).centre_dim
    reloaded = build_dimension(incoming, ["care_centre_name"], "care_centre_id",
                               existing=existing, null_safe=["town"])
    stored = stage_table(reloaded, fresh_folder(spark, "centre-dimension"),
                         "care_centre_dimension")
    return publish_view(stored, "care_centre_dimension")


def report_partitioned_by_year(spark: SparkSession, location: str) -> DataFrame:
    """The report stored by year; the view ``report_by_year`` switches to the new copy."""
    report = OccupancyMart(Sources(spark, location)).report
    stored = materialize_partitioned(report, fresh_folder(spark, "report-by-year"), "the_year")
    return publish_view(stored, "report_by_year")


def report_clustered_by_date(spark: SparkSession, location: str) -> DataFrame:
    report = OccupancyMart(Sources(spark, location)).report
    return cluster_sorted(report, fresh_folder(spark, "report-by-date"), "admission_date",
                          ["admission_date", "care_centre_name", "town", "ward_name",
                           "report_id"])


def report_clustered_by_town_and_date(spark: SparkSession, location: str) -> DataFrame:
    """The report stored for reads of one town, a range of days, or both."""
    report = OccupancyMart(Sources(spark, location)).report
    return cluster_interleaved(report, fresh_folder(spark, "report-by-town-and-date"), ["town", "admission_date"])


def report_csv_export(spark: SparkSession, location: str) -> DataFrame:
    report = OccupancyMart(Sources(spark, location)).report
    return export_csv(report, fresh_folder(spark, "report-csv"))


def stage_row_counts(spark: SparkSession, location: str) -> DataFrame:
    return stage_counts(OccupancyMart(Sources(spark, location)).stage_tables())


def mart_constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    return mart_violations(OccupancyMart(Sources(spark, location)))


def fact_orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    return orphan_keys(OccupancyMart(Sources(spark, location)))


# Wards of both regions under one declaration.
DECLARED_WARDS = T.StructType([
    T.StructField("ward_id", T.LongType()), T.StructField("datasource", T.StringType()),
    T.StructField("ward_no", T.LongType()), T.StructField("ward_name", T.StringType()),
    T.StructField("ward_capacity", T.LongType()), T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()), T.StructField("current_flag", T.StringType())])


def append_wards(wards: DataFrame, datasource: str, table: str, rejects: str,
                 run_ts: dt.datetime) -> DataFrame:
    """Append named wards (``ward_no``, ``ward_name``, ``ward_capacity``) that ``table`` lacks.

    Names are upper-cased, and wards with a longer name than declared go to
    ``rejects`` uncut.  Numbering continues in the order of ``ward_no``, and
    ``current_flag`` takes its default.  A second append of the same wards adds
    nothing.
    """
    spark = wards.sparkSession
    spark.createDataFrame([], DECLARED_WARDS).write.mode("append").parquet(table)
    known = spark.read.schema(DECLARED_WARDS).parquet(table)
    named = wards.withColumn("ward_name", F.upper("ward_name")) \
        .withColumn("datasource", F.lit(datasource)).where(F.length("ward_name") > 0)
    fits = F.length("ward_name") <= MAX_LENGTHS["ward_name"]
    named.where(~fits).write.mode("overwrite").parquet(f"{rejects}/{datasource}")
    fresh = named.where(fits).join(known.select("datasource", "ward_no"),
                                   ["datasource", "ward_no"], "left_anti")
    numbered = assign_keys(fresh, "ward_id", ["ward_no"], start=next_key_after(known, "ward_id"))
    return append_typed(numbered.withColumn("valid_from", F.lit(run_ts).cast("timestamp_ntz")),
                        table, DECLARED_WARDS, {"current_flag": F.lit("Y")})


def declared_ward_append(spark: SparkSession, location: str) -> DataFrame:
    """North wards, then West wards, appended to one declared table in a folder of this run."""
    sources, folder = Sources(spark, location), fresh_folder(spark, "declared-wards")
    north = sources["nyr_ward"].select(F.col("ward_id").alias("ward_no"), "ward_name", "ward_capacity")
    west = sources["wyr_ward"].select("ward_no", "ward_name", "ward_capacity")
    append_wards(north, "NYR", f"{folder}/wards", f"{folder}/rejects", DEFAULT_RUN_TS)
    return append_wards(west, "WYR", f"{folder}/wards", f"{folder}/rejects", DEFAULT_RUN_TS)
