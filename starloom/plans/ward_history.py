"""Type 2 ward history from the 30-day ward extracts, and lookups against it.

A run is every extract row sharing the calendar day of ``extracted_at``; its run
time is that day at midnight.  Within a run, rows repeating the same ward, name
and capacity count once (whatever their copy time), and a ward with two
different rows is skipped for that run (reported separately).
Names are upper-cased with empty text as NULL.  Capacity is the tracked
attribute: a change, to or from NULL included, closes the open version and
opens a new one; a rename alone or an absence changes nothing.

The history is computed in closed form with windows per ward (see
:func:`starloom.operators.history.replay_history`), so no driver loop over runs
is needed and the work per ward is bounded by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import (
    blank_to_null,
    fold_case,
    load_timestamp,
    month_number,
    percent,
    year_number,
)
from starloom.operators.history import continue_history, open_totals_at, replay_history, version_as_of
from starloom.plans.occupancy import mart
from starloom.session import fresh_folder
from starloom.sources.regional import Sources
from starloom.sources.sinks import stage_table

WARD = ["datasource", "ward_no"]
HISTORY_COLUMNS = ["ward_id", "datasource", "ward_no", "ward_name", "ward_capacity",
                   "valid_from", "valid_to", "current_flag"]


def extract_runs(extracts: DataFrame) -> DataFrame:
    """One row per run and distinct (ward, raw name, capacity): repeats within a run removed."""
    return extracts.select(F.to_date("extracted_at").cast("timestamp_ntz").alias("run_ts"),
                           *WARD, "ward_name", "ward_capacity").distinct()


def ward_appearances(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(appearances, conflicts): one conformed row per ward and run, and the skipped rows."""
    runs = extract_runs(extracts)
    per_ward_run = Window.partitionBy("run_ts", *WARD)
    counted = runs.withColumn("__rows", F.count(F.lit(1)).over(per_ward_run))
    conflicts = counted.filter(F.col("__rows") > 1).drop("__rows")
    appearances = counted.filter(F.col("__rows") == 1).select(
        *WARD, "run_ts", fold_case(blank_to_null("ward_name")).alias("ward_name"),
        "ward_capacity")
    return appearances, conflicts


def ward_history(extracts: DataFrame) -> DataFrame:
    """All ward versions from replaying every run in time order."""
    appearances, _ = ward_appearances(extracts)
    return replay_history(appearances, WARD, "run_ts", "ward_capacity", "ward_name",
                          "ward_id").select(*HISTORY_COLUMNS)


def apply_later_runs(dim: DataFrame, extracts: DataFrame) -> DataFrame:
    """``dim`` after every extract run later than its newest version.

    Earlier runs are in ``dim`` already.  Runs that changed nothing leave no
    version behind and may be applied again, which changes nothing either.
    """
    newest = dim.agg(F.max("valid_from").alias("at")).first()["at"]
    later = ward_appearances(extracts)[0]
    if newest is not None:
        later = later.where(F.col("run_ts") > load_timestamp(newest))
    return continue_history(dim, later, WARD, "run_ts", "ward_capacity", "ward_name", "ward_id")


def capacity_changes(history: DataFrame) -> DataFrame:
    """Per run, the known wards whose capacity changed: old and new capacity."""
    by_ward = Window.partitionBy(*WARD).orderBy("valid_from")
    return (history.withColumn("old_capacity", F.lag("ward_capacity").over(by_ward))
            .withColumn("__n", F.row_number().over(by_ward))
            .filter(F.col("__n") > 1)
            .select(F.col("valid_from").alias("run_ts"), *WARD, "old_capacity",
                    F.col("ward_capacity").alias("new_capacity")))


def first_versions(history: DataFrame) -> DataFrame:
    """Per ward, the run that opened its first version, with that version's values."""
    by_ward = Window.partitionBy(*WARD).orderBy("valid_from")
    return (history.withColumn("__n", F.row_number().over(by_ward)).filter(F.col("__n") == 1)
            .select(F.col("valid_from").alias("run_ts"), *WARD, "ward_name", "ward_capacity"))


def capacity_after_runs(extracts: DataFrame, history: DataFrame) -> DataFrame:
    """Open wards and their total capacity per region after every run."""
    runs = extract_runs(extracts).select("run_ts").distinct()
    regions = extracts.select("datasource").distinct()
    instants = runs.crossJoin(regions)
    totals = open_totals_at(history, instants, ["datasource"], "run_ts", "ward_capacity")
    return totals.select("run_ts", "datasource", F.col("members").alias("current_wards"),
                         F.col("total").alias("total_capacity"))


def history_problems(history: DataFrame) -> DataFrame:
    """Broken type 2 rules per ward: current count, overlapping or inverted intervals."""
    by_ward = Window.partitionBy(*WARD).orderBy("valid_from", "valid_to")
    whole = Window.partitionBy(*WARD)
    rows = history.withColumns({
        "__next_from": F.lead("valid_from").over(by_ward),
        "__versions": F.count(F.lit(1)).over(whole),
        "__current": F.count_if(F.col("current_flag") == "Y").over(whole),
    })
    bad_current = ((F.col("__current") != 1)
                   | (F.col("valid_to").isNull() & (F.coalesce(F.col("current_flag"), F.lit(""))
                                                     != "Y")))
    overlap = F.col("__next_from").isNotNull() & (
        F.col("valid_to").isNull() | (F.col("__next_from") < F.col("valid_to")))
    inverted = F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))
    flagged = rows.select(*WARD, F.col("__versions").cast("long").alias("versions"), F.explode(
        F.array(F.when(bad_current, F.lit("current_count")), F.when(overlap, F.lit("overlap")),
                F.when(inverted, F.lit("inverted")))).alias("problem"))
    return (flagged.filter(F.col("problem").isNotNull()).distinct()
            .select(*WARD, "problem", "versions"))


def capacity_as_of(keyed: DataFrame, history: DataFrame) -> DataFrame:
    """Each keyed stage row with the ward version in force on its admission day."""
    rows = keyed.select("stage_id", *WARD, "admission_date")
    return version_as_of(rows, history, WARD, F.col("admission_date"),
                         {"ward_id": "ward_id", "ward_capacity": "capacity_then"})


def rate_with_capacity_then(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly rate per centre with each ward's capacity in force on the day."""
    rows = daily.select(*WARD, "admission_date", "care_centre_name", "town",
                        "total_occupied_beds")
    dated = version_as_of(rows, history, WARD, F.col("admission_date"),
                          {"ward_capacity": "capacity_then"})
    counted = dated.filter(F.col("capacity_then").isNotNull() & (F.col("capacity_then") != 0))
    keys = ["care_centre_name", "town"]
    sums = counted.groupBy(*keys, year_number("admission_date").alias("the_year"),
                           month_number("admission_date").alias("month_number")).agg(
        F.sum("total_occupied_beds").cast("long").alias("occupied"),
        F.sum("capacity_then").cast("long").alias("capacity"))
    return sums.withColumn("rate", percent(F.col("occupied"), F.col("capacity")))


def _extracts(spark: SparkSession, location: str) -> DataFrame:
    return Sources(spark, location)["ward_extracts"]


# Jobs: each takes a session and the folder holding the source tables.

def ward_history_replay(spark: SparkSession, location: str) -> DataFrame:
    """The ward dimension with its history, stored beside the conflicting rows it skipped."""
    folder = fresh_folder(spark, "ward-history")
    extracts = _extracts(spark, location)
    stage_table(ward_appearances(extracts)[1], folder, "skipped_ward_rows")
    return stage_table(ward_history(extracts), folder, "ward_history")


def skipped_ward_rows(spark: SparkSession, location: str) -> DataFrame:
    """Extract rows skipped because a ward had two different rows in one run."""
    return ward_appearances(_extracts(spark, location))[1]


def changed_wards_per_run(spark: SparkSession, location: str) -> DataFrame:
    return capacity_changes(ward_history(_extracts(spark, location)))


def new_wards_per_run(spark: SparkSession, location: str) -> DataFrame:
    return first_versions(ward_history(_extracts(spark, location)))


def capacity_timeline(spark: SparkSession, location: str) -> DataFrame:
    extracts = _extracts(spark, location)
    return capacity_after_runs(extracts, ward_history(extracts))


def ward_history_checks(spark: SparkSession, location: str) -> DataFrame:
    return history_problems(ward_history(_extracts(spark, location)))


def ward_capacity_as_of(spark: SparkSession, location: str) -> DataFrame:
    return capacity_as_of(mart(spark, location).keyed, ward_history(_extracts(spark, location)))


def rate_with_capacity_as_of(spark: SparkSession, location: str) -> DataFrame:
    return rate_with_capacity_then(mart(spark, location).members,
                                   ward_history(_extracts(spark, location)))
