"""Residents' stays: care records, recovery, readmissions, the bed census and published statistics.

A stay begins on the day of its admission (North) or reservation (West) and holds
the beds given there until its discharge.  Repeated deliveries count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import blank_to_null, fold_case, percent, quarter_number, year_number
from starloom.operators.olap import counted_sums
from starloom.plans.occupancy import mart, missing_day, nyr_beds, wyr_admission_day, wyr_beds
from starloom.session import fresh_folder
from starloom.sources.regional import Sources
from starloom.sources.sinks import stage_table

HOME = ["care_centre_name", "town"]
CENSUS_CENTRE = ["datasource", "centre_id"]


def dated_stays(src: Sources) -> DataFrame:
    """Stays with an admission day; ``discharge_day`` is NULL while a stay is open.

    Stays with a discharge before their admission are left out.
    """
    north = src["nyr_stay"].distinct().join(
        src["nyr_admission"].select("admission_id", "admission_date").where(~missing_day()).distinct(),
        "admission_id").select(F.lit("NYR").alias("datasource"), F.col("admission_id").alias("stay_id"),
                               "resident_id", "admission_date", "discharge_date")
    west = src["wyr_stay"].join(
        src["wyr_reservation"].select("reservation_id", wyr_admission_day().alias("admission_date"))
        .where(~missing_day()), "reservation_id") \
        .select(F.lit("WYR").alias("datasource"), F.col("reservation_id").alias("stay_id"),
                F.col("resident_no").alias("resident_id"), "admission_date", "discharge_date")
    return north.unionByName(west).select(
        "datasource", "resident_id", "stay_id", F.to_date("admission_date").alias("admission_day"),
        F.to_date("discharge_date").alias("discharge_day")) \
        .where("discharge_day is null or discharge_day >= admission_day")


def recovery_periods(src: Sources) -> DataFrame:
    """Days from admission to discharge of every completed stay."""
    days = F.datediff("discharge_day", "admission_day").cast("long")
    return dated_stays(src).where("discharge_day is not null").withColumn("recovery_days", days)


def stay_beds(src: Sources) -> DataFrame:
    """The beds that each stay holds: ``datasource``, ``stay_id``, ``bed_id``."""
    north = src["nyr_admission"].select(F.lit("NYR").alias("datasource"),
                                        F.col("admission_id").alias("stay_id"), "bed_id")
    west = src["wyr_bedassigned"].select(F.lit("WYR").alias("datasource"),
                                         F.col("reservation_id").alias("stay_id"),
                                         F.col("bed_no").alias("bed_id"))
    return north.unionByName(west).where("bed_id is not null")


def centre_beds(src: Sources) -> DataFrame:
    """Every bed of a known centre, with the centre's upper-cased name and town."""
    north = nyr_beds(src).select(F.lit("NYR").alias("datasource"), "bed_id",
                                 F.col("care_centre_id").alias("centre_id"), *HOME)
    west = wyr_beds(src).select(F.lit("WYR").alias("datasource"), F.col("bed_no").alias("bed_id"),
                                F.col("care_id").alias("centre_id"), *HOME)
    return north.unionByName(west).withColumns({c: fold_case(blank_to_null(c)) for c in HOME})


def bed_census(src: Sources, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Beds that hold a resident, per centre and day from ``first_day`` to ``last_day``.

    A stay holds its beds from admission to the day before discharge, and a bed
    held by several stays counts once.  Stays are first reduced to one row per
    bed and admission day, so a busy bed has no more rows than there are days.
    """
    first, last = (F.lit(day.isoformat()).cast("date") for day in (first_day, last_day))
    held = (dated_stays(src).join(stay_beds(src), ["datasource", "stay_id"])
            .groupBy("datasource", "bed_id", F.greatest("admission_day", first).alias("since"))
            .agg(F.max(F.least(F.coalesce("discharge_day", F.date_add(last, 1)),
                               F.date_add(last, 1))).alias("until")))
    earlier = Window.partitionBy("datasource", "bed_id").orderBy("since").rowsBetween(
        Window.unboundedPreceding, -1)
    pieces = held.withColumn("since", F.greatest("since", F.max("until").over(earlier))) \
        .where("since < until")
    beds = centre_beds(src)
    changes = (pieces.join(beds, ["datasource", "bed_id"])
               .select(*CENSUS_CENTRE, F.explode(F.array(
                   F.struct(F.col("since").alias("census_day"), F.lit(1).alias("change")),
                   F.struct(F.col("until").alias("census_day"), F.lit(-1).alias("change")))).alias("e"))
               .groupBy(*CENSUS_CENTRE, "e.census_day").agg(F.sum("e.change").alias("change")))
    days = beds.groupBy(*CENSUS_CENTRE, "care_centre_name").agg(F.count("bed_id").alias("beds")) \
        .withColumn("census_day", F.explode(F.sequence(first, last)))
    so_far = Window.partitionBy(*CENSUS_CENTRE).orderBy("census_day")
    occupied = F.sum(F.coalesce("change", F.lit(0))).over(so_far)
    return (days.join(changes, [*CENSUS_CENTRE, "census_day"], "left")
            .withColumn("occupied_beds", occupied)
            .select(*CENSUS_CENTRE, "census_day", "care_centre_name", "beds", "occupied_beds",
                    percent("occupied_beds", "beds").alias("census_rate")))


def effectiveness(report: DataFrame, src: Sources) -> DataFrame:
    """Occupancy rate and median recovery period per home and year.

    A stay counts once per home and in the year of its admission.  Homes and
    years with only one of the two figures are kept.
    """
    keys = [*HOME, "the_year"]
    rates = counted_sums(report, keys, "total_occupied_bed", "total_available_bed").select(
        *keys, percent("occupied", "capacity").alias("occupancy_rate"))
    homes = centre_beds(src).where("care_centre_name is not null").drop("centre_id")
    stays = (recovery_periods(src).join(stay_beds(src), ["datasource", "stay_id"])
             .join(homes, ["datasource", "bed_id"])
             .select("datasource", "stay_id", *HOME, F.year("admission_day").cast("long").alias("the_year"),
                     "recovery_days").distinct())
    recovered = stays.groupBy(*keys).agg(F.count("stay_id").alias("completed_stays"),
                                         F.median("recovery_days").alias("median_recovery_days"))
    return (rates.unionByName(recovered, allowMissingColumns=True).groupBy(*keys)
            .agg(F.max("occupancy_rate").alias("occupancy_rate"),
                 F.coalesce(F.max("completed_stays"), F.lit(0)).cast("long").alias("completed_stays"),
                 F.max("median_recovery_days").alias("median_recovery_days")))


def ward_beds(src: Sources) -> DataFrame:
    """Every bed of a known ward, with upper-cased names; the centre's is NULL if unknown."""
    north = src["nyr_bed"].select("bed_id", "ward_id").join(src["nyr_ward"], "ward_id") \
        .join(src["nyr_care_centre"], "care_centre_id", "left") \
        .select(F.lit("NYR").alias("datasource"), "bed_id", F.col("ward_id").alias("ward_no"), "ward_name", "care_centre_name")
    west = src["wyr_bed"].select("bed_no", "ward_no").join(src["wyr_ward"], "ward_no") \
        .join(src["wyr_care_centre"], "care_id", "left") \
        .select(F.lit("WYR").alias("datasource"), F.col("bed_no").alias("bed_id"), "ward_no", "ward_name", "care_centre_name")
    return north.unionByName(west).withColumns(
        {c: fold_case(blank_to_null(c)) for c in ("ward_name", "care_centre_name")})


def care_records(src: Sources) -> DataFrame:
    """One row per resident with every stay and ward in order.

    A stay has one entry per ward of its beds, or one without a ward if none is known.
    """
    wards = stay_beds(src).join(ward_beds(src), ["datasource", "bed_id"]).drop("bed_id").distinct()
    entry = F.struct(F.col("admission_day").alias("start_day"), "stay_id", "ward_no",
                     F.col("discharge_day").alias("end_day"), "ward_name", "care_centre_name")
    in_order = F.transform(F.array_sort(F.collect_list(entry)), lambda e: F.struct(*[
        e[c].alias(c) for c in ("stay_id", "start_day", "end_day", "ward_no", "ward_name", "care_centre_name")]))
    return dated_stays(src).join(wards, ["datasource", "stay_id"], "left") \
        .groupBy("datasource", F.col("resident_id").alias("resident_no")) \
        .agg(F.count_distinct("stay_id").alias("stays"), F.bool_or(F.col("discharge_day").isNull()).alias("in_care"),
             in_order.alias("record"))


def readmissions(src: Sources, days: int = 30) -> DataFrame:
    """Discharges per home and year, and how many residents were back in care within ``days``.

    A new stay on the day of the discharge is a transfer.  A stay counts once
    for each home of its beds; residents' stays in any home count as readmissions.
    """
    stays = dated_stays(src).select("datasource", "stay_id", "resident_id", "admission_day", "discharge_day")
    person = ["datasource", "resident_id"]
    events = stays.select(*person, "stay_id", F.unix_date("discharge_day").alias("day"), F.lit(0).alias("starts"), "discharge_day") \
        .where("day is not null") \
        .unionByName(stays.select(*person, "stay_id", F.unix_date("admission_day").alias("day"), F.lit(1).alias("starts"),
                                  F.lit(None).cast("date").alias("discharge_day")))
    later = Window.partitionBy(*person).orderBy("day").rangeBetween(1, days)
    discharges = events.withColumn("back", F.coalesce(F.max("starts").over(later), F.lit(0))).where("starts = 0")
    homes = centre_beds(src).where("care_centre_name is not null").drop("centre_id")
    held = stay_beds(src).join(homes, ["datasource", "bed_id"]).select("datasource", "stay_id", *HOME).distinct()
    counted = discharges.join(held, ["datasource", "stay_id"]) \
        .groupBy(*HOME, year_number("discharge_day").alias("the_year")) \
        .agg(F.count("stay_id").alias("discharges"), F.sum("back").cast("long").alias("readmitted"))
    return counted.withColumn("readmission_rate", percent("readmitted", "discharges"))


def protected_statistics(stays: DataFrame, least_residents: int = 10) -> DataFrame:
    """Figures on completed stays in as much detail as leaves ``least_residents`` in each.

    ``stays`` has ``datasource``, ``centre_id``, ``resident_id``, ``start_day`` and
    ``days``.  Groups by centre and quarter that are too small are grouped again
    by centre and year, and then by region and year; the rest is withheld.  No
    stay counts in two rows.
    """
    rest = stays.withColumns({"the_year": year_number("start_day"), "quarter": quarter_number("start_day")})
    released = []
    for level, keys in enumerate([["datasource", "centre_id", "the_year", "quarter"],
                                  ["datasource", "centre_id", "the_year"], ["datasource", "the_year"]], 1):
        groups = rest.groupBy(*keys).agg(F.count_distinct("resident_id").alias("residents"),
                                         F.count(F.lit(1)).alias("stays"), F.median("days").alias("median_days"))
        released.append(groups.where(F.col("residents") >= least_residents).withColumn("release_level", F.lit(level)))
        rest = rest.join(groups.where(F.col("residents") < least_residents).select(*keys), keys, "left_semi")
    table = released[0]
    for more in released[1:]:
        table = table.unionByName(more, allowMissingColumns=True)
    return table.select("release_level", "datasource", "centre_id", "the_year", "quarter", "residents", "stays", "median_days")


def completed_stays(src: Sources) -> DataFrame:
    """Completed stays with the lowest id of the centres that their beds belong to."""
    north = src["nyr_bed"].join(src["nyr_ward"], "ward_id").join(src["nyr_care_centre"], "care_centre_id") \
        .select(F.lit("NYR").alias("datasource"), "bed_id", F.col("care_centre_id").alias("centre_id"))
    west = src["wyr_bed"].join(src["wyr_ward"], "ward_no").join(src["wyr_care_centre"], "care_id") \
        .select(F.lit("WYR").alias("datasource"), F.col("bed_no").alias("bed_id"), F.col("care_id").alias("centre_id"))
    centres = stay_beds(src).join(north.unionByName(west), ["datasource", "bed_id"]) \
        .groupBy("datasource", "stay_id").agg(F.min("centre_id").alias("centre_id"))
    return recovery_periods(src).join(centres, ["datasource", "stay_id"]).select(
        "datasource", "centre_id", "resident_id", F.col("admission_day").alias("start_day"),
        F.col("recovery_days").alias("days"))


# Jobs: each takes a session and the folder holding the source tables.

def recovery_period_measure(spark: SparkSession, location: str) -> DataFrame:
    return recovery_periods(Sources(spark, location))


def daily_bed_census(spark: SparkSession, location: str, first_day: dt.date = dt.date(2019, 1, 1),
                     last_day: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return bed_census(Sources(spark, location), first_day, last_day)


def care_home_effectiveness(spark: SparkSession, location: str) -> DataFrame:
    return effectiveness(mart(spark, location).report_rows, Sources(spark, location))


def resident_care_record(spark: SparkSession, location: str) -> DataFrame:
    return care_records(Sources(spark, location))


def readmissions_per_centre(spark: SparkSession, location: str, days: int = 30) -> DataFrame:
    return readmissions(Sources(spark, location), days)


def stay_statistics_release(spark: SparkSession, location: str) -> DataFrame:
    stays = stage_table(completed_stays(Sources(spark, location)), fresh_folder(spark, "stay-statistics"), "stays")
    return protected_statistics(stays)
