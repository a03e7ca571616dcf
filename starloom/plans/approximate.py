"""Approximate answers over the sources and the daily stage, with stated error bounds.

Distinct beds use HyperLogLog++ sketches and quantiles use Spark's quantile
summaries, so group size never bounds memory: a centre with a third of all
admissions costs the same sketch as a small one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import fold_case, month_number, year_number
from starloom.operators.approx import approx_distinct, approx_quantiles
from starloom.operators.conform import union_sources
from starloom.operators.measures import usable_capacity
from starloom.plans.occupancy import mart, nyr_beds, wyr_admission_day, wyr_beds
from starloom.plans.source_checks import EARLIEST_PLAUSIBLE_DAY, MICROS_PER_HOUR
from starloom.sources.regional import Sources

# Relative standard deviation of the distinct-bed sketches.
DISTINCT_RSD = 0.01
# Quantile summaries keep ranks within 1/QUANTILE_ACCURACY of the target.
QUANTILE_ACCURACY = 10_000
# With this many redraws, the error of an interval's limit is about 1 % of its width.
REDRAWS, REDRAWN_TOGETHER = 10_000, 500


def admitted_bed_months(src: Sources) -> DataFrame:
    """Distinct (source, bed, year, month) admitted to in both regions, with the bed's centre.

    Admissions are reduced to distinct bed-months before they meet the beds,
    so the hot bed holding a tenth of all admissions reaches the join as one
    row per month.
    """
    def months(df: DataFrame, bed: str) -> DataFrame:
        return (df.filter(F.col("admission_date").isNotNull())
                .select(F.col(bed).alias("bed_key"),
                        year_number("admission_date").alias("the_year"),
                        month_number("admission_date").alias("month_number"))
                .distinct())

    nyr = months(src["nyr_admission"], "bed_id")
    reservations = src["wyr_reservation"].select(
        "reservation_id", wyr_admission_day().alias("admission_date"))
    wyr = months(src["wyr_bedassigned"].select("reservation_id", "bed_no")
                 .join(reservations, "reservation_id"), "bed_no")
    parts = []
    for bed_months, beds, bed_key, label in [(nyr, nyr_beds(src), "bed_id", "NYR"),
                                             (wyr, wyr_beds(src), "bed_no", "WYR")]:
        placed = bed_months.join(beds.withColumnRenamed(bed_key, "bed_key"), "bed_key")
        parts.append(placed.select(F.lit(label).alias("datasource"),
                                   F.col("bed_key").alias("bed_id"), "the_year", "month_number",
                                   "care_centre_name", "town"))
    return union_sources(parts)


def distinct_beds_per_centre_month(src: Sources) -> DataFrame:
    """Estimated distinct beds admitted to per centre and month, both regions."""
    rows = admitted_bed_months(src).select(
        fold_case(F.nullif("care_centre_name", F.lit(""))).alias("care_centre_name"),
        fold_case(F.nullif("town", F.lit(""))).alias("town"),
        "the_year", "month_number", "datasource", "bed_id")
    return approx_distinct(rows, ["care_centre_name", "town", "the_year", "month_number"],
                           F.struct("datasource", "bed_id"), "distinct_beds", DISTINCT_RSD)


def ratio_quantiles(daily: DataFrame) -> DataFrame:
    """Median and 90th percentile of the daily ward occupancy percentage per centre."""
    rows = daily.filter(F.col("bed_to_ward_ratio").isNotNull())
    return approx_quantiles(rows, ["care_centre_name", "town"], "bed_to_ward_ratio",
                            {"p50": 0.5, "p90": 0.9}, QUANTILE_ACCURACY)


def recording_lag_quantiles(admissions: DataFrame) -> DataFrame:
    """Percentiles of hours between admission and recording per admission month (North)."""
    rows = admissions.filter(
        F.col("admission_date").isNotNull()
        & (F.col("admission_date") >= F.lit(EARLIEST_PLAUSIBLE_DAY).cast("timestamp_ntz")))
    lag = F.timestamp_diff("MICROSECOND", F.col("admission_date"), F.col("recorded_at")) \
        / F.lit(float(MICROS_PER_HOUR))
    shaped = rows.select(year_number("admission_date").alias("the_year"),
                         month_number("admission_date").alias("month_number"),
                         lag.alias("lag_hours"))
    return approx_quantiles(shaped, ["the_year", "month_number"], "lag_hours",
                            {"p50": 0.5, "p95": 0.95, "p99": 0.99}, QUANTILE_ACCURACY)


def rate_intervals(report: DataFrame, redraws: int = REDRAWS, least_rows: int = 30) -> DataFrame:
    """Occupancy rate per care centre and year with the 95 % interval of its bootstrap.

    The interval holds the middle 95 % of the rates found when a group's
    ward-days are redrawn with replacement.  Ward-days with equal figures are
    counted first, and a redraw only draws how often each figure occurs, so the
    work per group depends on its different figures and not on its rows.  Both
    limits are NULL below ``least_rows`` ward-days.  The same rows give the same
    limits.
    """
    keys = ["care_centre_name", "town", "the_year"]
    size = usable_capacity(F.col("total_occupied_bed"), F.col("total_available_bed"))
    figures = report.select(*keys, F.col("total_occupied_bed").alias("occupied"), size.alias("size")) \
        .where("size is not null").groupBy(*keys, "occupied", "size").agg(F.count(F.lit(1)).alias("rows"))

    def redraw(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["occupied", "size"])
        rows, values = group["rows"].to_numpy(), group[["occupied", "size"]].to_numpy()
        total, (occupied, size) = int(rows.sum()), rows @ values
        low = high = None
        if total >= least_rows:
            draw = np.random.default_rng([total, int(occupied), int(size)])
            drawn = np.concatenate([draw.multinomial(total, rows / total, REDRAWN_TOGETHER) @ values
                                    for _ in range(-(-redraws // REDRAWN_TOGETHER))])
            usable = drawn[drawn[:, 1] != 0]
            low, high = np.quantile(100 * usable[:, 0] / usable[:, 1], [0.025, 0.975])
        rate = 100 * occupied / size if size else None
        return group[keys].head(1).assign(ward_days=total, occupancy_rate=rate, rate_low=low, rate_high=high)

    return figures.groupBy(*keys).applyInPandas(
        redraw, "care_centre_name string, town string, the_year bigint, ward_days bigint, "
                "occupancy_rate double, rate_low double, rate_high double")


# Jobs: each takes a session and the folder holding the source tables.

def approx_distinct_beds_per_centre_month(spark: SparkSession, location: str) -> DataFrame:
    return distinct_beds_per_centre_month(Sources(spark, location))


def approx_ratio_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return ratio_quantiles(mart(spark, location).daily)


def approx_recording_lag_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return recording_lag_quantiles(Sources(spark, location)["nyr_admission"])


def rate_margin_of_error(spark: SparkSession, location: str) -> DataFrame:
    return rate_intervals(mart(spark, location).report_rows)
