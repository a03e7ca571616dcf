"""Analyst reports over the occupancy mart: roll-ups, rates, rankings, pivots and checks.

Rates follow one rule throughout: over the rows whose available beds are known
and whose capacity (occupied + available) is not zero, the rate is
100 x sum(occupied) / sum(capacity), exact and rounded half up to two places.
Groups without such a row are omitted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import month_number, percent, quarter_number
from starloom.operators.measures import exact_ratio
from starloom.operators.olap import (
    activity_span,
    closing_balance,
    counted_sums,
    hierarchy_grid,
    linear_trend,
    peak_period,
    pivot_report,
    prior_period,
    rank_within,
    rolling_rate,
)
from starloom.plans.occupancy import (
    WEIGHT,
    OccupancyMart,
    cleanse,
    mart,
    weighted_stack,
)

CENTRE = ["care_centre_name", "town"]
TIME_LEVELS = [[], ["the_year"], ["the_year", "the_month"], ["admission_date"]]
PLACE_LEVELS = [[], ["town"], ["town", "care_centre_name"],
                ["town", "care_centre_name", "ward_name"]]
GRID_COLUMNS = ["time_level", "place_level", "the_year", "the_month", "admission_date", "town",
                "care_centre_name", "ward_name"]
# Base year of the month index used by the trend fit.
TREND_BASE_YEAR = 2019


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_number", month_number("admission_date"))


def _rate(df: DataFrame, keys: list[str], rate: str = "occupancy_rate") -> DataFrame:
    sums = counted_sums(df, keys, "total_occupied_bed", "total_available_bed")
    return sums.withColumn(rate, percent(F.col("occupied"), F.col("capacity")))


def occupied_by_levels(report: DataFrame) -> DataFrame:
    """Occupied beds at every level pair of the time and place hierarchies."""
    grid = hierarchy_grid(report, TIME_LEVELS, PLACE_LEVELS,
                          [F.sum("total_occupied_bed").cast("long").alias("total_occupied")],
                          "time_level", "place_level")
    return grid.select(*GRID_COLUMNS, "total_occupied")


def available_by_levels(report: DataFrame) -> DataFrame:
    """Available beds (bed-days when summed over days) at every level pair."""
    grid = hierarchy_grid(report, TIME_LEVELS, PLACE_LEVELS,
                          [F.sum("total_available_bed").cast("long").alias("total_available")],
                          "time_level", "place_level")
    return grid.select(*GRID_COLUMNS, "total_available")


def monthly_rate(report: DataFrame) -> DataFrame:
    """Occupancy rate per care centre and calendar month."""
    rated = _rate(_with_month(report), [*CENTRE, "the_year", "month_number", "the_month"])
    return rated.select(*CENTRE, "the_year", "month_number", "the_month", "occupied", "capacity",
                        "occupancy_rate")


def closing_available(m: OccupancyMart) -> DataFrame:
    """Month-end available beds per centre: each ward's last reported day, summed."""
    rows = _with_month(m.report_rows)
    return closing_balance(rows, ["datasource", "ward_no"], ["the_year", "month_number"],
                           "admission_date", "total_available_bed", CENTRE, "closing_available")


def quarter_pivot(report: DataFrame) -> DataFrame:
    """Occupied beds per centre and year, one column per quarter."""
    rows = report.withColumn("quarter", quarter_number("admission_date"))
    return pivot_report(rows, [*CENTRE, "the_year"], "quarter", [1, 2, 3, 4],
                        F.sum("total_occupied_bed").cast("long"), ["q1", "q2", "q3", "q4"])


def overfull_months(report: DataFrame, threshold: float = 100) -> DataFrame:
    """Ward-months whose exact occupancy rate is above ``threshold`` percent."""
    keys = [*CENTRE, "ward_name", "the_year", "month_number"]
    sums = counted_sums(_with_month(report), keys, "total_occupied_bed", "total_available_bed")
    over = sums.filter(exact_ratio(F.col("occupied"), F.col("capacity"))
                       > F.lit(threshold).cast("decimal(20,0)"))
    return over.withColumn("occupancy_rate", percent(F.col("occupied"), F.col("capacity"))) \
        .select(*keys, "occupied", "capacity", "occupancy_rate")


def centre_span(report: DataFrame) -> DataFrame:
    """First and last reported day and active days per centre."""
    return activity_span(report, CENTRE, "admission_date")


def centre_ranking(report: DataFrame) -> DataFrame:
    """Centres ranked by overall exact occupancy rate, highest first, ties sharing a rank.

    The ranking window runs over one aggregated row per centre.
    """
    rated = _rate(report, CENTRE)
    ranked = rank_within(rated, [], [exact_ratio(F.col("occupied"), F.col("capacity")).desc()],
                         "rate_rank")
    return ranked.select(*CENTRE, "occupied", "capacity", "occupancy_rate", "rate_rank")


def peak_quarters(report: DataFrame) -> DataFrame:
    """Each centre's busiest quarter over all years; tied quarters all listed."""
    rows = report.withColumn("quarter", quarter_number("admission_date"))
    return peak_period(rows, CENTRE, "quarter", "total_occupied_bed", "occupied") \
        .select(*CENTRE, "quarter", "occupied")


def region_months(m: OccupancyMart) -> DataFrame:
    """Occupied beds, capacity and rate per source region and month."""
    rows = _with_month(m.report_rows)
    return _rate(rows, ["datasource", "the_year", "month_number"]) \
        .select("datasource", "the_year", "month_number", "occupied", "capacity",
                "occupancy_rate")


def rolling_quarter(report: DataFrame) -> DataFrame:
    """Three-month rolling occupancy rate per centre."""
    monthly = counted_sums(_with_month(report), [*CENTRE, "the_year", "month_number"],
                           "total_occupied_bed", "total_available_bed")
    indexed = monthly.withColumn("__m", F.col("the_year") * 12 + F.col("month_number") - 1)
    rolled = rolling_rate(indexed, CENTRE, "__m", 3, "occupied", "capacity", "rolling_rate")
    return rolled.select(*CENTRE, "the_year", "month_number", "occupied", "capacity",
                         "rolling_rate")


def year_over_year(report: DataFrame) -> DataFrame:
    """Monthly rate beside the same month a year earlier, and the change in points."""
    monthly = monthly_rate(report).select(*CENTRE, "the_year", "month_number",
                                          F.col("occupancy_rate").alias("rate"))
    with_prior = prior_period(monthly, [*CENTRE, "month_number"], "the_year", "rate",
                              "prior_rate")
    return with_prior.withColumn(
        "change_points", (F.col("rate") - F.col("prior_rate")).cast("decimal(18,2)")) \
        .select(*CENTRE, "the_year", "month_number", "rate", "prior_rate", "change_points")


def top_wards(m: OccupancyMart, k: int = 3) -> DataFrame:
    """The k wards with most occupied beds in each centre; ties kept."""
    totals = (m.report_rows
              .groupBy(*CENTRE, "datasource", "ward_no", "ward_name")
              .agg(F.sum("total_occupied_bed").cast("long").alias("occupied")))
    ranked = rank_within(totals, CENTRE, [F.col("occupied").desc()], "ward_rank", k)
    return ranked.select(*CENTRE, "datasource", "ward_no", "ward_name", "occupied", "ward_rank")


def trend_fit(report: DataFrame, base_year: int = TREND_BASE_YEAR) -> DataFrame:
    """Least-squares line of each centre's unrounded monthly rate over a month index."""
    monthly = monthly_rate(report)
    points = monthly.select(
        *CENTRE,
        ((F.col("the_year") - base_year) * 12 + F.col("month_number") - 1).cast("double")
        .alias("x"),
        (F.col("occupied") * 100.0 / F.col("capacity")).alias("y"))
    return linear_trend(points, CENTRE, "x", "y")


def forecast_next_quarter(report: DataFrame, base_year: int = TREND_BASE_YEAR) -> DataFrame:
    """Next quarter's occupancy rate per centre, from the linear trend of its monthly rate.

    All centres get the same quarter, the one after the last month that any of
    them reports.  The forecast is the fitted line at its middle month (clamped
    to be non-negative); a centre with a single distinct month carries its mean
    rate forward.
    """
    monthly = monthly_rate(report)
    points = monthly.select(
        *CENTRE,
        ((F.col("the_year") - base_year) * 12 + F.col("month_number") - 1).cast("double")
        .alias("x"),
        (F.col("occupied") * 100.0 / F.col("capacity")).alias("y"))
    stats = points.groupBy(*CENTRE).agg(
        F.count(F.lit(1)).cast("long").alias("months"), F.max("x").alias("last_x"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"), F.covar_pop("x", "y").alias("cxy"))
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    # One row per centre reaches this window.
    last_month = F.max("last_x").over(Window.partitionBy(F.lit(0)))
    stats = stats.withColumn("last_x", last_month)
    q_start = (F.floor(F.col("last_x") / 3) + 1) * 3
    predicted = F.col("my") + slope * (q_start + 1 - F.col("mx"))
    return stats.select(
        *CENTRE,
        (F.lit(base_year) + F.floor(q_start / 12)).cast("long").alias("the_year"),
        (F.floor((q_start % 12) / 3) + 1).cast("int").alias("quarter"),
        "months",
        F.greatest(predicted, F.lit(0.0)).alias("forecast_rate"))


def forecast_seasons(report: DataFrame, base_year: int = TREND_BASE_YEAR) -> DataFrame:
    """The next four quarters' occupancy rate per centre, from a trend and the season.

    Each centre's monthly rates are fitted by least squares to a straight line
    plus a level of each quarter of the year.  The forecast is the fit at the
    quarter's middle month, never below 0.  A quarter that a centre never
    reported takes the centre's mean level, and ``seasonal`` is false.  All
    centres get the quarters after the last month that any of them reports.
    """
    points = monthly_rate(report).select(
        *CENTRE, F.floor((F.col("month_number") - 1) / 3).alias("season"),
        ((F.col("the_year") - base_year) * 12 + F.col("month_number") - 1).cast("double").alias("x"),
        (F.col("occupied") * 100.0 / F.col("capacity")).alias("y"))
    # With a level per season, the common slope comes from the deviations within seasons.
    seasons = points.groupBy(*CENTRE, "season").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_pop("x").alias("vx"), F.covar_pop("x", "y").alias("cxy"))

    def mean(column: str) -> Column:
        return F.sum(F.col("n") * F.col(column)) / F.sum("n")

    centres = seasons.groupBy(*CENTRE).agg(
        F.coalesce(F.try_divide(F.sum(F.col("n") * F.col("cxy")), F.sum(F.col("n") * F.col("vx"))), F.lit(0.0)).alias("slope"),
        mean("mx").alias("centre_x"), mean("my").alias("centre_y"),
        F.map_from_entries(F.collect_list(F.struct("season", F.struct("mx", "my")))).alias("levels"))
    last = points.agg((F.floor(F.max("x") / 3) + 1).alias("first_quarter"))
    ahead = last.select(F.explode(F.sequence("first_quarter", F.col("first_quarter") + 3)).alias("q"))
    level = F.try_element_at("levels", F.col("q") % 4)
    middle = F.col("q") * 3 + 1
    rate = F.coalesce(level["my"], F.col("centre_y")) \
        + F.col("slope") * (middle - F.coalesce(level["mx"], F.col("centre_x")))
    # Four rows, whatever the size of the report.
    return centres.crossJoin(F.broadcast(ahead)).select(
        *CENTRE, (F.lit(base_year) + F.floor(F.col("q") / 4)).cast("long").alias("the_year"),
        (F.col("q") % 4 + 1).cast("int").alias("quarter"), level.isNotNull().alias("seasonal"),
        F.greatest(rate, F.lit(0.0)).alias("forecast_rate"))


def admissions_by_centre_month(cleansed: DataFrame) -> DataFrame:
    """Cleansed admission rows per centre, source and month, whatever their status."""
    rows = cleansed.withColumns({"the_year": F.year("admission_date").cast("long"),
                                 "month_number": month_number("admission_date")})
    return rows.groupBy(*CENTRE, "datasource", "the_year", "month_number").agg(
        F.count(F.lit(1)).cast("long").alias("admissions"),
        F.count_if(F.col("bed_status") == "OCCUPIED").cast("long").alias("occupied_rows"),
        F.count_if(F.col("bed_status").isNull()).cast("long").alias("unknown_status_rows"))


def overbooked_days(daily: DataFrame) -> DataFrame:
    """Ward-days with more occupied beds than capacity (kept visible, not clamped)."""
    return daily.filter(F.col("total_available_beds") < 0).select(
        "admission_date", "datasource", "ward_id", "ward_name", "care_centre_name",
        "ward_capacity", "total_occupied_beds",
        (-F.col("total_available_beds")).alias("excess"))


def capacity_gap_wards(m: OccupancyMart) -> DataFrame:
    """Wards with missing or zero capacity and how many cleansed rows they touch."""
    src = m.sources
    wards = src["nyr_ward"].select(F.lit("NYR").alias("datasource"), "ward_id", "ward_name",
                                   "ward_capacity").unionByName(
        src["wyr_ward"].select(F.lit("WYR").alias("datasource"),
                               F.col("ward_no").alias("ward_id"), "ward_name", "ward_capacity"))
    gaps = wards.filter(F.col("ward_capacity").isNull() | (F.col("ward_capacity") == 0))
    touched = cleanse(weighted_stack(src)).groupBy("datasource", "ward_id") \
        .agg(F.sum(WEIGHT).alias("staged_rows"))
    return gaps.join(touched, ["datasource", "ward_id"], "left").select(
        "datasource", "ward_id", "ward_name",
        F.when(F.col("ward_capacity").isNull(), "missing").otherwise("zero").alias("issue"),
        F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows"))


def underuse_by_ward(report: DataFrame) -> DataFrame:
    """Split each centre's distance from the overall occupancy rate into its wards' parts.

    ``gap_points`` is the centre's rate minus the overall one in percentage
    points, and the ``ward_points`` of its wards add up to it.  Rows without a
    capacity are left out.
    """
    used = report.select(*CENTRE, "ward_name", F.col("total_occupied_bed").alias("used"), (
        F.col("total_occupied_bed") + F.col("total_available_bed")).alias("size")).where("size <> 0")
    wards = used.groupBy(*CENTRE, "ward_name").agg(
        F.sum("used").cast("long").alias("occupied"), F.sum("size").cast("long").alias("capacity"))
    # The overall rate is one row; the windows see one row per ward name of a centre.
    overall = wards.agg(F.try_divide(F.sum("occupied").cast("double"), F.sum("capacity").cast("double")).alias("overall"))
    wards = wards.crossJoin(F.broadcast(overall))

    def total(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*CENTRE)).cast("double")

    rate, capacity = F.col("overall"), total("capacity")
    gap = 100 * (F.try_divide(total("occupied"), capacity) - rate)
    part = F.try_divide(100 * (F.col("occupied") - rate * F.col("capacity")), capacity)
    return wards.select(*CENTRE, "ward_name", "occupied", "capacity",
                        F.round(gap, 2).cast("decimal(18,2)").alias("gap_points"),
                        F.round(part, 2).cast("decimal(18,2)").alias("ward_points"))


def report_slice(report: DataFrame, town_name: str, start_date: dt.date,
                 end_date: dt.date) -> DataFrame:
    """Report rows of one town (exact folded text) between two days inclusive.

    Applied to a report stored sorted by date, the date bounds become
    row-group statistics filters in the parquet scan.
    """
    return report.filter((F.col("town") == F.lit(town_name))
                         & (F.col("admission_date") >= F.lit(start_date.isoformat()).cast("date"))
                         & (F.col("admission_date") <= F.lit(end_date.isoformat()).cast("date")))


# Jobs: each takes a session and the folder holding the source tables.

def occupied_rollup(spark: SparkSession, location: str) -> DataFrame:
    return occupied_by_levels(mart(spark, location).report_rows)


def available_rollup(spark: SparkSession, location: str) -> DataFrame:
    return available_by_levels(mart(spark, location).report_rows)


def monthly_occupancy_rate(spark: SparkSession, location: str) -> DataFrame:
    return monthly_rate(mart(spark, location).report_rows)


def closing_available_beds(spark: SparkSession, location: str) -> DataFrame:
    return closing_available(mart(spark, location))


def centre_quarter_pivot(spark: SparkSession, location: str) -> DataFrame:
    return quarter_pivot(mart(spark, location).report_rows)


def overfull_ward_months(spark: SparkSession, location: str) -> DataFrame:
    return overfull_months(mart(spark, location).report_rows)


def centre_activity_span(spark: SparkSession, location: str) -> DataFrame:
    return centre_span(mart(spark, location).report_rows)


def centre_rate_ranking(spark: SparkSession, location: str) -> DataFrame:
    return centre_ranking(mart(spark, location).report_rows)


def peak_quarter_per_centre(spark: SparkSession, location: str) -> DataFrame:
    return peak_quarters(mart(spark, location).report_rows)


def occupancy_by_region_month(spark: SparkSession, location: str) -> DataFrame:
    return region_months(mart(spark, location))


def rolling_quarter_rate(spark: SparkSession, location: str) -> DataFrame:
    return rolling_quarter(mart(spark, location).report_rows)


def year_over_year_rate(spark: SparkSession, location: str) -> DataFrame:
    return year_over_year(mart(spark, location).report_rows)


def top_wards_per_centre(spark: SparkSession, location: str) -> DataFrame:
    return top_wards(mart(spark, location))


def occupancy_trend_fit(spark: SparkSession, location: str) -> DataFrame:
    return trend_fit(mart(spark, location).report_rows)


def occupancy_forecast(spark: SparkSession, location: str) -> DataFrame:
    return forecast_next_quarter(mart(spark, location).report_rows)


def seasonal_forecast(spark: SparkSession, location: str) -> DataFrame:
    return forecast_seasons(mart(spark, location).report_rows)


def admissions_per_centre_month(spark: SparkSession, location: str) -> DataFrame:
    return admissions_by_centre_month(mart(spark, location).cleansed)


def overbooked_ward_days(spark: SparkSession, location: str) -> DataFrame:
    return overbooked_days(mart(spark, location).daily)


def capacity_gaps(spark: SparkSession, location: str) -> DataFrame:
    return capacity_gap_wards(mart(spark, location))


def report_date_range(spark: SparkSession, location: str, town_name: str | None = None,
                      start_date: dt.date = dt.date(2023, 1, 1),
                      end_date: dt.date = dt.date(2023, 6, 30)) -> DataFrame:
    """One town's report rows in a date range; without a town, the first town by name."""
    m = mart(spark, location)
    report = m.report  # pins the keyed stage, which the first town is then read from
    if town_name is None:
        first = m.report_rows.agg(F.min("town").alias("t")).first()
        town_name = first["t"] if first else ""
    return report_slice(report, town_name, start_date, end_date)


def underuse_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return underuse_by_ward(mart(spark, location).report_rows)
