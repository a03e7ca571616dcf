"""Streams over one file and many, text exports, hot partitions and declared appends."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.operators.keys import pin_ranges
from starloom.plans.load import append_wards
from starloom.plans.reports import forecast_next_quarter, underuse_by_ward
from starloom.plans.stays import recovery_periods
from starloom.session import fresh_folder
from starloom.sources.regional import SOURCE_SCHEMAS, Sources
from starloom.sources.sinks import export_csv, materialize_partitioned
from starloom.streaming.admissions import (append_finished_days, rows_after_finish, start_daily_admissions,
                                           stream_daily_admissions)


@pytest.fixture(scope="module")
def split_tables(spark, data_root):
    """The smallest tables with the admissions dealt over six files."""
    folder = fresh_folder(spark, "split-tables")
    admissions = spark.read.parquet(os.path.join(data_root, "sf0.001", "nyr_admission.parquet"))
    admissions.repartition(6).write.parquet(f"{folder}/nyr_admission.parquet")
    return folder


def daily(df):
    return {r.admission_day: r.admissions for r in df.collect()}


def test_daily_stream_does_not_depend_on_files_or_restarts(spark, data_root, split_tables):
    location = os.path.join(data_root, "sf0.001")
    admissions = spark.read.parquet(f"{location}/nyr_admission.parquet")
    day = F.to_date("admission_date")
    wanted = daily(admissions.where(F.col("recorded_at") <= F.date_add(day, 8).cast("timestamp_ntz"))
                   .groupBy(day.alias("admission_day")).agg(F.count("*").alias("admissions")))
    assert daily(stream_daily_admissions(spark, location)) == wanted

    folder = fresh_folder(spark, "stopped-stream")
    places = f"{folder}/sink", f"{folder}/checkpoint"
    query = start_daily_admissions(spark, split_tables, *places, available_now=False, files_per_batch=1)
    while not query.lastProgress:
        query.awaitTermination(1)
    query.stop()
    assert daily(stream_daily_admissions(spark, split_tables, folder)) == wanted
    again = append_finished_days(spark, places[0], f"{folder}/finished")
    assert again.count() == len(wanted)


def test_files_that_arrive_between_runs_are_counted(spark, data_root):
    admissions = spark.read.parquet(os.path.join(data_root, "sf0.001", "nyr_admission.parquet"))
    location, folder = fresh_folder(spark, "arriving-tables"), fresh_folder(spark, "arriving-stream")
    for part, side in enumerate(["< '2022-03-05'", "between '2022-03-05' and '2023-01-01'", "> '2023-01-01'"]):
        admissions.where(f"recorded_at {side}").coalesce(1).write.mode("append").parquet(f"{location}/nyr_admission.parquet")
        found = daily(stream_daily_admissions(spark, location, folder))
    assert found == daily(stream_daily_admissions(spark, os.path.join(data_root, "sf0.001")))
    assert rows_after_finish(spark, f"{folder}/sink", f"{folder}/finished").count() == 0
    admissions.where("recorded_at < '2020-01-01'").write.mode("append").parquet(f"{location}/nyr_admission.parquet")
    assert daily(stream_daily_admissions(spark, location, folder)) == found
    assert rows_after_finish(spark, f"{folder}/sink", f"{folder}/finished").count() > 0


def test_empty_stream(spark, split_tables):
    folder = fresh_folder(spark, "empty-table")
    spark.read.parquet(f"{split_tables}/nyr_admission.parquet").where("false") \
        .write.parquet(f"{folder}/nyr_admission.parquet")
    assert stream_daily_admissions(spark, folder).count() == 0


def test_csv_returns_every_text(spark):
    texts = [" padded ", "   ", 'a "quoted", text', "two\nlines", "plain"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    back = export_csv(df, fresh_folder(spark, "csv"))
    assert [r.text for r in back.orderBy("id").collect()] == texts


def test_hot_values_are_split(spark):
    df = spark.range(0, 200_000, 1, 8).select("id", F.lit(2024).alias("year"), F.sha2(
        F.col("id").cast("string"), 256).alias("text"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "1m")
    try:
        stored = materialize_partitioned(df, fresh_folder(spark, "hot-year"), "year")
    finally:
        spark.conf.unset(size)
    assert len(stored.inputFiles()) > 2 and stored.count() == 200_000
    pinned = pin_ranges(df.select("year"), ["year"], 8)
    assert pinned.select("__key_pid").distinct().count() > 4


def test_declared_append_is_repeatable(spark):
    wards = spark.createDataFrame([(9, "Rehab ", 5), (4, "icu", None), (5, None, 3), (6, "", 3), (7, "x" * 101, 1)],
                                  "ward_no long, ward_name string, ward_capacity long")
    folder, now = fresh_folder(spark, "wards"), dt.datetime(2025, 1, 1)
    for source in ("NYR", "WYR", "NYR"):
        table = append_wards(wards, source, f"{folder}/wards", f"{folder}/rejects", now)
    assert [tuple(r) for r in table.orderBy("ward_id").collect()] == [
        (1, "NYR", 4, "ICU", None, now, None, "Y"), (2, "NYR", 9, "REHAB ", 5, now, None, "Y"),
        (3, "WYR", 4, "ICU", None, now, None, "Y"), (4, "WYR", 9, "REHAB ", 5, now, None, "Y")]
    assert spark.read.parquet(f"{folder}/rejects/*").count() == 2


REPORT = ("care_centre_name string, town string, ward_name string, admission_date date, the_year long, "
          "the_month string, total_occupied_bed long, total_available_bed long")


def test_underuse_and_forecast(spark):
    rows = [(c, None, w, dt.date(2024, m, 1), 2024, "JAN", used, 10 - used)
            for c, w, m, used in [("A", "x", 1, 2), ("A", "y", 1, 8), ("B", "x", 1, 6), ("B", "x", 5, 8)]]
    report = spark.createDataFrame(rows, REPORT)
    parts = {(r.care_centre_name, r.ward_name): (float(r.gap_points), float(r.ward_points))
             for r in underuse_by_ward(report).collect()}
    assert parts == {("A", "x"): (-10, -20), ("A", "y"): (-10, 10), ("B", "x"): (10, 10)}
    ahead = {r.care_centre_name: r for r in forecast_next_quarter(report).collect()}
    assert {(r.the_year, r.quarter) for r in ahead.values()} == {(2024, 3)}
    # B rises by 5 points a month from 60 in January; August is the quarter's middle month.
    assert ahead["A"].forecast_rate == pytest.approx(50)
    assert ahead["B"].forecast_rate == pytest.approx(95)


def test_recovery_periods(spark):
    def day(d):
        return dt.datetime(2024, 3, d, 9)

    rows = {"nyr_admission": [(1, 5, day(1), day(1)), (1, 5, day(1), day(1)), (2, 5, day(9), day(9)), (3, 5, None, day(1))],
            "nyr_stay": [(1, 70, day(4)), (1, 70, day(4)), (2, 71, day(8)), (3, 72, day(9)), (8, 73, day(9))],
            "wyr_reservation": [(1, "03-02-2024", day(1)), (2, "TBC", day(1)), (3, "03-05-2024", day(1))],
            "wyr_stay": [(1, 80, day(2)), (2, 81, day(3)), (3, 82, None)]}
    sources = Sources(spark, tables={t: spark.createDataFrame(r, SOURCE_SCHEMAS[t]) for t, r in rows.items()})
    assert {(r.datasource, r.resident_id, r.recovery_days) for r in recovery_periods(sources).collect()} == {
        ("NYR", 70, 3), ("WYR", 80, 0)}
    assert recovery_periods(sources).count() == 2
