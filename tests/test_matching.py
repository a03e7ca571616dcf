"""Misspelt names, the seasonal forecast and the layout for town and date together."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.operators.matching import near_matches
from starloom.plans.reports import forecast_seasons
from starloom.plans.source_checks import misspelt_centre_names
from starloom.plans.sql import reference_sql
from starloom.session import fresh_folder
from starloom.sources.sinks import cluster_interleaved
from tests.compare import assert_same_rows


def test_near_matches(spark):
    # Made-up names with a missing, exchanged, swapped and moved letter.
    names = ["ALDER LODGE", "ALDR LODGE", "ALDEN LODGE", "LADER LODGE", "LDER LODGEA", "CEDAR LODGE",
             "IVY COURT 2", "IVY COURT 3", "IVY COURT", "OAK", "OAT", "", None, "ALDER LODGE"]
    pairs = near_matches(spark.createDataFrame([(n,) for n in names], "name string"), "name")
    found = [tuple(r) for r in pairs.collect()]
    near_alder = {n for pair in found for n in pair if "ALDER LODGE" in pair} - {"ALDER LODGE"}
    assert near_alder == {"ALDR LODGE", "ALDEN LODGE", "LADER LODGE", "LDER LODGEA"}
    assert not {n for r in found for n in r} & {"CEDAR LODGE", "IVY COURT 2", "IVY COURT 3", "IVY COURT", "OAK", "OAT"}
    assert len(found) == len(set(found)) and all(a < b for a, b in found)


def test_planted_misspellings_are_found(spark, small, tmp_path):
    for table in ("nyr_ward", "wyr_ward", "wyr_care_centre"):
        shutil.copy(os.path.join(small, f"{table}.parquet"), tmp_path)
    centres = pq.read_table(os.path.join(small, "nyr_care_centre.parquet")).to_pylist()
    # Deliberately misspelt copies: every centre once more without its third letter.
    slips = [c | {"care_centre_id": 10_000 + i, "care_centre_name": name[:2] + name[3:]}
             for i, c in enumerate(centres) if len(name := (c["care_centre_name"] or "").strip()) > 5]
    schema = pq.read_schema(os.path.join(small, "nyr_care_centre.parquet"))
    pq.write_table(pa.Table.from_pylist(centres + slips, schema), tmp_path / "nyr_care_centre.parquet")
    found = misspelt_centre_names(spark, str(tmp_path))
    assert found.count() >= len({s["care_centre_name"].upper() for s in slips}) > 20
    sql = reference_sql("misspelt_centre_names")
    assert_same_rows(found, str(tmp_path), "WITH " + sql[sql.index("spelt_centres AS"):])


def test_seasonal_forecast_is_the_least_squares_fit(spark):
    # Made-up rates: a rising line, a busy last quarter and some noise.
    months = [(y, m) for y in (2022, 2023, 2024) for m in range(1, 13)]
    used = [300 + 5 * i + (200 if m > 9 else 0) + 7 * i * i % 31 for i, (y, m) in enumerate(months)]
    rows = [("A", None, "x", dt.date(y, m, 1), y, "JAN", u, 1000 - u) for (y, m), u in zip(months, used)]
    rows += [("B", "T", "x", dt.date(2024, 12, 1), 2024, "DEC", 4, 6)]
    schema = ("care_centre_name string, town string, ward_name string, admission_date date, the_year long, "
              "the_month string, total_occupied_bed long, total_available_bed long")
    ahead = {(r.care_centre_name, r.quarter): r for r in forecast_seasons(spark.createDataFrame(rows, schema)).collect()}
    design = np.array([[i] + [float((m - 1) // 3 == q) for q in range(4)] for i, (_, m) in enumerate(months)])
    fit = np.linalg.lstsq(design, np.array(used) / 10, rcond=None)[0]
    for q in range(4):
        assert ahead["A", q + 1].forecast_rate == pytest.approx(fit[0] * (36 + 3 * q + 1) + fit[1 + q])
        assert (ahead["A", q + 1].the_year, ahead["A", q + 1].seasonal) == (2025, True)
        assert (ahead["B", q + 1].forecast_rate, ahead["B", q + 1].seasonal) == (pytest.approx(40), q == 3)
    assert forecast_seasons(spark.createDataFrame([], schema)).count() == 0


def test_reads_by_town_and_date_skip_most_files(spark):
    days = spark.range(40_000).select(
        F.when(F.col("id") % 21 > 0, F.concat(F.lit("T"), F.lpad((F.col("id") % 21).cast("string"), 2, "0"))).alias("town"),
        F.date_add(F.lit("2020-01-01"), (F.col("id") % 1461).cast("int")).alias("day"), "id")
    folder = fresh_folder(spark, "town-and-date")
    stored = cluster_interleaved(days, folder, ["town", "day"], num_files=64)
    assert stored.columns == days.columns and not stored.exceptAll(days).count() and stored.count() == 40_000
    ranges = []
    for path in stored.inputFiles():
        groups = pq.ParquetFile(path.removeprefix("file://")).metadata.row_group(0)
        ranges.append([(groups.column(i).statistics.min, groups.column(i).statistics.max) for i in (0, 1)])

    def read(town=None, first=dt.date.min, last=dt.date.max):
        return sum((town is None or t[0] <= town <= t[1]) and d[0] <= last and d[1] >= first for t, d in ranges)

    assert len(ranges) >= 60
    assert read("T07", dt.date(2021, 1, 1), dt.date(2021, 6, 30)) <= 6
    assert read("T07") <= 20 and read(None, dt.date(2021, 1, 1), dt.date(2021, 6, 30)) <= 24
