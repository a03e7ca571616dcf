"""Physical plans stay JVM-side, prune columns, push filters and avoid unbounded products."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from starloom.plans import approximate, load, occupancy, reports, source_checks, ward_history
from starloom.plans.reports import report_slice
from starloom.session import fresh_folder
from starloom.sources.sinks import cluster_sorted

JOBS = [occupancy.north_extract, occupancy.west_extract, occupancy.daily_ward_stage,
        occupancy.keyed_stage, occupancy.occupancy_fact, reports.occupied_rollup,
        reports.monthly_occupancy_rate, reports.closing_available_beds,
        reports.top_wards_per_centre, reports.rolling_quarter_rate,
        source_checks.extract_losses, source_checks.source_key_violations,
        approximate.approx_distinct_beds_per_centre_month,
        ward_history.ward_history_replay, ward_history.ward_capacity_as_of]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian_product(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    for node in ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"]:
        assert node not in plan, node


def test_extract_reads_only_needed_columns(spark, tiny):
    plan = _plan(occupancy.north_extract(spark, tiny))
    schemas = re.findall(r"nyr_admission\.parquet\], PartitionFilters: \[.*?\], PushedFilters: "
                         r"\[.*?\], ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<bed_id:bigint,admission_date:timestamp_ntz>"]


def test_date_range_reads_push_the_bounds_into_the_scan(spark, tiny):
    report = occupancy.mart(spark, tiny).report
    stored = cluster_sorted(report, fresh_folder(spark, "plan-test"), "admission_date",
                            ["admission_date", "care_centre_name"])
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(report_slice(stored, "X", dt.date(2023, 1, 1), dt.date(2023, 3, 31)))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(admission_date" in pushed
    assert "LessThanOrEqual(admission_date" in pushed
    assert "EqualTo(town" in pushed


def test_partitioned_copy_prunes_years(spark, tiny):
    report = occupancy.mart(spark, tiny).report
    from starloom.sources.sinks import materialize_partitioned
    stored = materialize_partitioned(report, fresh_folder(spark, "plan-test"), "the_year")
    plan = _plan(stored.filter("the_year = 2023"))
    assert re.search(r"PartitionFilters: \[[^\]]*the_year", plan)


def test_initial_load_publishes_a_view_over_stored_tables(spark, tiny):
    report = load.initial_load(spark, tiny)
    assert spark.catalog.tableExists("bed_occupancy_report_v")
    assert "InMemoryFileIndex" in _plan(report)


def test_constraint_checks_read_the_dimensions_from_the_pinned_stage(spark, tiny, monkeypatch):
    read = []
    build = occupancy.centre_dimension
    monkeypatch.setattr(occupancy, "centre_dimension", lambda rows: read.append(rows.columns) or build(rows))
    load.mart_constraint_violations(spark, tiny)
    assert ["stage_id" in columns for columns in read] == [True]
