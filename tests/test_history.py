"""Type 2 ward history: closed-form replay equals a run-by-run brute force."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starloom.operators.history import scd2_apply
from starloom.plans import ward_history


def brute_force_history(extracts: pd.DataFrame) -> list[tuple]:
    """Apply every run in order to an empty dimension, one ward row at a time."""
    rows = extracts.assign(run=pd.to_datetime(extracts["extracted_at"]).dt.normalize())
    rows = rows.drop(columns=["extracted_at"]).drop_duplicates()
    versions: list[dict] = []
    current: dict[tuple, dict] = {}
    for run, group in sorted(rows.groupby("run"), key=lambda g: g[0]):
        sizes = group.groupby(["datasource", "ward_no"]).size()
        for _, r in group.iterrows():
            key = (r["datasource"], int(r["ward_no"]))
            if sizes[key] > 1:
                continue
            name = r["ward_name"]
            name = None if name is None or (isinstance(name, float)) or name == "" else name.upper()
            cap = None if pd.isna(r["ward_capacity"]) else int(r["ward_capacity"])
            if key not in current:
                if name is None:
                    continue
            elif current[key]["ward_capacity"] == cap:
                continue
            else:
                current[key]["valid_to"] = run.to_pydatetime()
                current[key]["current_flag"] = "N"
            v = {"datasource": key[0], "ward_no": key[1], "ward_name": name, "ward_capacity": cap,
                 "valid_from": run.to_pydatetime(), "valid_to": None, "current_flag": "Y"}
            versions.append(v)
            current[key] = v
    versions.sort(key=lambda v: (v["valid_from"], v["datasource"], v["ward_no"]))
    return [(i + 1, v["datasource"], v["ward_no"], v["ward_name"], v["ward_capacity"],
             v["valid_from"], v["valid_to"], v["current_flag"]) for i, v in enumerate(versions)]


def _made_up_extracts():
    # Made-up ward extract rows for the test: a change to NULL and back, a
    # rename alone, an absence, a ward first seen unnamed, repeats (one copied
    # later in the same run) and a conflict.
    d = dt.datetime
    return [
        (d(2020, 1, 31, 2), "NYR", 1, "Icu", 10),
        (d(2020, 1, 31, 2), "NYR", 1, "Icu", 10),
        (d(2020, 1, 31, 2), "WYR", 1, "Rehab", 5),
        (d(2020, 1, 31, 3), "NYR", 2, None, 7),
        (d(2020, 3, 1, 2), "NYR", 1, "ICU", None),
        (d(2020, 3, 1, 3), "NYR", 1, "ICU", None),
        (d(2020, 3, 1, 2), "NYR", 2, "", 7),
        (d(2020, 3, 1, 2), "WYR", 1, "Rehab Unit", 5),
        (d(2020, 3, 31, 2), "NYR", 1, "ICU", 10),
        (d(2020, 3, 31, 2), "NYR", 2, "General", 8),
        (d(2020, 3, 31, 2), "WYR", 1, "Rehab", 6),
        (d(2020, 3, 31, 2), "WYR", 1, "Rehab", 9),
        (d(2020, 4, 30, 2), "WYR", 1, "Rehab", 6),
    ]


SCHEMA = "extracted_at timestamp_ntz, datasource string, ward_no bigint, ward_name string, " \
         "ward_capacity bigint"


def _collect(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replay_matches_brute_force_on_made_up_rows(spark):
    rows = _made_up_extracts()
    df = spark.createDataFrame(rows, SCHEMA)
    expected = brute_force_history(pd.DataFrame(rows, columns=[
        "extracted_at", "datasource", "ward_no", "ward_name", "ward_capacity"]))
    assert _collect(ward_history.ward_history(df)) == sorted(expected, key=repr)


def test_replay_matches_brute_force_on_ward_extracts(spark, small):
    df = spark.read.parquet(os.path.join(small, "ward_extracts.parquet"))
    expected = brute_force_history(df.toPandas().astype(object).where(lambda x: x.notna(), None))
    assert _collect(ward_history.ward_history(df)) == sorted(expected, key=repr)


def test_replay_matches_brute_force_on_odd_rows(spark, odd):
    df = spark.read.parquet(os.path.join(odd, "ward_extracts.parquet"))
    expected = brute_force_history(df.toPandas().astype(object).where(lambda x: x.notna(), None))
    assert _collect(ward_history.ward_history(df)) == sorted(expected, key=repr)


def test_replay_equals_applying_runs_one_by_one(spark):
    rows = _made_up_extracts()
    df = spark.createDataFrame(rows, SCHEMA)
    appearances, _ = ward_history.ward_appearances(df)
    runs = sorted(r["run_ts"] for r in appearances.select("run_ts").distinct().collect())
    dim = spark.createDataFrame([], "ward_id bigint, datasource string, ward_no bigint, "
                                    "ward_name string, ward_capacity bigint, "
                                    "valid_from timestamp_ntz, valid_to timestamp_ntz, "
                                    "current_flag string")
    for run in runs:
        snapshot = appearances.filter(F.col("run_ts") == F.lit(run)).drop("run_ts")
        dim = scd2_apply(dim, snapshot, ["datasource", "ward_no"], "ward_capacity", run,
                         key="ward_id", name="ward_name")
    replayed = ward_history.ward_history(df)
    strip = ["datasource", "ward_no", "ward_name", "ward_capacity", "valid_from", "valid_to",
             "current_flag"]
    assert _collect(dim.select(*strip)) == _collect(replayed.select(*strip))


def test_history_checks_find_nothing_on_replayed_history(spark, small):
    df = spark.read.parquet(os.path.join(small, "ward_extracts.parquet"))
    assert ward_history.history_problems(ward_history.ward_history(df)).count() == 0


def test_history_checks_flag_broken_rules(spark):
    d = dt.datetime
    # Made-up broken history for the test: two open versions that overlap.
    rows = [(1, "NYR", 1, "A", 5, d(2020, 1, 1), None, "Y"),
            (2, "NYR", 1, "A", 6, d(2020, 2, 1), None, "Y"),
            (3, "NYR", 2, "B", 5, d(2020, 3, 1), d(2020, 2, 1), "N")]
    df = spark.createDataFrame(rows, "ward_id bigint, datasource string, ward_no bigint, "
                                     "ward_name string, ward_capacity bigint, "
                                     "valid_from timestamp_ntz, valid_to timestamp_ntz, "
                                     "current_flag string")
    found = {(r["ward_no"], r["problem"]) for r in ward_history.history_problems(df).collect()}
    assert found == {(1, "current_count"), (1, "overlap"), (2, "current_count"),
                     (2, "inverted")}


@pytest.mark.parametrize("job", [ward_history.changed_wards_per_run,
                                 ward_history.new_wards_per_run,
                                 ward_history.capacity_timeline])
def test_history_reports_are_consistent(spark, small, job):
    out = job(spark, small)
    assert out.count() > 0


@pytest.fixture(scope="module")
def extracts_and_history(spark, small):
    df = spark.read.parquet(os.path.join(small, "ward_extracts.parquet"))
    pdf = df.toPandas().astype(object).where(lambda x: x.notna(), None)
    return df, pdf, brute_force_history(pdf)


def _by_ward(history):
    wards: dict = {}
    for v in history:
        wards.setdefault((v[1], v[2]), []).append(v)
    for versions in wards.values():
        versions.sort(key=lambda v: v[5])
    return wards


def test_changed_and_new_wards_match_brute_force(spark, extracts_and_history):
    df, _, history = extracts_and_history
    changed, new = [], []
    for (ds, no), versions in _by_ward(history).items():
        first = versions[0]
        new.append((first[5], ds, no, first[3], first[4]))
        for prev, cur in zip(versions, versions[1:]):
            changed.append((cur[5], ds, no, prev[4], cur[4]))
    hist = ward_history.ward_history(df)
    assert _collect(ward_history.capacity_changes(hist)) == sorted(changed, key=repr)
    assert _collect(ward_history.first_versions(hist)) == sorted(new, key=repr)


def test_capacity_timeline_matches_brute_force(spark, extracts_and_history):
    df, pdf, history = extracts_and_history
    runs = sorted({pd.Timestamp(t).normalize().to_pydatetime() for t in pdf["extracted_at"]})
    sources = sorted(set(pdf["datasource"]))
    expected = []
    for run in runs:
        for ds in sources:
            open_caps = [v[4] for v in history if v[1] == ds and v[5] <= run
                         and (v[6] is None or run < v[6])]
            known = [c for c in open_caps if c is not None]
            expected.append((run, ds, len(open_caps), sum(known) if known else None))
    got = ward_history.capacity_after_runs(df, ward_history.ward_history(df))
    assert _collect(got) == sorted(expected, key=repr)


def test_capacity_as_of_matches_brute_force(spark, small, extracts_and_history):
    from starloom.plans.occupancy import mart
    df, _, history = extracts_and_history
    keyed = mart(spark, small).keyed
    wards = _by_ward(history)
    expected = []
    for r in keyed.select("stage_id", "datasource", "ward_no", "admission_date").collect():
        t = dt.datetime.combine(r["admission_date"], dt.time())
        hit = (None, None)
        for i, v in enumerate(wards.get((r["datasource"], r["ward_no"]), [])):
            starts = i == 0 or v[5] <= t
            if starts and (v[6] is None or t < v[6]):
                hit = (v[0], v[4])
        expected.append((r["stage_id"], r["datasource"], r["ward_no"], r["admission_date"], *hit))
    got = ward_history.capacity_as_of(keyed, ward_history.ward_history(df))
    assert _collect(got) == sorted(expected, key=repr)
