"""The recurring refresh keeps keys and history, and a repeated refresh changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.facts import load_fact, merge_changed_facts
from starloom.plans import load
from starloom.plans.occupancy import OccupancyMart
from starloom.plans.ward_history import history_problems, ward_history
from starloom.session import fresh_folder
from starloom.sources.regional import SOURCE_SCHEMAS, Sources

SINCE = dt.date(2024, 7, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def refreshed(spark, small):
    sources = Sources(spark, small)
    folder = fresh_folder(spark, "refresh-test")
    kept = load.load_with_history(load.recorded_before(sources, SINCE), f"{folder}/kept")
    nxt = load.refresh(kept, sources, SINCE)
    stored = load.MartTables(
        time_dim=load.stage_table(nxt.time_dim, f"{folder}/next", "t"),
        centre_dim=load.stage_table(nxt.centre_dim, f"{folder}/next", "c"),
        ward_dim=load.stage_table(nxt.ward_dim, f"{folder}/next", "w"),
        fact=load.stage_table(nxt.fact, f"{folder}/next", "f"))
    return sources, kept, stored


def test_facts_before_since_are_kept(refreshed):
    _, kept, nxt = refreshed
    before_kept = load.fact_grain(kept.fact, kept.time_dim, kept.ward_dim).filter(
        F.col("admission_date") < F.lit(SINCE.isoformat()).cast("date"))
    before_next = load.fact_grain(nxt.fact, nxt.time_dim, nxt.ward_dim).filter(
        F.col("admission_date") < F.lit(SINCE.isoformat()).cast("date"))
    cols = ["report_id", "admission_date", "datasource", "ward_no", "total_occupied_bed",
            "total_available_bed", "bed_to_ward_ratio"]
    assert _rows(before_kept.select(*cols)) == _rows(before_next.select(*cols))


def test_keys_are_kept_and_unique(refreshed):
    _, kept, nxt = refreshed
    for old, new, key in [(kept.time_dim, nxt.time_dim, "time_id"),
                          (kept.centre_dim, nxt.centre_dim, "care_centre_id"),
                          (kept.ward_dim.select("ward_id", "datasource", "ward_no", "valid_from"),
                           nxt.ward_dim.select("ward_id", "datasource", "ward_no", "valid_from"),
                           "ward_id")]:
        assert old.exceptAll(new).count() == 0
        assert new.count() == new.select(key).distinct().count()
    assert nxt.fact.count() == nxt.fact.select("report_id").distinct().count()


def test_fact_keys_resolve_and_history_is_valid(refreshed):
    _, _, nxt = refreshed
    assert nxt.report.count() == nxt.fact.count()
    assert history_problems(nxt.ward_dim).count() == 0


def test_ward_history_equals_a_replay_of_all_runs(refreshed):
    sources, kept, nxt = refreshed
    assert _rows(nxt.ward_dim) == _rows(ward_history(sources["ward_extracts"]))
    closed = F.col("current_flag") == "N"
    assert nxt.ward_dim.where(closed).count() > kept.ward_dim.where(closed).count()


def test_only_facts_before_since_are_stale(refreshed):
    sources, _, nxt = refreshed
    stale = load.stale_facts(nxt, sources).collect()
    assert stale
    assert all(row.admission_date < SINCE for row in stale)


def test_repeated_refresh_changes_nothing(refreshed):
    sources, _, nxt = refreshed
    again = load.refresh(nxt, sources, SINCE)
    assert _rows(again.fact) == _rows(nxt.fact)
    assert _rows(again.ward_dim) == _rows(nxt.ward_dim)
    assert _rows(again.centre_dim) == _rows(nxt.centre_dim)
    assert _rows(again.time_dim) == _rows(nxt.time_dim)


CUTOFF = dt.date(2024, 6, 1)


@pytest.fixture(scope="module")
def caught_up(spark, small):
    sources, folder = Sources(spark, small), fresh_folder(spark, "catch-up-test")
    kept = load.load_with_history(load.recorded_before(sources, CUTOFF), f"{folder}/kept")
    first = load.publish_changed_years(kept, load.fact_grain(kept.fact, kept.time_dim, kept.ward_dim), f"{folder}/r1")
    mart, facts = load.catch_up(kept, sources, CUTOFF, f"{folder}/next")
    return sources, folder, kept, first, mart, facts


def test_catching_up_equals_a_full_rebuild(caught_up):
    sources, _, kept, _, mart, facts = caught_up
    assert load.stale_facts(mart, sources).count() == 0
    assert facts.count() == facts.select(*load.FACT_GRAIN).distinct().count() == facts.select("report_id").distinct().count()
    changes = {r["change"]: r["count"] for r in facts.groupBy("change").count().collect()}
    assert set(changes) == {"added", "changed", "kept"} and changes["kept"] > changes["changed"]
    assert facts.where("change <> 'kept'").where(F.col("admission_date") < F.lit(CUTOFF)).count() > 0
    assert _rows(mart.ward_dim) == _rows(ward_history(sources["ward_extracts"]))
    ids = kept.fact.select("report_id").join(facts.where("change = 'added'"), "report_id")
    assert ids.count() == 0
    assert mart.report.count() == facts.count()


def test_catching_up_again_keeps_every_fact_and_year(spark, caught_up):
    sources, folder, _, first, mart, facts = caught_up
    again, same = load.catch_up(mart, sources, CUTOFF, f"{folder}/again")
    assert same.where("change <> 'kept'").count() == 0
    assert _rows(again.fact) == _rows(mart.fact)
    versions = [first, load.publish_changed_years(mart, facts, f"{folder}/r2", first)]
    versions.append(load.publish_changed_years(again, same, f"{folder}/r3", versions[1]))
    years = [{r.year: r.path for r in spark.read.parquet(v).collect()} for v in versions]
    assert years[2] == years[1]
    touched = {r[0] for r in facts.where("change <> 'kept'").select(F.year("admission_date")).distinct().collect()}
    assert {year for year in years[1] if years[1][year] != years[0].get(year)} == touched
    assert _rows(spark.table("bed_occupancy_report_v")) == _rows(mart.report)


@pytest.fixture
def odd_sources(spark):
    # Made-up rows: bed 1 comes twice, and some days, times and names are missing.
    old, new = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 2)
    day = [dt.datetime(2024, 1, n, 9) for n in range(1, 6)]
    tables = {
        "nyr_admission": [(1, 1, day[0], old), (2, 1, day[0], new), (2, 1, day[0], new), (3, 1, day[1], old), (4, 1, None, new),
                          (5, 1, day[2], None), (6, None, day[3], new), (7, 2, day[3], old), (8, 3, day[4], new)],
        "nyr_bed": [(1, 10, "Occupied"), (2, 20, "occupied"), (3, 10, None)],
        "nyr_ward": [(10, 1, "A", 4), (20, 1, None, 2)], "nyr_care_centre": [(1, "Home", None)],
        "wyr_reservation": [(1, "01-02-2024", old), (2, "2024-01-03", new), (3, "unclear", new)],
        "wyr_bedassigned": [(1, 5), (2, 5), (3, 5)], "wyr_bed": [(5, 10, "OCCUPIED")],
        "wyr_ward": [(10, 7, "B", None)], "wyr_care_centre": [(7, "Home", "Town")]}
    return Sources(spark, tables={name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in tables.items()})


def test_touched_days_are_found_while_counting(spark, odd_sources):
    opened = spark.createDataFrame([("NYR", 20)], "datasource string, ward_no long")
    touched = load.touched_ward_days(odd_sources, opened, CUTOFF)
    assert _rows(touched.select("datasource", "ward_no", F.dayofmonth("admission_date"), "total_occupied_beds")) == [
        ("NYR", 10, 1, 3), ("NYR", 10, 5, 0), ("NYR", 20, 4, 1), ("WYR", 10, 3, 1)]
    physical = touched._jdf.queryExecution().executedPlan().toString()
    assert physical.count("[admission_id#") == 1, "admissions are read once"


def test_error_logs_read_only_incomplete_rows(spark, odd_sources):
    nothing = odd_sources.replace(nyr_admission=odd_sources["nyr_admission"].limit(0), wyr_bedassigned=odd_sources["wyr_bedassigned"].limit(0))
    for sources, staged, incomplete in [(odd_sources, 11, 6), (nothing, 0, 0)]:
        plain, stored = OccupancyMart(sources), OccupancyMart(sources)
        stored.store_stage(fresh_folder(spark, "stage-test"))
        assert (stored.stacked.count(), stored.incomplete.count()) == (staged, incomplete)
        assert stored.audited == plain.audited
        assert _rows(stored.date_errors) == _rows(plain.date_errors)
        assert _rows(stored.other_errors) == _rows(plain.other_errors)


def test_change_log_of_missing_and_repeated_keys(spark):
    old = spark.createDataFrame([(None, 1), (5, 2), (5, 3), (6, None)], "id long, n long")
    new = spark.createDataFrame([(None, 1), (5, 2), (6, None)], "id long, n long")
    assert _rows(load.change_log("t", old, new, "id")) == sorted([
        ("t", None, "removed", None, None, None), ("t", None, "added", None, None, None), ("t", 5, "changed", "n", "3", "2")], key=repr)


def test_facts_without_a_key_are_not_numbered(spark):
    stage = spark.createDataFrame([("a", 3), ("a", 3), (None, 4), ("c", None)], "name string, n long")
    members = spark.createDataFrame([("a", 7), ("c", 9)], "name string, id long")
    found = [load_fact(stage, [(members, ["name"], [], "id", "fk")], {"total": F.col("n")}, key, ["name"]) for key in (None, "k")]
    assert _rows(found[0][0]) == _rows(found[1][0].drop("k")) == sorted([(7, 3), (7, 3), (9, None)], key=repr)
    assert _rows(found[0][1]) == _rows(found[1][1]) == [(None, 4)]


def test_changed_facts_keep_their_keys(spark):
    kept = spark.createDataFrame([(1, 1, 5, None), (2, 2, None, 7), (3, 3, 1, 1), (4, None, 1, 1)], "id long, day long, n long, free long")
    new = spark.createDataFrame([(1, 5, 9), (2, 0, None), (6, 2, 2), (5, None, 3), (None, 8, 8)], "day long, n long, free long")
    assert _rows(merge_changed_facts(kept, new, ["day"], "id", "n")) == [
        (1, 1, 5, 9, "kept"), (2, 2, 0, None, "changed"), (3, 3, 1, 1, "kept"), (4, None, 1, 1, "kept"),
        (5, 5, None, 3, "added"), (6, 6, 2, 2, "added"), (7, None, 8, 8, "added")]


def test_only_years_with_changes_are_rewritten(spark):
    folder = fresh_folder(spark, "years-test")
    rows = spark.createDataFrame([(1, 2020), (2, 2021), (3, 2022)], "id long, y long")
    first = load.publish_years(rows, f"{folder}/a", "y", [2020, 2021, 2022])
    second = load.publish_years(rows.where("y = 2021").withColumn("id", F.lit(9).cast("long")), f"{folder}/b", "y", [2021, 2022], first)
    assert _rows(load.read_years(spark, first, rows.schema)) == [(1, 2020), (2, 2021), (3, 2022)]
    assert _rows(load.read_years(spark, second, rows.schema)) == [(1, 2020), (9, 2021)]


def test_change_log_names_old_and_new_values(spark, caught_up):
    schema = "id long, name string, at timestamp_ntz, n long"
    old = spark.createDataFrame([(1, "a", dt.datetime(2024, 1, 2), 5), (2, None, None, None), (3, "c", None, 1)], schema)
    new = spark.createDataFrame([(1, "A", dt.datetime(2024, 1, 2, 3), 5), (2, None, None, 0), (4, None, None, None)], schema)
    assert _rows(load.change_log("t", old, new, "id")) == sorted([
        ("t", 1, "changed", "name", "a", "A"), ("t", 1, "changed", "at", "2024-01-02 00:00:00", "2024-01-02 03:00:00"),
        ("t", 2, "changed", "n", None, "0"), ("t", 3, "removed", None, None, None), ("t", 4, "added", None, None, None)], key=repr)
    plan = load.change_log("t", old, new, "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "array(" not in plan[plan.index("Join FullOuter"):], "rows are joined before they become texts"
    kept, mart = caught_up[2], caught_up[4]
    assert load.mart_changes(mart, mart).count() == 0
    found = load.mart_changes(kept, mart)
    assert found.where("change = 'removed'").count() == 0
    assert {r.table_name for r in found.select("table_name").distinct().collect()} >= {"ward_dimension", "bed_occupancy_fact"}
