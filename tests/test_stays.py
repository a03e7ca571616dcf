"""The bed census and effectiveness agree with plain DuckDB SQL over expanded days."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from starloom.plans import stays
from starloom.sources.regional import SOURCE_SCHEMAS, Sources

HELD = """
with stays as (
  select distinct 'NYR' ds, admission_id id, admission_date::date a, discharge_date::date d
  from nyr_stay join nyr_admission using (admission_id)
  where admission_date::date <> date '1111-01-01'),
beds as (
  select bed_id, care_centre_id c, upper(nullif(care_centre_name, '')) n, upper(nullif(town, '')) t
  from nyr_bed join nyr_ward using (ward_id) join nyr_care_centre using (care_centre_id)),
held as (select distinct s.*, b.* from stays s join nyr_admission m on m.admission_id = s.id
         join beds b on b.bed_id = m.bed_id where d is null or d >= a)
"""


@pytest.fixture(scope="module")
def db(data_root):
    con = duckdb.connect()
    for name in ["nyr_stay", "nyr_admission", "nyr_bed", "nyr_ward", "nyr_care_centre"]:
        con.execute(f"create view {name} as from '{data_root}/sf0.001/{name}.parquet'")
    return con


def test_census_counts_each_held_bed_once(spark, data_root, db):
    first, last = dt.date(2022, 1, 1), dt.date(2022, 3, 31)
    found = stays.bed_census(Sources(spark, f"{data_root}/sf0.001"), first, last).collect()
    assert all(0 <= r.occupied_beds <= r.beds for r in found)
    expected = db.execute(HELD + """
        select c, day::date, count(distinct bed_id) from held,
        range(timestamp '2022-01-01', timestamp '2022-04-01', interval 1 day) r(day)
        where a <= day and (d is null or day < d) group by all""").fetchall()
    north = [r for r in found if r.datasource == "NYR"]
    assert expected
    assert sorted(expected) == sorted((r.centre_id, r.census_day, r.occupied_beds)
                                      for r in north if r.occupied_beds)
    assert len(north) == 90 * len({r.centre_id for r in north})


def test_effectiveness_counts_a_stay_once_per_home(spark, data_root, db):
    src = Sources(spark, f"{data_root}/sf0.001")
    north = src.replace(wyr_stay=src["wyr_stay"].limit(0))
    report = stays.mart(spark, f"{data_root}/sf0.001").report_rows
    found = stays.effectiveness(report, north).collect()
    expected = db.execute(HELD + """
        select n, t, year(a), count(*), median(d - a) from
        (select distinct ds, id, a, d, n, t from held where d is not null and n is not null)
        group by all""").fetchall()
    assert expected
    assert set(expected) == {(r.care_centre_name, r.town, r.the_year, r.completed_stays,
                              r.median_recovery_days) for r in found if r.completed_stays}
    assert len(found) == len({(r.care_centre_name, r.town, r.the_year) for r in found})


def test_care_record_lists_stays_and_wards_in_order(spark):
    """Made-up residents: one with two wards in a stay, one without a known ward."""
    day = dt.datetime
    tables = {
        "nyr_care_centre": [(1, "Elm House", "York")], "nyr_ward": [(5, 1, "icu", 9), (6, 99, "", 9)],
        "nyr_bed": [(50, 5, None), (60, 6, None), (70, 7, None)],
        "nyr_admission": [(1, 60, day(2024, 1, 5, 9), day(2024, 1, 5)), (2, 50, day(2023, 1, 5), day(2024, 1, 5)),
                          (2, 50, day(2023, 1, 5), day(2024, 1, 5)), (3, 70, day(2024, 1, 5), day(2024, 1, 5)),
                          (4, 50, day(2024, 5, 5), day(2024, 1, 5)), (5, 50, None, day(2024, 1, 5))],
        "nyr_stay": [(1, 8, None), (2, 8, day(2023, 2, 1)), (2, 8, day(2023, 2, 1)), (3, 9, day(2024, 1, 5)),
                     (4, 9, day(2024, 5, 4)), (5, 9, None), (77, 9, None)],
        "wyr_care_centre": [(1, "Oak", None)], "wyr_ward": [(5, 1, "Rehab", 9), (4, 1, "b", 9)],
        "wyr_bed": [(1, 5, None), (2, 5, None), (3, 4, None)], "wyr_reservation": [(1, " 13-02-2024", day(2024, 1, 1))],
        "wyr_bedassigned": [(1, 1), (1, 2), (1, 3), (1, None)], "wyr_stay": [(1, 8, None)],
    }
    src = Sources(spark, None, {n: spark.createDataFrame(rows, SOURCE_SCHEMAS[n]) for n, rows in tables.items()})
    found = {(r.datasource, r.resident_no): (r.stays, r.in_care, [tuple(e) for e in r.record])
             for r in stays.care_records(src).collect()}
    assert found == {
        ("NYR", 8): (2, True, [(2, dt.date(2023, 1, 5), dt.date(2023, 2, 1), 5, "ICU", "ELM HOUSE"),
                               (1, dt.date(2024, 1, 5), None, 6, None, None)]),
        ("NYR", 9): (1, False, [(3, dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None)]),
        ("WYR", 8): (1, True, [(1, dt.date(2024, 2, 13), None, 4, "B", "OAK"), (1, dt.date(2024, 2, 13), None, 5, "REHAB", "OAK")])}
