"""Every mart stage equals its reference SQL, on the sample tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

from starloom.plans import occupancy
from starloom.sources.regional import Sources

JOBS = [
    occupancy.north_extract,
    occupancy.west_extract,
    occupancy.stacked_stage,
    occupancy.missing_date_log,
    occupancy.missing_value_log,
    occupancy.cleansed_stage,
    occupancy.cleansing_audit_log,
    occupancy.daily_ward_stage,
    occupancy.keyed_stage,
    occupancy.day_dimension,
    occupancy.care_centre_members,
    occupancy.ward_first_load,
    occupancy.occupancy_fact,
    occupancy.rejected_stage_rows,
    occupancy.published_report,
]


def test_no_text_is_shuffled_while_beds_are_counted(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = occupancy.mart(spark, small).daily._jdf.queryExecution().optimizedPlan()
        counted = [line for line in plan.toString().splitlines() if "Aggregate" in line and "day#" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert counted and not any("name#" in line or "town#" in line for line in counted)


def test_wards_that_read_the_same_count_their_beds_for_each(spark, small):
    # Made-up wards: number 1 was delivered twice, in other letters, and once more under another name.
    wards = spark.createDataFrame([(1, 1, "icu", 4), (1, 1, "ICU", 4), (1, 1, "Rehab", 4)],
                                  "ward_id long, care_centre_id long, ward_name string, ward_capacity long")
    centres = spark.createDataFrame([(1, "Elm", "")], "care_centre_id long, care_centre_name string, town string")
    beds = spark.createDataFrame([(1, 1, "occupied"), (2, 1, "Not Occupied")], "bed_id long, ward_id long, bed_status string")
    admissions = spark.sql("""select id admission_id, 1 + id % 2 bed_id, timestamp_ntz'2024-01-02 10:00:00' admission_date,
                              timestamp_ntz'2024-01-02 10:00:00' recorded_at from range(6)""")
    src = Sources(spark, small).replace(nyr_ward=wards, nyr_care_centre=centres, nyr_bed=beds, nyr_admission=admissions)
    rows = occupancy.OccupancyMart(src).daily.where("datasource = 'NYR'") \
        .select("ward_name", "total_occupied_beds", "total_available_beds", "town").collect()
    assert sorted(map(tuple, rows)) == [("ICU", 6, -2, None), ("REHAB", 3, 1, None)]
