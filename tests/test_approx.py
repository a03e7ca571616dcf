"""Approximate answers stay within their stated error bounds of exact DuckDB answers."""

from __future__ import annotations

import math

import numpy as np

from starloom.plans import approximate, source_checks
from starloom.plans.approximate import rate_intervals
from starloom.plans.sql import reference_sql
from tests.compare import duck_rows

EXACT_DISTINCT = """
, beds AS (
    SELECT 'NYR' AS datasource, a.bed_id, CAST(a.admission_date AS TIMESTAMP) AS admission_date,
           upper(nullif(c.care_centre_name, '')) AS care_centre_name, upper(nullif(c.town, '')) AS town
    FROM nyr_admission a JOIN nyr_bed b ON a.bed_id = b.bed_id
    JOIN nyr_ward w ON b.ward_id = w.ward_id JOIN nyr_care_centre c ON w.care_centre_id = c.care_centre_id
    UNION ALL
    SELECT 'WYR', ba.bed_no, CAST(r.admission_day AS TIMESTAMP),
           upper(nullif(c.care_centre_name, '')), upper(nullif(c.town, ''))
    FROM wyr_bedassigned ba JOIN wyr_parsed r ON ba.reservation_id = r.reservation_id
    JOIN wyr_bed b ON ba.bed_no = b.bed_no JOIN wyr_ward w ON b.ward_no = w.ward_no
    JOIN wyr_care_centre c ON w.care_id = c.care_id
)
SELECT care_centre_name, town, CAST(year(admission_date) AS BIGINT), CAST(month(admission_date) AS INTEGER),
       count(DISTINCT (datasource, bed_id))
FROM beds WHERE admission_date IS NOT NULL
GROUP BY ALL
"""


def _stages_plus(tail: str) -> str:
    return reference_sql("north_extract").rsplit("SELECT * FROM nyr_extract", 1)[0].rstrip() + tail


def test_distinct_beds_within_bound(spark, small):
    got = {tuple(r[:4]): r[4] for r in
           approximate.approx_distinct_beds_per_centre_month(spark, small).collect()}
    _, exact = duck_rows(small, _stages_plus(EXACT_DISTINCT))
    want = {tuple(r[:4]): r[4] for r in exact}
    assert set(got) == set(want)
    misses = sum(1 for k, n in want.items() if abs(got[k] - n) > max(0.05 * n, 2))
    assert misses <= 0.01 * len(want)


def _within_rank(values: list, q: float, value, slack: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo, hi = max(1, math.floor(target - slack * n)), min(n, math.ceil(target + slack * n))
    return values[max(lo, 1) - 1] <= value <= values[hi - 1]


def test_ratio_quantiles_within_rank_bound(spark, small):
    got = approximate.approx_ratio_quantiles(spark, small).collect()
    _, daily = duck_rows(small, reference_sql("daily_ward_stage"))
    by_centre: dict = {}
    for r in daily:
        if r[5] is not None:
            by_centre.setdefault((r[9], r[10]), []).append(r[5])
    assert {(r["care_centre_name"], r["town"]) for r in got} == set(by_centre)
    for r in got:
        values = by_centre[(r["care_centre_name"], r["town"])]
        assert r["rows"] == len(values)
        assert _within_rank(values, 0.5, r["p50"], 0.01)
        assert _within_rank(values, 0.9, r["p90"], 0.01)


def test_recording_lag_quantiles_within_rank_bound(spark, small):
    got = approximate.approx_recording_lag_quantiles(spark, small).collect()
    _, lags = duck_rows(small, """
        SELECT year(admission_date), month(admission_date),
               epoch_us(recorded_at - admission_date) / 3600000000.0
        FROM nyr_admission
        WHERE admission_date IS NOT NULL AND admission_date >= TIMESTAMP '1900-01-01'""")
    groups: dict = {}
    for y, m, lag in lags:
        groups.setdefault((y, m), []).append(lag)
    assert {(r["the_year"], r["month_number"]) for r in got} == set(groups)
    for r in got:
        values = groups[(r["the_year"], r["month_number"])]
        assert r["rows"] == len(values)
        for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            assert _within_rank(values, q, r[name] - 1e-9, 0.01) or \
                _within_rank(values, q, r[name] + 1e-9, 0.01)


def test_frequent_beds_are_the_heavy_hitters(spark, small):
    got = {(r["datasource"], r["bed_id"]): r["admissions"]
           for r in source_checks.approx_frequent_beds(spark, small).collect()}
    _, counts = duck_rows(small, """
        SELECT 'NYR', bed_id, count(*) FROM nyr_admission WHERE bed_id IS NOT NULL GROUP BY bed_id
        UNION ALL
        SELECT 'WYR', bed_no, count(*) FROM wyr_bedassigned WHERE bed_no IS NOT NULL GROUP BY bed_no""")
    totals: dict = {}
    for ds, _, n in counts:
        totals[ds] = totals.get(ds, 0) + n
    for ds, bed, n in counts:
        share = n / totals[ds]
        if share > 0.01:
            assert abs(got[(ds, bed)] - n) <= 0.001 * totals[ds]
        if share < 0.009:
            assert (ds, bed) not in got


def test_rate_intervals_agree_with_plain_redraws(spark):
    draw = np.random.default_rng(1)
    groups = {"A": draw.integers(0, 9, 400), "B": np.full(50, 4), "C": draw.integers(0, 9, 29), "D": draw.integers(0, 3, 5000)}
    rows = [(name, None, 2024, int(n), 10 - int(n)) for name, some in groups.items() for n in some]
    rows += [("A", None, 2024, 3, None), ("A", None, 2024, 0, 0)]
    report = spark.createDataFrame(rows, "care_centre_name string, town string, the_year long, "
                                         "total_occupied_bed long, total_available_bed long")
    found = {r.care_centre_name: r for r in rate_intervals(report).collect()}
    assert {name: r.ward_days for name, r in found.items()} == {name: len(some) for name, some in groups.items()}
    for name in "AD":
        some = groups[name]
        means = 10 * draw.choice(some, (10000, len(some))).mean(axis=1)
        limits = np.quantile(means, [0.025, 0.975])
        assert np.allclose([found[name].rate_low, found[name].rate_high], limits, atol=0.05 * (limits[1] - limits[0]))
    assert found["B"].rate_low == found["B"].rate_high == found["B"].occupancy_rate == 40
    assert found["C"].rate_low is None and found["C"].rate_high is None
    assert sorted(rate_intervals(report.repartition(5)).collect(), key=str) == sorted(found.values(), key=str)
