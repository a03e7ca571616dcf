"""Dense keys equal a brute-force numbering at any partition count."""

from __future__ import annotations

import pytest

from starloom.operators.keys import assign_keys


def _rows():
    # Made-up rows with NULLs, repeats and ties for the test.
    out = []
    for i in range(500):
        a = None if i % 37 == 0 else i % 11
        b = None if i % 53 == 0 else (i * 7) % 13
        out.append((a, b, f"r{i % 17}"))
    return out


@pytest.mark.parametrize("parts", [1, 3, 16, None])
def test_keys_match_sorted_order(spark, parts):
    rows = _rows()
    df = spark.createDataFrame(rows, "a int, b int, c string").repartition(5)
    keyed = assign_keys(df, "k", ["a", "b", "c"], num_partitions=parts).collect()

    def order(r):
        return tuple((v is None, v if v is not None else 0) for v in r)

    expected = sorted(rows, key=order)
    got = sorted(keyed, key=lambda r: r["k"])
    assert [r["k"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r["a"], r["b"], r["c"]) for r in got] == expected


def test_keys_start_after_existing(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    keyed = assign_keys(df, "k", ["v"], start=11).collect()
    assert sorted((r["v"], r["k"]) for r in keyed) == [(1, 11), (2, 12), (3, 13)]


def test_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "v int")
    assert assign_keys(df, "k", ["v"]).count() == 0


def test_numbered_rows_are_read_by_column(spark):
    df = spark.createDataFrame([(i % 7, "a long text " * 20) for i in range(100)], "v int, text string")
    keyed = assign_keys(df, "k", ["v"]).select("k")
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "__key_pos" in plan and "text" not in plan
