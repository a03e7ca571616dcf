"""Small operators on made-up rows: merge, update, delete, recode, constraints, grid levels."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.functions import percent, round_to_integer
from starloom.operators.conform import delete_where, recode_values, update_where
from starloom.operators.dimensions import build_dimension, merge_rows
from starloom.operators.olap import hierarchy_grid
from starloom.operators.quality import check_constraints


def test_merge_updates_when_condition_holds_and_inserts_new_keys(spark):
    # Made-up rows for the test.
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (None, "n", 5)],
                                   "k int, name string, cap int")
    source = spark.createDataFrame([(1, "a", 11), (2, "b", 20), (3, "c", 30), (None, "n", 6)],
                                   "k int, name string, cap int")
    out = merge_rows(target, source, ["k"], update={"cap": F.col("s.cap")},
                     update_if=F.col("t.cap") != F.col("s.cap"))
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(
        [(1, "a", 11), (2, "b", 20), (3, "c", 30), (None, "n", 6)], key=repr)


def test_update_sees_the_old_row_and_delete_keeps_null_predicates(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "a int, b string")
    swapped = update_where(df, {"a": F.col("a") * 10, "b": F.col("a").cast("string")},
                           F.col("a") >= 2)
    assert sorted(map(tuple, swapped.collect())) == [(1, "x"), (20, "2"), (30, "3")]
    kept = delete_where(df, F.col("b") == "x")
    assert sorted(r["a"] for r in kept.collect()) == [2, 3]
    recoded = recode_values(df, "b", {"y": "z"})
    assert sorted(map(tuple, recoded.collect()), key=repr) == sorted(
        [(1, "x"), (2, None), (3, "z")], key=repr)


def test_percent_is_exact_half_up_and_integer_rounding_is_half_up(spark):
    df = spark.createDataFrame([(23, 160), (2, 3), (1, 8), (5, 0), (7, None), (101, 2)],
                               "p long, w long")
    got = [(r["r"], r["i"]) for r in df.select(
        percent("p", "w").alias("r"), round_to_integer(percent("p", "w")).alias("i")).collect()]
    as_text = [(None if r is None else str(r), i) for r, i in got]
    assert as_text == [("14.38", 14), ("66.67", 67), ("12.50", 13), (None, None), (None, None),
                       ("5050.00", 5050)]


def test_dimension_reload_keeps_keys_and_is_idempotent(spark):
    first = spark.createDataFrame([("A", "T1"), ("B", None)], "name string, town string")
    dim = build_dimension(first, ["name"], "id", null_safe=["town"])
    more = spark.createDataFrame([("A", "T1"), ("B", None), ("A", "T2"), ("C", None)],
                                 "name string, town string")
    reloaded = build_dimension(more, ["name"], "id", existing=dim, null_safe=["town"])
    rows = sorted(map(tuple, reloaded.collect()))
    assert rows == [(1, "A", "T1"), (2, "B", None), (3, "A", "T2"), (4, "C", None)]
    again = build_dimension(more, ["name"], "id", existing=reloaded, null_safe=["town"])
    assert sorted(map(tuple, again.collect())) == rows


def test_constraint_check_counts_each_rule(spark):
    df = spark.createDataFrame([(1, "abcd"), (1, None), (None, "ab")], "k int, s string")
    got = {(r["column_name"], r["rule"]): r["violations"]
           for r in check_constraints("t", df, "k", ["k", "s"], {"s": 3}).collect()}
    assert got == {("k", "primary_key"): 2, ("k", "not_null"): 1, ("s", "not_null"): 1,
                   ("s", "max_length"): 1}


def test_grid_levels_sum_to_the_same_total(spark):
    df = spark.createDataFrame([(2023, "JAN", "T", 3), (2023, "FEB", None, 4), (2024, "JAN", "U", 5)],
                               "y int, m string, town string, v int")
    grid = hierarchy_grid(df, [[], ["y"], ["y", "m"]], [[], ["town"]],
                          [F.sum("v").alias("total")], "tl", "pl")
    totals = grid.groupBy("tl", "pl").agg(F.sum("total").alias("t")).collect()
    assert len(totals) == 6 and {r["t"] for r in totals} == {12}
    nulls = grid.filter((F.col("pl") == 1) & F.col("town").isNull() & (F.col("tl") == 0)).collect()
    assert [r["total"] for r in nulls] == [4]
