"""Data-quality operators: quarantine and error logs, audit trails, constraint checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import load_timestamp
from starloom.operators.conform import union_sources
from starloom.operators.keys import assign_keys


def quarantine_rows(df: DataFrame, predicate: Column, columns: Sequence[str | Column],
                    key: str, order_by: Sequence[str]) -> DataFrame:
    """Copy rows matching ``predicate`` to a numbered error log (the caller removes them)."""
    logged = df.filter(F.coalesce(predicate, F.lit(False))).select(*columns)
    return assign_keys(logged, key, list(order_by))


def any_null(columns: Sequence[str]) -> Column:
    """True when any of the columns is NULL."""
    out = F.lit(False)
    for c in columns:
        out = out | F.col(c).isNull()
    return out


def audit_nulls(df: DataFrame, required: Sequence[str], columns: Sequence[str], key: str,
                order_by: Sequence[str]) -> DataFrame:
    """Numbered log of rows missing any required value; the rows stay in the flow."""
    return quarantine_rows(df, any_null(required), columns, key, order_by)


AUDIT_COLUMNS = ("issue_id", "table_name", "data_error_code", "issue_desc", "issue_date",
                 "issue_status", "status_update_date")


def audit_log(spark: SparkSession, matched_counts: Sequence[int], run_ts: dt.datetime,
              table_name: str, issue_desc: str = "Quality checks", issue_status: str = "completed",
              error_code: int = 0, start: int = 1) -> DataFrame:
    """One audit row per row matched by each logged update, numbered ``start..``.

    The rows carry only constants, so they are generated by a distributed range
    of the total size rather than by touching the updated rows again.
    """
    total = int(sum(matched_counts))
    ts = load_timestamp(run_ts)
    return spark.range(start, start + total).select(
        F.col("id").alias("issue_id"),
        F.lit(table_name).alias("table_name"),
        F.lit(error_code).cast("long").alias("data_error_code"),
        F.lit(issue_desc).alias("issue_desc"),
        ts.alias("issue_date"),
        F.lit(issue_status).alias("issue_status"),
        ts.alias("status_update_date"),
    )


def stage_counts(stages: Mapping[str, DataFrame], name: str = "stage",
                 count: str = "row_count") -> DataFrame:
    """Row count of each named stage, as one small table."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias(count)).select(
        F.lit(stage).alias(name), count) for stage, df in stages.items()]
    return union_sources(parts)


def _violation(table: str, column: str, rule: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                          F.lit(rule).alias("rule"), F.col("violations").cast("long"))


def primary_key_violations(table: str, df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL key value occurs more than once (all copies counted)."""
    counted = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .filter("n > 1").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")))
    return _violation(table, key, "primary_key", counted)


def check_constraints(table: str, df: DataFrame, primary_key: str | None = None,
                      not_null: Sequence[str] = (), max_length: Mapping[str, int] | None = None
                      ) -> DataFrame:
    """Violations of key, NOT NULL and length constraints, one row per (column, rule).

    NOT NULL and length checks share one aggregation pass; the key check is a
    grouped count.  Rules with no offending row are dropped.
    """
    parts = []
    if primary_key:
        parts.append(primary_key_violations(table, df, primary_key))
    checks = [(c, "not_null", F.count_if(F.col(c).isNull())) for c in not_null]
    checks += [(c, "max_length", F.count_if(F.char_length(F.col(c)) > n))
               for c, n in (max_length or {}).items()]
    if checks:
        agg = df.agg(*[e.cast("long").alias(f"c{i}") for i, (_, _, e) in enumerate(checks)])
        stack = ", ".join(f"'{c}', '{rule}', c{i}" for i, (c, rule, _) in enumerate(checks))
        parts.append(agg.selectExpr(
            f"'{table}' as table_name",
            f"stack({len(checks)}, {stack}) as (column_name, rule, violations)"))
    out = union_sources(parts)
    return out.filter(F.col("violations") > 0)


def check_foreign_keys(fact: DataFrame, key: str, references: Mapping[str, tuple[DataFrame, str]]
                       ) -> DataFrame:
    """Fact rows whose non-NULL foreign key names no member of its dimension."""
    parts = []
    for column, (dim, dim_key) in references.items():
        members = dim.select(F.col(dim_key).alias("__member")).distinct()
        orphans = (fact.filter(F.col(column).isNotNull())
                   .join(members, F.col(column) == F.col("__member"), "left_anti"))
        parts.append(orphans.select(key, F.lit(column).alias("column_name"),
                                    F.col(column).cast("long").alias("orphan_value")))
    return union_sources(parts)


def profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, blank text and exact distinct values of every column of one table.

    One aggregation pass computes rows, NULLs and blanks.  Distinct counts use a
    single shuffle for all columns: every value is unpivoted to a (column,
    text) pair, pairs are de-duplicated (map-side first) and counted per column.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if c in text:
            aggs.append(F.count_if(F.col(c).rlike(r"^\s*$")).alias(f"b{i}"))
    basic = df.agg(*aggs)
    per_column = [basic.select(
        F.lit(c).alias("column_name"),
        F.col("__rows").cast("long").alias("row_count"),
        F.col(f"n{i}").cast("long").alias("null_count"),
        (F.col(f"b{i}").cast("long") if c in text else F.lit(None).cast("long")).alias("blank_count"))
        for i, c in enumerate(df.columns)]
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        for c in df.columns])).alias("cv")).select("cv.column_name", "cv.v")
    distinct = (values.filter(F.col("v").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("distinct_count")))
    return (union_sources(per_column).join(distinct, "column_name", "left")
            .select(F.lit(table).alias("table_name"), "column_name", "row_count", "null_count",
                    "blank_count", F.coalesce("distinct_count", F.lit(0)).cast("long")
                    .alias("distinct_count")))


def repeated_rows(table: str, df: DataFrame, id_column: str | None) -> DataFrame:
    """Exact copies in one table: all rows, distinct rows (NULLs equal), repeats, repeated ids."""
    total = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    distinct = df.distinct().agg(F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    if id_column:
        ids = (df.groupBy(id_column).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
               .agg(F.count(F.lit(1)).cast("long").alias("repeated_ids")))
    else:
        ids = df.sparkSession.range(1).select(F.lit(None).cast("long").alias("repeated_ids"))
    return (total.crossJoin(distinct).crossJoin(ids)
            .select(F.lit(table).alias("table_name"), "row_count", "distinct_rows",
                    (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                    "repeated_ids"))


def id_violations(table: str, df: DataFrame, id_column: str) -> DataFrame:
    """NULL ids and rows whose id occurs more than once."""
    nulls = df.agg(F.count_if(F.col(id_column).isNull()).cast("long").alias("violations"))
    repeated = primary_key_violations(table, df, id_column).select("violations")
    return union_sources([
        _violation(table, id_column, "null_id", nulls),
        _violation(table, id_column, "repeated_id", repeated),
    ])


def missing_parents(table: str, df: DataFrame, column: str, parent: DataFrame,
                    parent_key: str) -> DataFrame:
    """Non-NULL references in ``column`` with no row in ``parent``.

    References are counted per value first (map-side), so a value held by a
    third of the rows reaches the anti join as one row per task.
    """
    keys = parent.select(F.col(parent_key).alias("__parent")).distinct()
    per_value = (df.filter(F.col(column).isNotNull()).groupBy(column)
                 .agg(F.count(F.lit(1)).alias("__n")))
    orphans = (per_value.join(keys, F.col(column) == F.col("__parent"), "left_anti")
               .agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("violations")))
    return _violation(table, column, "missing_parent", orphans)


def as_plain_text(column: str, kind: T.DataType) -> Column:
    """A value as text: numbers in plain digits, timestamps to the second."""
    if isinstance(kind, T.TimestampNTZType | T.TimestampType):
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss")
    return F.col(column).cast("string")


def change_log(table: str, before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """What was added, changed or removed between two versions of a table keyed by ``key``.

    One row per changed value, with the old and the new one as text, and one row
    per key that only one version has.  NULL equals NULL.  Rows are joined with
    their own types, which take less room than texts.
    """
    values = [c for c in after.columns if c != key]

    def version(df: DataFrame, side: str) -> DataFrame:
        return df.select(key, F.lit(True).alias(f"in_{side}"), *[F.col(c).alias(f"{side}_{c}") for c in values])

    def texts(df: DataFrame, side: str) -> Column:
        found = [as_plain_text(f"{side}_{c}", df.schema[c].dataType) for c in values]
        return F.when(F.col(f"in_{side}"), F.array(*found)).alias(side)

    joined = version(before, "old").join(version(after, "new"), key, "full_outer") \
        .select(key, texts(before, "old"), texts(after, "new")).where("not (old <=> new)")
    names = F.array(*map(F.lit, values))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    whole_row = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("old"),
                                 F.lit(None).cast("string").alias("new")))
    changed = F.filter(F.arrays_zip(names.alias("name"), F.col("old"), F.col("new")),
                       lambda v: ~v["old"].eqNullSafe(v["new"]))
    return joined.select(
        F.lit(table).alias("table_name"), F.col(key).alias("record_key"),
        F.when(both, "changed").when(F.col("old").isNull(), "added").otherwise("removed").alias("change"),
        F.explode(F.when(both, changed).otherwise(whole_row)).alias("v")) \
        .select("table_name", "record_key", "change", F.col("v.name").alias("column_name"),
                F.col("v.old").alias("old_value"), F.col("v.new").alias("new_value"))
