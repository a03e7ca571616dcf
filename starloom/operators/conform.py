"""Projection, tagging, predicate and in-flow update operators.

A stored table cannot be updated in place in Spark, so every "statement" here
returns the next state of the table as a new DataFrame.  Chained calls fuse
into one projection/filter stage under whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import blank_to_null


def tag_source(df: DataFrame, label: str, column: str = "datasource") -> DataFrame:
    """Add a constant lineage column naming the source system."""
    return df.withColumn(column, F.lit(label))


def blank_text_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Empty strings become NULL in the given (default: all string) columns."""
    names = columns if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: blank_to_null(c) for c in names})


def fill_sentinel(df: DataFrame, column: str, value) -> DataFrame:
    """Replace NULLs in ``column`` with a marker value (a literal or a Column)."""
    marker = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, F.coalesce(F.col(column), marker))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; rows where it is NULL survive."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def update_where(df: DataFrame, assignments: Mapping[str, Column],
                 predicate: Column | None = None) -> DataFrame:
    """Set columns on matching rows; every right-hand side sees the old row."""
    if predicate is None:
        return df.withColumns(dict(assignments))
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Map exact values to their conformed form; other values (and NULL) pass through."""
    expr = F.col(column)
    for old, new in mapping.items():
        expr = F.when(F.col(column) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(column, expr)


def union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name (duplicates kept)."""
    out = sources[0]
    for df in sources[1:]:
        out = out.unionByName(df)
    return out
