"""Table sinks: stored stages, typed appends, views, partitioned, clustered and CSV copies.

Every writer targets a folder that the caller owns for this run (see
:func:`starloom.session.fresh_folder`) and returns the table read back from
storage, so later steps read the stored copy rather than recomputing it.
Nothing here deletes data: a new version is written to a new folder and a
name (a view) is switched to it only after the write has succeeded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.keys import assign_keys, sort_columns


def stage_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Store ``df`` as parquet table ``name`` under ``folder`` and read it back."""
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_typed(df: DataFrame, path: str, schema: T.StructType,
                 defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Append rows to a declared table, casting to its types and filling column defaults."""
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            value = F.col(field.name)
            if field.name in defaults:
                value = F.coalesce(value, defaults[field.name])
        else:
            value = defaults.get(field.name, F.lit(None))
        cols.append(value.cast(field.dataType).alias(field.name))
    df.select(*cols).write.mode("append").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under a replaceable session view name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_partitioned(df: DataFrame, folder: str, partition: str) -> DataFrame:
    """Store ``df`` partitioned by one column; read back with the original types and order.

    Rows are clustered by the partition column first, so each task writes
    files for few partition values.  Rebalancing splits a value with very many
    rows over several tasks.
    """
    df.hint("rebalance", partition).write.mode("overwrite").partitionBy(partition).parquet(folder)
    back = df.sparkSession.read.schema(df.schema).parquet(folder)
    return back.select(*df.columns)


YEAR_LIST = "year bigint, path string"


def publish_years(df: DataFrame, folder: str, year: str, years: Sequence[int],
                  earlier: str | None = None) -> str:
    """Store a new version of a table that differs from ``earlier`` in ``years`` only.

    ``df`` holds the rows of these years.  A version is a list of one folder
    per year; it names the earlier version's folders for all other years, and
    is written last, so readers see the earlier or the new version whole.
    Returns the version's place, for :func:`read_years`.
    """
    spark = df.sparkSession
    rows = df.withColumn("stored_year", F.col(year)).hint("rebalance", "stored_year")
    rows.write.partitionBy("stored_year").parquet(f"{folder}/years")
    kept = [] if earlier is None else [
        (r["year"], r["path"]) for r in spark.read.schema(YEAR_LIST).parquet(earlier).collect() if r["year"] not in years]
    held = {r[0] for r in df.select(year).distinct().collect()}
    listed = kept + [(y, f"{folder}/years/stored_year={y}") for y in sorted(held)]
    version = f"{folder}/version"
    spark.createDataFrame(listed, YEAR_LIST).coalesce(1).write.parquet(version)
    return version


def read_years(spark: SparkSession, version: str, schema: T.StructType) -> DataFrame:
    """The whole table of a version stored by :func:`publish_years`."""
    paths = [r["path"] for r in spark.read.schema(YEAR_LIST).parquet(version).orderBy("year").collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def cluster_sorted(df: DataFrame, folder: str, range_column: str, order: Sequence[str],
                   num_files: int | None = None) -> DataFrame:
    """Store ``df`` as files with disjoint ``range_column`` ranges, each sorted by ``order``.

    Range partitioning on ``range_column`` alone keeps every value in one file,
    so file-level min/max statistics exclude all but the files a range read
    needs; sorting inside each file by ``order`` also lets row groups be skipped.
    """
    ranged = (df.repartitionByRange(num_files, F.col(range_column)) if num_files
              else df.repartitionByRange(F.col(range_column)))
    ranged.sortWithinPartitions(*sort_columns(list(order))).write.mode("overwrite") \
        .parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cluster_interleaved(df: DataFrame, folder: str, columns: Sequence[str],
                        num_files: int | None = None, bits: int = 10) -> DataFrame:
    """Store ``df`` so that reads by any of ``columns``, alone or together, skip most files.

    The distinct values of each column are numbered in order and spread over
    ``2**bits`` cells.  Interleaving the bits of a row's cells gives its place
    on a curve (Z-order) along which the files are cut, so each file covers a
    narrow range of every column.
    """
    placed = df
    for i, column in enumerate(columns):
        values = assign_keys(df.select(F.col(column).alias(f"__value{i}")).distinct(), f"__cell{i}", [f"__value{i}"], start=0)
        cell = F.floor(F.col(f"__cell{i}") * 2 ** bits / max(values.count(), 1)).cast("long")
        placed = placed.join(values.withColumn(f"__cell{i}", cell), F.col(column).eqNullSafe(F.col(f"__value{i}")))
    place = F.lit(0).cast("long")
    for i in range(len(columns)):
        for bit in range(bits):
            one = F.shiftright(f"__cell{i}", bit).bitwiseAND(F.lit(1))
            place = place + F.shiftleft(one, bit * len(columns) + i)
    curve = [place, *[F.col(c).asc_nulls_last() for c in columns]]
    ranged = placed.repartitionByRange(num_files, *curve) if num_files else placed.repartitionByRange(*curve)
    ranged.sortWithinPartitions(*curve).select(*df.columns).write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write headed, RFC 4180 quoted CSV text and read it back typed as ``df``.

    NULL is an empty field; text with a comma, quote or line break is quoted,
    with quotes doubled.  An empty string also becomes an empty field, so it
    reads back as NULL.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, emptyValue="").csv(folder)
    return (df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS, multiLine="true")
            .csv(folder))
