"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.session import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    The copy cuts the lineage: after the loss of an executor, later steps read
    the stored rows again instead of repeating the work behind them.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
