"""Dense, repeatable surrogate keys (the sequence ``NEXTVAL`` of a warehouse load).

A global ``row_number()`` over an ordered window moves every row into one task,
and ``monotonically_increasing_id`` leaves gaps that depend on the layout.
:func:`assign_keys` gives keys ``start, start+1, ...`` in a total order while
every step stays distributed:

1. range-partition the rows on the ordering and sort inside each partition;
2. record each row's partition and position, and pin that layout in a stored
   table (range bounds are sampled, so recomputing could move rows between
   partitions; a lost executor's rows are read again instead of recomputing
   the whole load, and later steps read only the columns they use);
3. count rows per partition -- a table with one row per partition, so its size
   is bounded by the partition count, not by the data -- turn the counts into
   running offsets and broadcast them back.

Rows that tie on the ordering may swap keys between runs, so callers order by a
total key, or by every column when tied rows are identical.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import fresh_folder

_PID = "__key_pid"
_POS = "__key_pos"
_TIE = "__key_tie"


def sort_columns(order_by: list[str | Column]) -> list[Column]:
    """Ascending with NULLs last for names; Columns are taken as given."""
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def pin_ranges(df: DataFrame, order_by: list[str | Column],
               num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` on ``order_by``, tag partition and position, and store it.

    The input position breaks ties, so many rows with equal order values are
    split over several partitions.
    """
    cols = [*sort_columns(order_by), F.col(_TIE)]
    df = df.withColumn(_TIE, F.monotonically_increasing_id())
    ranged = (df.repartitionByRange(num_partitions, *cols) if num_partitions
              else df.repartitionByRange(*cols))
    tagged = (ranged.sortWithinPartitions(*cols).drop(_TIE)
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()))
    folder = fresh_folder(df.sparkSession, "pinned-ranges")
    tagged.write.parquet(folder)
    return df.sparkSession.read.schema(tagged.schema).parquet(folder)


def assign_keys(df: DataFrame, name: str, order_by: list[str | Column], start: int | Column = 1,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    ``start`` may be a literal or a one-value Column expression such as the
    highest existing key plus one (see :func:`next_key_after`).  The key column
    comes first; the other columns keep their order.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    pinned = pin_ranges(df, order_by, num_partitions)
    per_partition = pinned.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_partition.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    keyed = pinned.join(F.broadcast(offsets), _PID, "inner").withColumn(
        name, (start_col + F.coalesce(F.col("__offset"), F.lit(0)) + local).cast("long"))
    return keyed.select(name, *[c for c in df.columns if c != name])


def next_key_after(existing: DataFrame, key: str) -> int:
    """One past the highest ``key`` in ``existing`` (1 for an empty table)."""
    row = existing.agg(F.max(key).alias("m")).first()
    return int(row["m"] or 0) + 1
