"""Structured Streaming jobs over arriving admissions and reservations.

Every query checkpoints its progress (offsets, and state where it keeps any)
under a folder the caller owns, and writes through ``foreachBatch`` into a
folder per micro-batch id, overwriting that folder.  A restart replays the
last uncommitted batch with the same id and the same rows, so it overwrites
rather than duplicates: every row is counted exactly once.

* :func:`start_daily_admissions` counts each batch's on-time rows per day.  A
  row is on time by its own recording date, so the order in which files arrive
  does not matter.  Readers add the partial counts; a day is appended to the
  final sink once, after its last row can have arrived.
* :func:`start_ward_occupancy` cleanses and joins each batch to the (static)
  bed, ward and centre tables, sends rows without a usable day to a side
  output and writes per-batch partial counts per day and ward; readers add
  the partials.  No state is kept between batches.
* :func:`start_reservation_quarantine` parses reservation dates and writes
  unreadable or missing ones to a quarantine sink beside the main sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.occupancy import (
    DAILY_COLUMNS,
    DAILY_KEYS,
    OCCUPIED,
    STAGE_COLUMNS,
    TEXT_COLUMNS,
    cleanse,
    missing_day,
    nyr_beds,
)
from starloom.functions import month_abbrev, percent, year_number
from starloom.operators.conform import blank_text_to_null, tag_source
from starloom.plans.source_checks import parse_outcomes
from starloom.session import fresh_folder
from starloom.sources.regional import SOURCE_SCHEMAS, Sources, table_path

# Rows recorded later than this many days after their admission day's midnight are late.
ON_TIME_DAYS = 8
BATCH_COLUMN = "batch_id"


def read_stream(spark: SparkSession, location: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """A source table read as a stream of arriving files, with its declared schema.

    The table may be one file or a folder of files.  ``files_per_batch`` limits
    a batch; by default it takes all files that have arrived.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may name a file as well as a folder.
    path = table_path(location, table)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def on_time(df: DataFrame, days: int = ON_TIME_DAYS) -> DataFrame:
    """Rows with a day, recorded no later than that day's midnight plus ``days``."""
    return df.filter(F.col("admission_date").isNotNull()
                     & (F.col("recorded_at") <= recording_deadline(days)))


def recording_deadline(days: int = ON_TIME_DAYS):
    """The admission day's midnight plus ``days``: the last on-time recording instant."""
    return F.to_date("admission_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(days))


def _batch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}")
    return write


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Everything written by a batch-folder sink, with the batch id as a column."""
    # An empty batch, so that a stream without any file has a sink to read.
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{BATCH_COLUMN}=-1")
    return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(folder)


DAY_COUNTS = "admission_day date, admissions bigint"
DAY_PARTS = f"{DAY_COUNTS}, newest timestamp_ntz"


def start_daily_admissions(spark: SparkSession, location: str, sink: str, checkpoint: str,
                           available_now: bool = True,
                           files_per_batch: int | None = None) -> StreamingQuery:
    """On-time North admissions of each batch, counted per day."""
    days = on_time(read_stream(spark, location, "nyr_admission", files_per_batch)) \
        .select(F.to_date("admission_date").alias("admission_day"), "recorded_at")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("admission_day").agg(F.count(F.lit(1)).alias("admissions"),
                                           F.max("recorded_at").alias("newest")) \
            .write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")

    writer = days.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def day_totals(spark: SparkSession, sink: str) -> DataFrame:
    """All on-time rows so far, counted per day."""
    return read_batches(spark, sink, DAY_PARTS).groupBy("admission_day") \
        .agg(F.sum("admissions").cast("long").alias("admissions"))


def first_open_day(spark: SparkSession, sink: str) -> dt.date | None:
    """The first day that rows recorded from now on may still belong to."""
    newest = read_batches(spark, sink, DAY_PARTS).agg(F.max("newest")).first()[0]
    return None if newest is None else newest.date() - dt.timedelta(days=ON_TIME_DAYS)


def append_finished_days(spark: SparkSession, sink: str, finished: str,
                         before: dt.date | None = None) -> DataFrame:
    """Append the days before ``before`` (default: all) that ``finished`` lacks; return all of it.

    Call it once no more rows of those days can arrive: after a bounded replay,
    or with :func:`first_open_day`.  A day that was appended is never revised.
    """
    counts = day_totals(spark, sink)
    if before:
        counts = counts.where(F.col("admission_day") < F.lit(before))
    spark.createDataFrame([], DAY_COUNTS).write.mode("append").parquet(finished)
    known = spark.read.schema(DAY_COUNTS).parquet(finished)
    counts.join(known.select("admission_day"), "admission_day", "left_anti") \
        .write.mode("append").parquet(finished)
    return spark.read.schema(DAY_COUNTS).parquet(finished)


def rows_after_finish(spark: SparkSession, sink: str, finished: str) -> DataFrame:
    """Final days with the number of on-time rows whose files came too late to be counted."""
    final = spark.read.schema(DAY_COUNTS).parquet(finished).withColumnRenamed("admissions", "counted")
    return day_totals(spark, sink).join(final, "admission_day").where("admissions > counted") \
        .select("admission_day", (F.col("admissions") - F.col("counted")).alias("missed"))


def start_ward_occupancy(spark: SparkSession, location: str, sink: str, errors: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Arriving North admissions joined, cleansed and counted per day and ward."""
    arriving = read_stream(spark, location, "nyr_admission")
    beds = nyr_beds(Sources(spark, location))
    joined = arriving.join(beds, "bed_id")
    recent = joined.filter(missing_day() | (F.col("recorded_at") <= recording_deadline()))
    staged = blank_text_to_null(tag_source(recent, "NYR").select(*STAGE_COLUMNS), TEXT_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.filter(missing_day()).write.mode("overwrite").parquet(
            f"{errors}/{BATCH_COLUMN}={batch_id}")
        partial = cleanse(batch).groupBy(*DAILY_KEYS).agg(
            F.count_if(F.col("bed_status") == F.lit(OCCUPIED)).cast("long").alias("occupied"))
        partial.write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")

    writer = (staged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ward_occupancy_result(spark: SparkSession, sink: str) -> DataFrame:
    """Daily ward occupancy from the partial counts written by :func:`start_ward_occupancy`."""
    schema = ("admission_date date, ward_capacity bigint, ward_name string, ward_id bigint, "
              "care_centre_name string, town string, datasource string, occupied bigint")
    totals = read_batches(spark, sink, schema).groupBy(*DAILY_KEYS).agg(
        F.sum("occupied").cast("long").alias("total_occupied_beds"))
    return totals.withColumns({
        "total_available_beds": F.col("ward_capacity") - F.col("total_occupied_beds"),
        "bed_to_ward_ratio": percent(F.col("total_occupied_beds"), F.col("ward_capacity")),
        "the_month": month_abbrev("admission_date"),
        "the_year": year_number("admission_date"),
    }).select(*DAILY_COLUMNS)


def start_reservation_quarantine(spark: SparkSession, location: str, sink: str,
                                 quarantine: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Arriving West reservations with parsed dates; unreadable or missing ones quarantined."""
    parsed = parse_outcomes(read_stream(spark, location, "wyr_reservation"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")
        batch.filter(F.col("outcome") != "parsed").write.mode("overwrite").parquet(
            f"{quarantine}/{BATCH_COLUMN}={batch_id}")

    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


PARSED_SCHEMA = ("reservation_id bigint, raw_text string, admission_day date, "
                 "format_used string, outcome string")


def reservations_result(spark: SparkSession, sink: str) -> DataFrame:
    return read_batches(spark, sink, PARSED_SCHEMA).drop(BATCH_COLUMN)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# Jobs: each replays the stored table as a stream to its end and returns the final result.  A
# caller that names the folder resumes there from the last committed batch.

def stream_daily_admissions(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Final days, and the counts so far of days that later rows may still belong to.

    Files should arrive in the order of recording.  On-time rows of a day that is
    final already are left out; :func:`rows_after_finish` counts them.
    """
    folder = folder or fresh_folder(spark, "stream-daily-admissions")
    sink, finished = f"{folder}/sink", f"{folder}/finished"
    _run(start_daily_admissions(spark, location, sink, f"{folder}/checkpoint"))
    final = append_finished_days(spark, sink, finished, first_open_day(spark, sink))
    return final.unionByName(day_totals(spark, sink).join(final, "admission_day", "left_anti"))


def stream_ward_occupancy(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "stream-ward-occupancy")
    _run(start_ward_occupancy(spark, location, f"{folder}/sink", f"{folder}/date-errors",
                              f"{folder}/checkpoint"))
    return ward_occupancy_result(spark, f"{folder}/sink")


def stream_reservation_quarantine(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    folder = folder or fresh_folder(spark, "stream-reservations")
    _run(start_reservation_quarantine(spark, location, f"{folder}/sink", f"{folder}/quarantine",
                                      f"{folder}/checkpoint"))
    return reservations_result(spark, f"{folder}/sink")
