"""The care-home bed-occupancy mart, composed from the library's operators.

Two regional systems feed one star schema:

* North (NYR): admission -> bed -> ward -> care centre;
* West (WYR): reservation <- bed assignment -> bed -> ward -> care centre,
  with the admission day held as free text.

The load runs extract, stack, cleanse (with a date error log, a missing-value
log and an audit trail of the cleansing updates), aggregate per day and ward,
number the stage rows, build the time, care-centre and type 2 ward dimensions,
load the fact (stage rows whose ward or centre cannot be resolved go to a
rejects table) and publish the denormalised report.

Design notes for large inputs:

* each source is read with a declared schema and only the columns a step uses;
* the bed -> ward -> centre chain (the small side) is flattened first, and the
  admissions join it once; Spark picks the join by the sides' sizes, and
  adaptive execution splits the partition of the bed with a tenth of the rows;
* cleansing is a chain of projections and filters that fuse into one stage;
* daily figures are added up by ward number and day, and texts join them afterwards;
* only the stages that fan out to several consumers are pinned (the keyed
  stage, the dimensions and the fact, via :func:`assign_keys`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.functions import (
    fold_case,
    month_abbrev,
    parse_date,
    round_to_integer,
    to_day,
    year_number,
)
from starloom.operators.conform import (
    blank_text_to_null,
    delete_where,
    fill_sentinel,
    recode_values,
    tag_source,
    union_sources,
    update_where,
)
from starloom.operators.dimensions import distinct_members, time_dimension
from starloom.operators.facts import load_fact, star_join
from starloom.operators.history import first_load_versions
from starloom.operators.keys import assign_keys
from starloom.operators.measures import capacity_measures, conditional_count, free_capacity, highest
from starloom.operators.quality import any_null, audit_log, audit_nulls, quarantine_rows
from starloom.session import fresh_folder
from starloom.sources.regional import Sources
from starloom.sources.sinks import stage_table

# Marker written over a missing admission day before the rows are quarantined;
# a real day equal to it is treated as missing too.
SENTINEL_DAY = dt.date(1111, 1, 1)


def sentinel_day():
    """The sentinel as a date literal.

    Built from text: Python date objects reach the JVM through the hybrid
    Julian calendar, which shifts days this early by a week.
    """
    return F.lit(SENTINEL_DAY.isoformat()).cast("date")

# Text date formats of the West region, tried in this order.
WYR_DATE_FORMATS = ["MM-dd-yyyy", "dd-MM-yyyy", "yyyy-MM-dd"]

# Status vocabulary conformance, applied after upper-casing.
STATUS_RECODE = {"NOT OCCUPIED": "AVAILABLE"}
OCCUPIED = "OCCUPIED"

# Load instant used when a caller gives none, so reruns are comparable.
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1)

STAGE_COLUMNS = ["admission_date", "bed_status", "ward_capacity", "ward_id", "ward_name",
                 "care_centre_name", "town", "datasource"]
TEXT_COLUMNS = ["bed_status", "ward_name", "care_centre_name", "town"]
LOG_ORDER = ["datasource", "ward_id", "ward_name", "care_centre_name", "bed_status",
             "ward_capacity"]
REQUIRED = ["bed_status", "ward_capacity", "ward_id", "ward_name", "care_centre_name"]
DAILY_KEYS = ["admission_date", "ward_capacity", "ward_name", "ward_id", "care_centre_name",
              "town", "datasource"]
DAILY_COLUMNS = ["admission_date", "the_month", "the_year", "total_occupied_beds",
                 "total_available_beds", "bed_to_ward_ratio", "ward_capacity", "ward_name",
                 "ward_id", "care_centre_name", "town", "datasource"]
REPORT_COLUMNS = ["report_id", "admission_date", "the_year", "the_month", "ward_name",
                  "care_centre_name", "town", "total_occupied_bed", "total_available_bed",
                  "bed_to_ward_ratio"]
REPORT_VIEW = "bed_occupancy_report_v"
# Row-count column of pre-aggregated stage rows.
WEIGHT = "n"
AUDIT_TABLE = "S1_STAGEAREA"


def nyr_wards(src: Sources) -> DataFrame:
    """North wards with their care centre."""
    ward = src["nyr_ward"].select("ward_id", "care_centre_id", "ward_name", "ward_capacity")
    centre = src["nyr_care_centre"].select("care_centre_id", "care_centre_name", "town")
    return ward.join(centre, "care_centre_id")


def wyr_wards(src: Sources) -> DataFrame:
    """West wards with their care centre, named like the North columns."""
    ward = src["wyr_ward"].select(F.col("ward_no").alias("ward_id"), "care_id", "ward_name",
                                  "ward_capacity")
    centre = src["wyr_care_centre"].select("care_id", "care_centre_name", "town")
    return ward.join(centre, "care_id")


def nyr_beds(src: Sources) -> DataFrame:
    """North beds flattened with their ward and care centre (the small side of the extract)."""
    return src["nyr_bed"].select("bed_id", "ward_id", "bed_status").join(nyr_wards(src), "ward_id")


def wyr_beds(src: Sources) -> DataFrame:
    """West beds flattened with their ward and care centre, named like the North columns."""
    bed = src["wyr_bed"].select("bed_no", F.col("ward_no").alias("ward_id"), "bed_status")
    return bed.join(wyr_wards(src), "ward_id")


def _finish_extract(rows: DataFrame, label: str) -> DataFrame:
    tagged = tag_source(rows, label).select(*STAGE_COLUMNS)
    return blank_text_to_null(tagged, TEXT_COLUMNS)


def extract_nyr(src: Sources) -> DataFrame:
    """Each North admission with its bed, ward and centre; orphans drop out, repeats stay."""
    admissions = src["nyr_admission"].select("bed_id", "admission_date")
    return _finish_extract(admissions.join(nyr_beds(src), "bed_id"), "NYR")


def wyr_admission_day(text_column: str = "admission_date"):
    """The West text admission day parsed with the ordered formats, as midnight."""
    return parse_date(F.col(text_column), WYR_DATE_FORMATS).cast("timestamp_ntz")


def extract_wyr(src: Sources) -> DataFrame:
    """Each assigned bed of a West reservation with its ward and centre and parsed day."""
    reservations = src["wyr_reservation"].select(
        "reservation_id", wyr_admission_day().alias("admission_date"))
    bridge = src["wyr_bedassigned"].select("reservation_id", "bed_no")
    rows = bridge.join(reservations, "reservation_id").join(wyr_beds(src), "bed_no")
    return _finish_extract(rows, "WYR")


def nyr_day_counts(src: Sources, latest: Sequence[str] = ()) -> DataFrame:
    """North admissions with a usable day, counted per (bed, day) before any join.

    Partial aggregation runs in every scan task, so the hot bed that holds a
    tenth of the admissions reaches the shuffle as at most one row per day
    and task instead of as raw rows.  Columns in ``latest`` keep their highest value.
    """
    admissions = src["nyr_admission"].select("bed_id", "admission_date", *latest).filter(~missing_day())
    return admissions.groupBy("bed_id", to_day("admission_date").alias("day")).agg(
        F.count(F.lit(1)).alias(WEIGHT), *highest(latest))


def wyr_day_counts(src: Sources, latest: Sequence[str] = ()) -> DataFrame:
    """West bed assignments with a usable parsed day, counted per (bed, day).

    Columns of the reservations in ``latest`` keep their highest value.
    """
    reservations = src["wyr_reservation"].select(
        "reservation_id", wyr_admission_day().alias("admission_date"), *latest)
    bridge = src["wyr_bedassigned"].select("reservation_id", "bed_no")
    rows = bridge.join(reservations, "reservation_id").filter(~missing_day())
    return rows.groupBy("bed_no", to_day("admission_date").alias("day")).agg(
        F.count(F.lit(1)).alias(WEIGHT), *highest(latest))


def weighted_stack(src: Sources) -> DataFrame:
    """Stage rows with a usable day, one per (source, bed, day) with a row count ``n``.

    The counts are joined to the flattened beds, so that join moves at most one
    row per bed and day whatever a bed's admissions.
    """
    parts = []
    for counts, beds, bed_key, label in [
            (nyr_day_counts(src), nyr_beds(src), "bed_id", "NYR"),
            (wyr_day_counts(src), wyr_beds(src), "bed_no", "WYR")]:
        joined = counts.join(beds, bed_key)
        rows = tag_source(joined.withColumn("admission_date", F.col("day").cast("timestamp_ntz")),
                          label)
        parts.append(blank_text_to_null(rows.select(*STAGE_COLUMNS, WEIGHT), TEXT_COLUMNS))
    return union_sources(parts)


def ward_days(src: Sources, latest: Sequence[str] = ()) -> DataFrame:
    """Stage 2 from counts per bed and day: the rows of :func:`daily_occupancy` over both extracts.

    Occupied beds are added up by ward number and day before names, towns and
    capacities join them, so no text is shuffled or held while counting.  Wards
    that read the same after folding are one row, which counts their beds once
    for each of them.  ``latest`` names columns that admissions and reservations
    share; each row then also has their highest value among its source rows.
    """
    parts = []
    for counts, beds, wards, label in [
            (nyr_day_counts(src, latest), src["nyr_bed"].select("bed_id", "ward_id", "bed_status"), nyr_wards(src), "NYR"),
            (wyr_day_counts(src, latest), src["wyr_bed"].select("bed_no", F.col("ward_no").alias("ward_id"), "bed_status"),
             wyr_wards(src), "WYR")]:
        status = conform_status(fold_text(blank_text_to_null(beds, ["bed_status"]), ["bed_status"]))
        used = conditional_count(counts.join(status, beds.columns[0]), ["ward_id", "day"],
                                 F.col("bed_status") == F.lit(OCCUPIED), "used", WEIGHT, latest)
        names = [c for c in TEXT_COLUMNS if c != "bed_status"]
        members = tag_source(fold_text(blank_text_to_null(wards, names), names), label) \
            .groupBy(*[c for c in DAILY_KEYS if c != "admission_date"]).agg(F.count(F.lit(1)).alias("alike"))
        parts.append(used.join(members, "ward_id").withColumns({
            "admission_date": F.col("day"), "total_occupied_beds": F.col("used") * F.col("alike")}))
    return _daily_columns(free_capacity(
        union_sources(parts), "total_occupied_beds", "ward_capacity",
        free="total_available_beds", ratio="bed_to_ward_ratio"), latest)


def missing_day(column: str = "admission_date"):
    """A missing admission day: NULL, or the sentinel day.

    The column stands here once, as filters compute it anew wherever it stands.
    """
    return F.coalesce(to_day(column), sentinel_day()) == sentinel_day()


def audit_counts() -> list[Column]:
    """Aggregates that count the staged rows matched by each logged update."""
    ok = ~missing_day()
    return [F.count_if(F.col("admission_date").isNull()).alias("filled"), F.count_if(ok).alias("folded"),
            F.count_if(ok & (fold_case("bed_status") == F.lit("NOT OCCUPIED"))).alias("recoded")]


def cleanse(stacked: DataFrame) -> DataFrame:
    """Stage 1 cleansing: drop missing days, fold case, keep the calendar day, conform status."""
    filled = fill_sentinel(stacked, "admission_date", sentinel_day().cast("timestamp_ntz"))
    kept = delete_where(filled, to_day("admission_date") == sentinel_day())
    dated = update_where(kept, {"admission_date": to_day("admission_date")})
    return conform_status(fold_text(dated, TEXT_COLUMNS))


def fold_text(df: DataFrame, columns: list[str]) -> DataFrame:
    return update_where(df, {c: fold_case(c) for c in columns})


def conform_status(df: DataFrame) -> DataFrame:
    return recode_values(df, "bed_status", STATUS_RECODE)


def daily_occupancy(cleansed: DataFrame) -> DataFrame:
    """Stage 2: one row per day, ward and centre with occupied, available and percentage."""
    return _daily_columns(capacity_measures(
        cleansed, DAILY_KEYS, F.col("bed_status") == F.lit(OCCUPIED), "ward_capacity",
        used="total_occupied_beds", free="total_available_beds", ratio="bed_to_ward_ratio"))


def _daily_columns(measured: DataFrame, latest: Sequence[str] = ()) -> DataFrame:
    return measured.withColumns({
        "the_month": month_abbrev("admission_date"),
        "the_year": year_number("admission_date"),
    }).select(*DAILY_COLUMNS, *latest)


def key_stage(daily: DataFrame) -> DataFrame:
    """Stage 3: rename the ward number and add a dense stage key by (day, source, ward)."""
    renamed = daily.withColumnRenamed("ward_id", "ward_no")
    return assign_keys(renamed, "stage_id", ["admission_date", "datasource", "ward_no"])


def centre_dimension(keyed: DataFrame) -> DataFrame:
    """Care-centre members: distinct folded (name, town) with a name, keyed by name then town."""
    members = distinct_members(keyed.filter(F.col("care_centre_name").isNotNull()),
                               ["care_centre_name", "town"])
    return assign_keys(members, "care_centre_id", ["care_centre_name", "town"])


def ward_versions(keyed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """First load of the type 2 ward dimension: one open version per named ward."""
    wards = distinct_members(keyed.filter(F.col("ward_name").isNotNull()),
                             ["datasource", "ward_no", "ward_name", "ward_capacity"])
    return first_load_versions(wards, ["datasource", "ward_no"], run_ts, key="ward_id")


class OccupancyMart:
    """All tables of one load, built lazily and each at most once.

    ``sources`` names the nine operational tables (see :class:`Sources`).
    ``wards`` is a ward dimension with history to use instead of a first load.
    ``latest`` names columns whose highest value daily rows keep (see :func:`ward_days`).
    Properties are computed on first use; the keyed stage, dimensions and
    fact are pinned by their key assignment, so later consumers read them
    instead of recomputing the load.
    """

    def __init__(self, sources: Sources, run_ts: dt.datetime = DEFAULT_RUN_TS,
                 wards: DataFrame | None = None, latest: Sequence[str] = ()):
        self.sources = sources
        self.run_ts = run_ts
        self.wards = wards
        self.latest = latest

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    @cached_property
    def extract_nyr(self) -> DataFrame:
        return extract_nyr(self.sources)

    @cached_property
    def extract_wyr(self) -> DataFrame:
        return extract_wyr(self.sources)

    @cached_property
    def stacked(self) -> DataFrame:
        return union_sources([self.extract_nyr, self.extract_wyr])

    def store_stage(self, folder: str) -> None:
        """Store the stacked extracts, counting the audited rows on the way, and the rows that error logs list.

        Call this first in a load that needs all of them.  Daily rows come from
        the sources, whose counts need far less memory than the stacked rows.
        """
        audited = Observation("audited rows")
        self.stacked = stage_table(self.stacked.observe(audited, *audit_counts()), folder, "stacked_staging")
        self.audited = audited.get
        self.incomplete = stage_table(self.stacked.where(missing_day() | any_null(REQUIRED)), folder, "incomplete_rows")

    @cached_property
    def incomplete(self) -> DataFrame:
        """Rows that hold all those of the error logs: the stored ones if there are, else the whole stage."""
        return self.stacked

    @cached_property
    def audited(self) -> dict[str, int]:
        """Staged rows matched by each logged update."""
        return self.stacked.agg(*audit_counts()).first().asDict()

    @cached_property
    def date_errors(self) -> DataFrame:
        """Numbered log of rows with a missing day, in raw case and without town."""
        columns = [sentinel_day().alias("admission_date"), "bed_status", "ward_capacity",
                   "ward_id", "ward_name", "care_centre_name", "datasource"]
        return quarantine_rows(self.incomplete, missing_day(), columns, "error_id", LOG_ORDER)

    @cached_property
    def other_errors(self) -> DataFrame:
        """Numbered log of rows missing a required value; they stay in the flow."""
        columns = ["bed_status", "ward_capacity", "ward_id", "ward_name", "care_centre_name",
                   "datasource"]
        return audit_nulls(self.incomplete, REQUIRED, columns, "other_error_id", LOG_ORDER)

    @cached_property
    def cleansed(self) -> DataFrame:
        return cleanse(self.stacked)

    @cached_property
    def audit_log(self) -> DataFrame:
        """One row per staged row matched by each logged update (fill, fold, recode)."""
        return audit_log(self.spark, [self.audited[c] for c in ("filled", "folded", "recoded")],
                         self.run_ts, AUDIT_TABLE)

    @cached_property
    def daily(self) -> DataFrame:
        """Stage 2, from admissions counted per bed and day before the bed join."""
        return ward_days(self.sources, self.latest)

    @cached_property
    def keyed(self) -> DataFrame:
        return key_stage(self.daily)

    @property
    def members(self) -> DataFrame:
        """The rows whose members fill the dimensions: the pinned stage if there is one."""
        return self.__dict__.get("keyed", self.daily.withColumnRenamed("ward_id", "ward_no"))

    @cached_property
    def time_dim(self) -> DataFrame:
        return time_dimension(self.members, "admission_date", key="time_id")

    @cached_property
    def centre_dim(self) -> DataFrame:
        return centre_dimension(self.members)

    @cached_property
    def ward_dim(self) -> DataFrame:
        return ward_versions(self.members, self.run_ts) if self.wards is None else self.wards

    @cached_property
    def _loaded(self) -> tuple[DataFrame, DataFrame]:
        return load_fact(
            self.keyed,
            lookups=[
                (self.time_dim, ["admission_date"], [], "time_id", "fk1_time_id"),
                (self.centre_dim, ["care_centre_name"], ["town"], "care_centre_id",
                 "fk2_care_centre_id"),
                (self.ward_dim.filter(F.col("current_flag") == "Y"), ["datasource", "ward_no"],
                 [], "ward_id", "fk3_ward_id"),
            ],
            measures={
                "total_occupied_bed": F.col("total_occupied_beds"),
                "total_available_bed": F.col("total_available_beds"),
                "bed_to_ward_ratio": round_to_integer("bed_to_ward_ratio"),
            },
            key="report_id",
            order_by=["admission_date", "datasource", "ward_no"],
        )

    @cached_property
    def fact(self) -> DataFrame:
        return self._loaded[0]

    @cached_property
    def rejects(self) -> DataFrame:
        return self._loaded[1]

    @cached_property
    def report_rows(self) -> DataFrame:
        """The report's rows without ``report_id``, straight from the daily rows.

        A daily row reaches the report when its ward and its centre have a
        name, so reports that return no key need no dimensions and no numbering.
        """
        named = F.col("ward_name").isNotNull() & F.col("care_centre_name").isNotNull()
        return self.members.where(named).withColumnsRenamed({
            "total_occupied_beds": "total_occupied_bed",
            "total_available_beds": "total_available_bed"}) \
            .withColumn("bed_to_ward_ratio", round_to_integer("bed_to_ward_ratio"))

    @cached_property
    def report(self) -> DataFrame:
        return occupancy_report(self.fact, self.time_dim, self.centre_dim, self.ward_dim)

    def stage_tables(self) -> dict[str, DataFrame]:
        """Every stage and output of the load, by name."""
        return {
            "extract_nyr": self.extract_nyr,
            "extract_wyr": self.extract_wyr,
            "stacked_staging": self.stacked,
            "date_error_log": self.date_errors,
            "other_error_log": self.other_errors,
            "cleansed_staging": self.cleansed,
            "update_audit_log": self.audit_log,
            "staged_with_keys": self.keyed,
            "time_dimension": self.time_dim,
            "care_centre_dimension": self.centre_dim,
            "ward_dimension_first_load": self.ward_dim,
            "bed_occupancy_fact": self.fact,
            "fact_rejects": self.rejects,
        }


def occupancy_report(fact: DataFrame, time_dim: DataFrame, centre_dim: DataFrame,
                     ward_dim: DataFrame) -> DataFrame:
    """The denormalised report: the fact joined to its three dimensions."""
    return star_join(
        fact,
        [
            (time_dim, "fk1_time_id", "time_id", ["admission_date", "the_year", "the_month"]),
            (ward_dim, "fk3_ward_id", "ward_id", ["ward_name"]),
            (centre_dim, "fk2_care_centre_id", "care_centre_id", ["care_centre_name", "town"]),
        ],
    ).select(*REPORT_COLUMNS)


def mart(spark: SparkSession, location: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> OccupancyMart:
    """The occupancy mart over the source tables stored under ``location``."""
    return OccupancyMart(Sources(spark, location), run_ts)


# Jobs: each takes a session and the folder holding the source tables.  Jobs
# that produce a stage or a mart table store it in a fresh folder of their own
# and return the stored copy.

def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return stage_table(df, fresh_folder(spark, name.replace("_", "-")), name)


def north_extract(spark: SparkSession, location: str) -> DataFrame:
    """North admissions flattened with bed, ward and centre."""
    return mart(spark, location).extract_nyr


def west_extract(spark: SparkSession, location: str) -> DataFrame:
    """West bed assignments flattened with reservation day, bed, ward and centre."""
    return mart(spark, location).extract_wyr


def stacked_stage(spark: SparkSession, location: str) -> DataFrame:
    """Both regional extracts in one staging table, stored and read back."""
    return _stored(spark, mart(spark, location).stacked, "stacked_staging")


def missing_date_log(spark: SparkSession, location: str) -> DataFrame:
    """Numbered log of staged rows without a usable admission day, stored and read back."""
    return _stored(spark, mart(spark, location).date_errors, "date_error_log")


def missing_value_log(spark: SparkSession, location: str) -> DataFrame:
    """Numbered log of staged rows missing a required value, stored and read back."""
    return _stored(spark, mart(spark, location).other_errors, "other_error_log")


def cleansed_stage(spark: SparkSession, location: str) -> DataFrame:
    """Staging rows after cleansing, stored and read back."""
    return _stored(spark, mart(spark, location).cleansed, "cleansed_staging")


def cleansing_audit_log(spark: SparkSession, location: str) -> DataFrame:
    """Audit trail of the cleansing updates, stored and read back."""
    return _stored(spark, mart(spark, location).audit_log, "update_audit_log")


def daily_ward_stage(spark: SparkSession, location: str) -> DataFrame:
    """Occupied and available beds per day, ward and centre, stored and read back."""
    return _stored(spark, mart(spark, location).daily, "daily_ward_occupancy")


def keyed_stage(spark: SparkSession, location: str) -> DataFrame:
    """Daily ward rows numbered with a dense stage key, stored and read back."""
    return _stored(spark, mart(spark, location).keyed, "staged_with_keys")


def day_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Time dimension of the observed days, stored and read back."""
    return _stored(spark, mart(spark, location).time_dim, "time_dimension")


def care_centre_members(spark: SparkSession, location: str) -> DataFrame:
    """Care-centre dimension, stored and read back."""
    return _stored(spark, mart(spark, location).centre_dim, "care_centre_dimension")


def ward_first_load(spark: SparkSession, location: str) -> DataFrame:
    """Type 2 ward dimension as first loaded, stored and read back."""
    return _stored(spark, mart(spark, location).ward_dim, "ward_dimension")


def occupancy_fact(spark: SparkSession, location: str) -> DataFrame:
    """The bed occupancy fact table, stored beside its rejected stage rows."""
    m = mart(spark, location)
    folder = fresh_folder(spark, "bed-occupancy-fact")
    stage_table(m.rejects, folder, "fact_rejects")
    return stage_table(m.fact, folder, "bed_occupancy_fact")


def rejected_stage_rows(spark: SparkSession, location: str) -> DataFrame:
    """Stage rows the fact could not load, stored and read back."""
    return _stored(spark, mart(spark, location).rejects, "fact_rejects")


def published_report(spark: SparkSession, location: str) -> DataFrame:
    """The denormalised occupancy report, published as a temporary view."""
    report = mart(spark, location).report
    report.createOrReplaceTempView(REPORT_VIEW)
    return spark.table(REPORT_VIEW)
