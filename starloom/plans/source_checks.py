"""Checks and profiles of the nine operational sources, before and around the load.

These jobs make data problems visible instead of silently dropping rows:
date parsing outcomes, column profiles, join losses, repeated deliveries,
status vocabularies, name variants, key violations and late recordings.
Each reads only the columns it needs; counts are aggregated map-side before
any shuffle, so the hot bed that holds a tenth of the admissions is reduced
to one partial count per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import (
    fold_case,
    month_number,
    parse_date_attempts,
    strip_whitespace,
    year_number,
)
from starloom.operators.conform import union_sources
from starloom.operators.matching import near_matches
from starloom.operators.quality import id_violations, missing_parents, profile_columns, repeated_rows
from starloom.plans.occupancy import STATUS_RECODE, WYR_DATE_FORMATS
from starloom.session import fresh_folder
from starloom.sources.regional import SOURCE_TABLES, Sources
from starloom.sources.sinks import stage_table

# The column that identifies a row of each source (wyr_bedassigned has none).
ID_COLUMNS = {
    "nyr_care_centre": "care_centre_id",
    "nyr_ward": "ward_id",
    "nyr_bed": "bed_id",
    "nyr_admission": "admission_id",
    "wyr_care_centre": "care_id",
    "wyr_ward": "ward_no",
    "wyr_bed": "bed_no",
    "wyr_reservation": "reservation_id",
    "wyr_bedassigned": None,
}

# References between sources: (table, column, parent table, parent key).
REFERENCES = [
    ("nyr_admission", "bed_id", "nyr_bed", "bed_id"),
    ("nyr_bed", "ward_id", "nyr_ward", "ward_id"),
    ("nyr_ward", "care_centre_id", "nyr_care_centre", "care_centre_id"),
    ("wyr_bedassigned", "reservation_id", "wyr_reservation", "reservation_id"),
    ("wyr_bedassigned", "bed_no", "wyr_bed", "bed_no"),
    ("wyr_bed", "ward_no", "wyr_ward", "ward_no"),
    ("wyr_ward", "care_id", "wyr_care_centre", "care_id"),
]

# Join steps of the two extracts, in the order rows can be lost.
LOSS_STEPS = [
    ("NYR", "no_bed"), ("NYR", "no_ward"), ("NYR", "no_centre"),
    ("WYR", "no_reservation"), ("WYR", "no_bed"), ("WYR", "no_ward"), ("WYR", "no_centre"),
    ("WYR", "unassigned_reservation"),
]

LATE_AFTER_DAYS = 8
EARLIEST_PLAUSIBLE_DAY = "1900-01-01"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_outcomes(reservations: DataFrame) -> DataFrame:
    """Every reservation's date text with its parsed day, the format used and the outcome."""
    attempts = parse_date_attempts(F.col("admission_date"), WYR_DATE_FORMATS)
    day = F.coalesce(*attempts)
    fmt = F.coalesce(*[F.when(a.isNotNull(), F.lit(f)) for a, f in zip(attempts, WYR_DATE_FORMATS)])
    return reservations.select(
        "reservation_id", F.col("admission_date").alias("raw_text"),
        day.alias("admission_day"), fmt.alias("format_used"),
        F.when(F.col("admission_date").isNull(), "missing")
        .when(day.isNull(), "unreadable").otherwise("parsed").alias("outcome"))


def likelier_days(reservations: DataFrame) -> DataFrame:
    """Reservations whose date text reads as two days, month first or day first, and the likelier one.

    Reservations that fit one of both formats only show how often each is used,
    and how many weeks before or after its day a booking is recorded.  A reading
    weighs as much as its format's use times one more than the clear bookings
    with the same lead.
    """
    month_first, day_first = parse_date_attempts(F.col("admission_date"), WYR_DATE_FORMATS[:2])
    read = reservations.select("reservation_id", F.col("admission_date").alias("raw_text"), "recorded_at",
                               month_first.alias("month_first_day"), day_first.alias("day_first_day"))

    def lead(day: str) -> Column:
        return F.floor(F.datediff(day, F.to_date("recorded_at")) / 7)

    clear = read.where("(month_first_day is null) <> (day_first_day is null)")
    uses = clear.agg(F.count("month_first_day").alias("m"), F.count("day_first_day").alias("d")).first()
    leads = clear.groupBy(F.coalesce(lead("month_first_day"), lead("day_first_day")).alias("lead")) \
        .agg(F.count(F.lit(1)).alias("bookings"))
    weighed = read.where("month_first_day <> day_first_day") \
        .withColumns({"month_lead": lead("month_first_day"), "day_lead": lead("day_first_day")}) \
        .join(leads.select(F.col("lead").alias("month_lead"), F.col("bookings").alias("m")), "month_lead", "left") \
        .join(leads.select(F.col("lead").alias("day_lead"), F.col("bookings").alias("d")), "day_lead", "left") \
        .withColumns({side: F.lit(float(uses[side])) * (F.coalesce(side, F.lit(0)) + 1) for side in ("m", "d")})
    return weighed.select(
        "reservation_id", "raw_text", "month_first_day", "day_first_day",
        F.when(F.col("m") >= F.col("d"), F.col("month_first_day")).otherwise(F.col("day_first_day")).alias("likelier_day"),
        F.try_divide(F.greatest("m", "d"), F.col("m") + F.col("d")).alias("probability"))


def unreadable_dates(outcomes: DataFrame) -> DataFrame:
    """The quarantine of the parse: reservations whose date is missing or unreadable."""
    return outcomes.filter(F.col("outcome") != "parsed")


def column_profiles(src: Sources) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every column of the nine sources."""
    return union_sources([profile_columns(t, src[t]) for t in SOURCE_TABLES])


def _bed_outcomes(beds: DataFrame, bed_key: str, ward_key: str, wards: DataFrame,
                  ward_pk: str, centre_fk: str, centres: DataFrame, centre_pk: str) -> DataFrame:
    """Per bed, the first extract step at which its rows would be lost ('ok' if none)."""
    ward_ids = wards.select(F.col(ward_pk).alias("__w"), F.col(centre_fk).alias("__c"))
    centre_ids = centres.select(F.col(centre_pk).alias("__cc")).distinct()
    return (beds.select(bed_key, ward_key)
            .join(ward_ids, F.col(ward_key) == F.col("__w"), "left")
            .join(centre_ids, F.col("__c") == F.col("__cc"), "left")
            .select(F.col(bed_key).alias("__bed"),
                    F.when(F.col("__w").isNull(), "no_ward")
                    .when(F.col("__cc").isNull(), "no_centre").otherwise("ok").alias("__step")))


def join_losses(src: Sources) -> DataFrame:
    """Rows lost at each join of the two extracts, every step listed (0 when none)."""
    spark = src.spark
    nyr_beds = _bed_outcomes(src["nyr_bed"], "bed_id", "ward_id", src["nyr_ward"], "ward_id",
                             "care_centre_id", src["nyr_care_centre"], "care_centre_id")
    per_bed = src["nyr_admission"].groupBy("bed_id").agg(F.count(F.lit(1)).alias("n"))
    nyr = (per_bed.join(nyr_beds, F.col("bed_id") == F.col("__bed"), "left")
           .select(F.lit("NYR").alias("datasource"),
                   F.coalesce("__step", F.lit("no_bed")).alias("step"), "n"))

    wyr_beds = _bed_outcomes(src["wyr_bed"], "bed_no", "ward_no", src["wyr_ward"], "ward_no",
                             "care_id", src["wyr_care_centre"], "care_id")
    reservations = src["wyr_reservation"].select(
        F.col("reservation_id").alias("__r")).distinct()
    bridge = src["wyr_bedassigned"].select("reservation_id", "bed_no")
    per_pair = (bridge.join(reservations, F.col("reservation_id") == F.col("__r"), "left")
                .groupBy(F.col("__r").isNotNull().alias("__has_res"), "bed_no")
                .agg(F.count(F.lit(1)).alias("n")))
    wyr = (per_pair.join(wyr_beds, F.col("bed_no") == F.col("__bed"), "left")
           .select(F.lit("WYR").alias("datasource"),
                   F.when(~F.col("__has_res"), "no_reservation")
                   .when(F.col("__step").isNull(), "no_bed")
                   .otherwise(F.col("__step")).alias("step"), "n"))
    assigned = bridge.select(F.col("reservation_id").alias("__a")).distinct()
    unassigned = (src["wyr_reservation"].select("reservation_id")
                  .join(assigned, F.col("reservation_id") == F.col("__a"), "left_anti")
                  .select(F.lit("WYR").alias("datasource"),
                          F.lit("unassigned_reservation").alias("step"), F.lit(1).alias("n")))
    lost = (union_sources([nyr, wyr, unassigned]).filter(F.col("step") != "ok")
            .groupBy("datasource", "step").agg(F.sum("n").alias("lost_rows")))
    steps = spark.createDataFrame(LOSS_STEPS, "datasource string, step string")
    return steps.join(lost, ["datasource", "step"], "left").select(
        "datasource", "step", F.coalesce("lost_rows", F.lit(0)).cast("long").alias("lost_rows"))


def repeated_deliveries(src: Sources) -> DataFrame:
    """Exact copies and repeated ids in each source table."""
    return union_sources([repeated_rows(t, src[t], ID_COLUMNS[t]) for t in SOURCE_TABLES])


def conformed_status(raw):
    """Upper-case, then map the North 'NOT OCCUPIED' to the shared 'AVAILABLE'."""
    folded = fold_case(raw)
    out = folded
    for old, new in STATUS_RECODE.items():
        out = F.when(folded == F.lit(old), F.lit(new)).otherwise(out)
    return out


def status_values(src: Sources) -> DataFrame:
    """Each region's raw bed statuses, what they conform to, and how many beds carry them."""
    beds = union_sources([
        src["nyr_bed"].select(F.lit("NYR").alias("datasource"),
                              F.col("bed_status").alias("raw_status")),
        src["wyr_bed"].select(F.lit("WYR").alias("datasource"),
                              F.col("bed_status").alias("raw_status")),
    ])
    counted = beds.groupBy("datasource", "raw_status").agg(F.count(F.lit(1)).alias("beds"))
    conformed = conformed_status(F.col("raw_status"))
    return counted.select("datasource", "raw_status", conformed.alias("conformed_status"),
                          (conformed == F.lit("OCCUPIED")).alias("counts_as_occupied"),
                          F.col("beds").cast("long"))


def name_variants(src: Sources) -> DataFrame:
    """Centres written several ways (case, surrounding spaces) across and within regions."""
    centres = union_sources([
        src["nyr_care_centre"].select(F.lit("NYR").alias("datasource"), "care_centre_name",
                                      "town"),
        src["wyr_care_centre"].select(F.lit("WYR").alias("datasource"), "care_centre_name",
                                      "town"),
    ])
    keyed = centres.withColumns({
        "name_key": F.nullif(fold_case(strip_whitespace("care_centre_name")), F.lit("")),
        "town_key": F.nullif(fold_case(strip_whitespace("town")), F.lit("")),
    }).filter(F.col("name_key").isNotNull())
    grouped = keyed.groupBy("name_key", "town_key").agg(
        F.count_distinct(F.struct("care_centre_name", "town")).cast("long").alias("variants"),
        F.count_distinct("datasource").cast("long").alias("regions"))
    return grouped.filter(F.col("variants") >= 2)


def _spelt_centres(centres: DataFrame, wards: DataFrame, key: str) -> DataFrame:
    """Folded name and town of every centre, with the number of its wards."""
    per_centre = wards.groupBy(key).agg(F.count(F.lit(1)).alias("wards"))
    return centres.join(per_centre, key, "left").select(
        fold_case(strip_whitespace("care_centre_name")).alias("name"),
        F.nullif(fold_case(strip_whitespace("town")), F.lit("")).alias("town"),
        F.coalesce("wards", F.lit(0)).alias("wards"))


def misspelt_names(src: Sources) -> DataFrame:
    """Centre names in one town that are probably one name misspelt, in either region.

    The spelling with more wards is the likelier one, at a tie the first by
    name.  Centres without a town are compared with each other only.
    """
    spelt = union_sources([
        _spelt_centres(src["nyr_care_centre"], src["nyr_ward"], "care_centre_id"),
        _spelt_centres(src["wyr_care_centre"], src["wyr_ward"], "care_id"),
    ]).groupBy("name", "town").agg(F.sum("wards").alias("wards"))
    others = spelt.select(F.col("name").alias("other"), F.col("town").alias("other_town"),
                          F.col("wards").alias("other_wards"))
    pairs = spelt.join(near_matches(spelt, "name"), "name").join(others, "other") \
        .where(F.col("town").eqNullSafe(F.col("other_town")))
    first = F.struct(F.col("name").alias("name"), F.col("wards").alias("wards"))
    second = F.struct(F.col("other").alias("name"), F.col("other_wards").alias("wards"))
    keeps = F.col("wards") >= F.col("other_wards")
    return pairs.select("town", F.when(keeps, first).otherwise(second).alias("likely"),
                        F.when(keeps, second).otherwise(first).alias("doubtful")) \
        .select("town", F.col("likely.name").alias("likely_name"), F.col("likely.wards").alias("likely_wards"),
                F.col("doubtful.name").alias("doubtful_name"), F.col("doubtful.wards").alias("doubtful_wards"))


def key_violations(src: Sources) -> DataFrame:
    """NULL or repeated ids and references to missing parents, per table and rule."""
    parts = [id_violations(t, src[t], c) for t, c in ID_COLUMNS.items() if c]
    parts += [missing_parents(t, src[t].select(c), c, src[p].select(k), k)
              for t, c, p, k in REFERENCES]
    return union_sources(parts).filter(F.col("violations") > 0)


def _lag_micros(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def late_recordings(admissions: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """North admissions per admission month, how many were recorded late, and the worst lag."""
    rows = admissions.filter(F.col("admission_date").isNotNull()
                             & (F.col("admission_date") >= F.lit(EARLIEST_PLAUSIBLE_DAY)
                                .cast("timestamp_ntz")))
    deadline = F.to_date("admission_date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(late_after_days))
    lag_days = F.floor(_lag_micros("admission_date", "recorded_at") / F.lit(MICROS_PER_DAY))
    return rows.groupBy(year_number("admission_date").alias("the_year"),
                        month_number("admission_date").alias("month_number")).agg(
        F.count(F.lit(1)).cast("long").alias("admissions"),
        F.count_if(F.col("recorded_at") > deadline).cast("long").alias("late_rows"),
        F.max(lag_days).cast("long").alias("max_lag_days"))


def bed_admission_counts(src: Sources) -> DataFrame:
    """Admission rows per bed in both regions (repeats and orphan ids counted)."""
    nyr = (src["nyr_admission"].filter(F.col("bed_id").isNotNull()).groupBy("bed_id")
           .agg(F.count(F.lit(1)).alias("admissions"))
           .select(F.lit("NYR").alias("datasource"), "bed_id", "admissions"))
    wyr = (src["wyr_bedassigned"].filter(F.col("bed_no").isNotNull()).groupBy("bed_no")
           .agg(F.count(F.lit(1)).alias("admissions"))
           .select(F.lit("WYR").alias("datasource"), F.col("bed_no").alias("bed_id"),
                   "admissions"))
    return union_sources([nyr, wyr]).withColumn("admissions", F.col("admissions").cast("long"))


def top_with_ties(df: DataFrame, measure: str, k: int, rank_name: str) -> DataFrame:
    """Rows whose ``measure`` reaches the k-th largest value, ranked (ties share, next skips).

    The k-th value comes from a distributed top-k (per-partition top k, then a
    merge of at most k rows per partition).  At most k different values reach
    it, and only those are ranked, so any number of rows may tie.
    """
    kth = df.select(measure).orderBy(F.col(measure).desc()).limit(k).agg(
        F.min(measure).alias("__kth"))
    kept = df.crossJoin(kth).filter(F.col(measure) >= F.col("__kth")).drop("__kth")
    larger = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = kept.groupBy(measure).agg(F.count(F.lit(1)).alias("__rows")) \
        .select(measure, (F.coalesce(F.sum("__rows").over(larger), F.lit(0)) + 1).cast("int").alias(rank_name))
    return kept.join(ranks, measure).select(*df.columns, rank_name)


def frequent_beds(counts: DataFrame, share: float = 0.01) -> DataFrame:
    """Beds holding more than ``share`` of their region's admission rows (exact counts)."""
    totals = counts.groupBy("datasource").agg(F.sum("admissions").alias("__n"))
    return (counts.join(totals, "datasource")
            .filter(F.col("admissions") > F.col("__n") * F.lit(share))
            .select("datasource", "bed_id", "admissions"))


# Jobs: each takes a session and the folder holding the source tables.

def wyr_date_parsing(spark: SparkSession, location: str) -> DataFrame:
    """The parse of every reservation's date, stored beside its missing and unreadable dates."""
    folder = fresh_folder(spark, "reservation-dates")
    outcomes = stage_table(parse_outcomes(Sources(spark, location)["wyr_reservation"]), folder,
                           "reservation_dates")
    stage_table(unreadable_dates(outcomes), folder, "unreadable_dates")
    return outcomes


def source_column_profile(spark: SparkSession, location: str) -> DataFrame:
    return column_profiles(Sources(spark, location))


def extract_losses(spark: SparkSession, location: str) -> DataFrame:
    return join_losses(Sources(spark, location))


def repeated_source_rows(spark: SparkSession, location: str) -> DataFrame:
    return repeated_deliveries(Sources(spark, location))


def status_vocabulary(spark: SparkSession, location: str) -> DataFrame:
    return status_values(Sources(spark, location))


def centre_name_variants(spark: SparkSession, location: str) -> DataFrame:
    return name_variants(Sources(spark, location))


def misspelt_centre_names(spark: SparkSession, location: str) -> DataFrame:
    return misspelt_names(Sources(spark, location))


def source_key_violations(spark: SparkSession, location: str) -> DataFrame:
    return key_violations(Sources(spark, location))


def late_recorded_admissions(spark: SparkSession, location: str) -> DataFrame:
    return late_recordings(Sources(spark, location)["nyr_admission"])


def busiest_beds(spark: SparkSession, location: str, k: int = 20) -> DataFrame:
    return top_with_ties(bed_admission_counts(Sources(spark, location)), "admissions", k,
                         "bed_rank")


def approx_frequent_beds(spark: SparkSession, location: str) -> DataFrame:
    return frequent_beds(bed_admission_counts(Sources(spark, location)))


def ambiguous_reservation_dates(spark: SparkSession, location: str) -> DataFrame:
    return likelier_days(Sources(spark, location)["wyr_reservation"])
