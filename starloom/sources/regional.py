"""Scans of the two regional care-home systems and the ward extracts.

Each source is read with a declared schema (no inference), and callers ask
only for the columns they need, so the parquet scan prunes columns and gets
filters pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the operational tables, by table name.
SOURCE_SCHEMAS: dict[str, str] = {
    "nyr_care_centre": "care_centre_id bigint, care_centre_name string, town string",
    "nyr_ward": "ward_id bigint, care_centre_id bigint, ward_name string, ward_capacity bigint",
    "nyr_bed": "bed_id bigint, ward_id bigint, bed_status string",
    "nyr_admission": "admission_id bigint, bed_id bigint, admission_date timestamp_ntz, "
                     "recorded_at timestamp_ntz",
    "wyr_care_centre": "care_id bigint, care_centre_name string, town string",
    "wyr_ward": "ward_no bigint, care_id bigint, ward_name string, ward_capacity bigint",
    "wyr_bed": "bed_no bigint, ward_no bigint, bed_status string",
    "wyr_reservation": "reservation_id bigint, admission_date string, recorded_at timestamp_ntz",
    "wyr_bedassigned": "reservation_id bigint, bed_no bigint",
    "ward_extracts": "extracted_at timestamp_ntz, datasource string, ward_no bigint, "
                     "ward_name string, ward_capacity bigint",
    "nyr_stay": "admission_id bigint, resident_id bigint, discharge_date timestamp_ntz",
    "wyr_stay": "reservation_id bigint, resident_no bigint, discharge_date timestamp_ntz",
}

NYR_TABLES = ("nyr_admission", "nyr_bed", "nyr_ward", "nyr_care_centre")
WYR_TABLES = ("wyr_reservation", "wyr_bedassigned", "wyr_bed", "wyr_ward", "wyr_care_centre")
SOURCE_TABLES = NYR_TABLES + WYR_TABLES


def table_path(location: str, table: str) -> str:
    """Where a source table lives: one parquet dataset per table under ``location``."""
    return f"{location.rstrip('/')}/{table}.parquet"


def scan_source(spark: SparkSession, location: str, table: str,
                columns: list[str] | None = None) -> DataFrame:
    """Read one source table with its declared schema, keeping only ``columns``."""
    df = spark.read.schema(SOURCE_SCHEMAS[table]).parquet(table_path(location, table))
    return df.select(*columns) if columns else df


class Sources:
    """Lazy handles on the source tables under one location.

    ``sources["nyr_bed"]`` returns the full declared-schema scan; unused columns
    are pruned by the optimizer when a plan selects fewer.  ``tables`` replaces
    individual tables with DataFrames of the same schema (an earlier state of a
    source, or hand-made rows).
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self.tables = dict(tables or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.tables:
            return self.tables[table]
        if self.location is None:
            raise KeyError(f"no location and no DataFrame given for {table}")
        return scan_source(self.spark, self.location, table)

    def replace(self, **tables: DataFrame) -> "Sources":
        """A copy with some tables replaced."""
        return Sources(self.spark, self.location, {**self.tables, **tables})
