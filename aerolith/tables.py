"""Raw input tables and their column groups.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the Parquet scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHTS = "flight_records"
REGISTRY = "airline_registry"
RESPONSES = "airport_responses"
LANDING_FILES = "landing_files"

# Flight columns that describe the flight itself, i.e. everything except the
# delivery bookkeeping (landing_file, file_row, landed_at).
FLIGHT_DATA_COLUMNS = [
    "airline_icao", "flight_number", "authorization_code", "line_type",
    "origin_icao", "dest_icao", "scheduled_departure", "departed_at",
    "scheduled_arrival", "arrived_at", "situation", "justification_code",
    "remarks",
]
FLIGHT_DELIVERY_COLUMNS = ["landing_file", "file_row", "landed_at"]
FLIGHT_COLUMNS = FLIGHT_DATA_COLUMNS + FLIGHT_DELIVERY_COLUMNS

# Key of a flight across revisions.
FLIGHT_KEY = ["airline_icao", "flight_number", "scheduled_departure"]

# Registry columns as delivered on each line of a registry file.
REGISTRY_DATA_COLUMNS = [
    "airline_name", "icao_iata", "tax_id", "activities", "address", "phone",
    "email", "decision", "decision_date", "valid_until",
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one input table from a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLIGHTS)


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTRY)


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RESPONSES)


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING_FILES)
