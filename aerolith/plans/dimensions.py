"""Airline and airport dimensions built from the registry and lookup responses.

Both sources are small compared with the flights, but they repeat: every
registry file restates airlines and every lookup run re-requests every code.
The dimensions reduce them to one row per code (the latest delivery wins) or
to a versioned history of changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith import tables as T
from aerolith.functions import iata_token, icao_token, parse_responses
from aerolith.functions.payload import FAILED, FOUND, NOT_FOUND
from aerolith.operators.ranking import latest_per_key
from aerolith.operators.versioning import change_runs

# ---------------------------------------------------------------- airlines


def with_codes(registry: DataFrame) -> DataFrame:
    """Registry rows with ``icao`` and ``iata`` split from ``icao_iata``."""
    return (registry.withColumn("icao", icao_token(F.col("icao_iata")))
                    .withColumn("iata", iata_token(F.col("icao_iata"))))


def split_codes(registry: DataFrame) -> DataFrame:
    """The combined ICAO/IATA field split into its first two tokens, per row."""
    return with_codes(registry).select("landing_file", "file_row", "icao_iata", "icao", "iata")


AIRLINE_DIM_COLUMNS = ["iata", "airline_name", "tax_id", "activities", "email",
                       "decision_date", "valid_until", "landing_file", "landed_at"]


def airline_dim_latest(registry: DataFrame) -> DataFrame:
    """One row per ICAO code, from the most recently landed registry entry.

    Ties on landing time go to the greatest file name, then the first line.
    """
    coded = with_codes(registry).where(F.col("icao").isNotNull())
    return latest_per_key(
        coded, ["icao"],
        [F.col("landed_at"), F.col("landing_file"), -F.col("file_row")],
        AIRLINE_DIM_COLUMNS)


HISTORY_ATTRIBUTES = ["airline_name", "iata", "tax_id", "activities", "address",
                      "phone", "email", "decision", "decision_date", "valid_until"]


def airline_registry_history(registry: DataFrame) -> DataFrame:
    """Versioned airline table: a new version whenever an entry changes."""
    coded = with_codes(registry).where(F.col("icao").isNotNull())
    return change_runs(coded, "icao", ["landed_at", "landing_file", "file_row"],
                       HISTORY_ATTRIBUTES, "landed_at")


def registered_airlines(registry: DataFrame) -> DataFrame:
    """Registry rows as the original reports use them: every named row with a code.

    Repeated deliveries are kept, so joins against this table multiply rows.
    """
    return (with_codes(registry)
            .where(F.col("airline_name").isNotNull() & F.col("icao").isNotNull())
            .select("airline_name", "icao"))


# ---------------------------------------------------------------- airports


def parse_json_payload(responses: DataFrame) -> DataFrame:
    """Every lookup response classified as found / not_found / failed, with typed fields."""
    return parse_responses(responses).select(
        "request_icao", "run_stamp", "outcome", "icao", "name", "state", "iata",
        "city", "latitude", "longitude", "extra_keys")


AIRPORT_DIM_COLUMNS = ["name", "state", "iata", "city", "latitude", "longitude",
                       "run_stamp", "requested_at"]


def lookup_found(responses: DataFrame) -> DataFrame:
    """Airport dimension: per airport code, its latest successful response."""
    found = parse_responses(responses).where(F.col("outcome") == FOUND)
    return latest_per_key(found, ["icao"], ["requested_at", "run_stamp"],
                          AIRPORT_DIM_COLUMNS)


def lookup_rejects(responses: DataFrame) -> DataFrame:
    """Codes whose latest lookup was not found or failed, so they can be retried."""
    parsed = parse_responses(responses)
    latest = latest_per_key(parsed, ["request_icao"], ["requested_at", "run_stamp"],
                            ["run_stamp", "status", "outcome", "requested_at"])
    # The latest row itself is not found, so every found row of the code is
    # an earlier one in the (requested_at, run_stamp) order.
    found_codes = (parsed.where(F.col("outcome") == FOUND)
                         .groupBy("request_icao").agg(F.lit(True).alias("ever_found")))
    return (latest.where(F.col("outcome").isin(NOT_FOUND, FAILED))
                  .join(found_codes, "request_icao", "left")
                  .select("request_icao", "run_stamp", "status",
                          F.col("outcome").alias("reason"),
                          F.coalesce("ever_found", F.lit(False)).alias("ever_found")))


def airport_history(responses: DataFrame) -> DataFrame:
    """Versioned airport table: a new version whenever returned attributes change."""
    found = parse_responses(responses).where(F.col("outcome") == FOUND)
    return change_runs(found, "icao", ["requested_at", "run_stamp"],
                       ["name", "state", "iata", "city", "latitude", "longitude"],
                       "requested_at")


def found_airports(responses: DataFrame) -> DataFrame:
    """Every found response of every lookup run, as the original reports read them."""
    return (parse_responses(responses).where(F.col("outcome") == FOUND)
            .select("icao", "name", "state"))


# ---------------------------------------------------------------- jobs


def split_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_codes(T.registry(spark, tables_dir))


def airline_dim_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airline_dim_latest(T.registry(spark, tables_dir)).select(
        "icao", "iata", "airline_name", "tax_id", "activities", "email",
        "decision_date", "valid_until", "landing_file", "landed_at")


def airline_registry_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airline_registry_history(T.registry(spark, tables_dir)).select(
        "icao", "version", *HISTORY_ATTRIBUTES, "valid_from", "valid_to", "is_current")


def parse_json_payload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_json_payload(T.responses(spark, tables_dir))


def lookup_found_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_found(T.responses(spark, tables_dir)).select(
        "icao", "name", "state", "iata", "city", "latitude", "longitude",
        "run_stamp", "requested_at")


def lookup_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_rejects(T.responses(spark, tables_dir))


def airport_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_history(T.responses(spark, tables_dir)).select(
        "icao", "version", "name", "state", "iata", "city", "latitude", "longitude",
        "valid_from", "valid_to", "is_current")
