"""How the dimensions cover the flights, and what each landed file delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith import tables as T
from aerolith.functions import parse_day_month_year, parse_responses
from aerolith.functions.codes import icao_token
from aerolith.functions.payload import FOUND
from aerolith.plans.dimensions import airline_dim_latest, lookup_found
from aerolith.plans.flights import flown


def endpoint_counts(flights: DataFrame) -> DataFrame:
    """Rows per non-null airport code, counting its uses as origin plus destination."""
    ends = flights.select(F.explode(F.array("origin_icao", "dest_icao")).alias("icao"))
    return (ends.where(F.col("icao").isNotNull())
                .groupBy("icao").agg(F.count(F.lit(1)).alias("flights")))


def codes_to_fetch(flights: DataFrame, responses: DataFrame) -> DataFrame:
    """Flight airport codes that no lookup has found yet: the next batch to request."""
    found = (parse_responses(responses).where(F.col("outcome") == FOUND)
             .select(F.col("request_icao").alias("icao")).distinct())
    return endpoint_counts(flights).join(found, "icao", "left_anti")


def airport_coverage(flights: DataFrame, responses: DataFrame) -> DataFrame:
    """Codes in flights, in the airport dimension, or both."""
    left = endpoint_counts(flights).select("icao", F.lit(True).alias("in_flights"))
    right = lookup_found(responses).select("icao", F.lit(True).alias("in_airports"))
    return (left.join(right, "icao", "full")
                .select("icao", F.coalesce("in_flights", F.lit(False)).alias("in_flights"),
                        F.coalesce("in_airports", F.lit(False)).alias("in_airports")))


def unregistered_airline_flights(flights: DataFrame, registry: DataFrame) -> DataFrame:
    """Airline codes that fly but match no registry ICAO token exactly."""
    registered = (registry.select(icao_token(F.col("icao_iata")).alias("airline_icao"))
                          .where(F.col("airline_icao").isNotNull()).distinct())
    per_airline = (flights.where(F.col("airline_icao").isNotNull())
                          .groupBy("airline_icao")
                          .agg(F.count(F.lit(1)).alias("flights"),
                               F.min("scheduled_departure").alias("first_departure"),
                               F.max("scheduled_departure").alias("last_departure")))
    return per_airline.join(registered, "airline_icao", "left_anti")


def flights_after_authorisation_expiry(flights: DataFrame, registry: DataFrame) -> DataFrame:
    """Flown flights scheduled after the airline's authorisation expired."""
    expiry = (airline_dim_latest(registry)
              .select(F.col("icao").alias("airline_icao"),
                      parse_day_month_year(F.col("valid_until")).alias("expiry"))
              .where(F.col("expiry").isNotNull()))
    return (flown(flights, []).select("airline_icao", "scheduled_departure")
            .join(expiry, "airline_icao")
            .where(F.to_date("scheduled_departure") > F.col("expiry"))
            .groupBy("airline_icao", "expiry")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.max("scheduled_departure").alias("last_departure")))


def registry_authorisation_timeline(registry: DataFrame) -> DataFrame:
    """Per airline code, the unbroken periods in which any registry entry authorises it.

    An entry counts from its decision date to its last valid day, or without end if it names
    no such day.  Periods that overlap or touch are one.
    """
    never = 10_000_000  # a day number beyond every calendar date
    first, last = (F.unix_date(parse_day_month_year(F.col(c))) for c in ("decision_date", "valid_until"))
    entries = (registry.select(icao_token(F.col("icao_iata")).alias("icao"), first.alias("first"),
                               F.coalesce(last, F.lit(never)).alias("last"))
                       .where("icao IS NOT NULL AND first <= last")
                       .groupBy("icao", "first").agg(F.max("last").alias("last")))
    in_order = Window.partitionBy("icao").orderBy("first")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (entries.withColumn("opens", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
                   .withColumn("period", F.sum("opens").over(in_order))
                   .groupBy("icao", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                   .select("icao", F.date_from_unix_date("first").alias("authorised_from"),
                           F.when(F.col("last") < never, F.date_from_unix_date("last")).alias("authorised_to")))


def registry_authorisation_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_authorisation_timeline(T.registry(spark, tables_dir))


def source_manifest(landing: DataFrame, flights: DataFrame, registry: DataFrame) -> DataFrame:
    """Per landed file: kind, landing time and the records it delivered (0 if none)."""
    counts = (flights.select("landing_file", F.lit(1).alias("_f"), F.lit(0).alias("_r"))
              .unionByName(registry.select("landing_file", F.lit(0).alias("_f"), F.lit(1).alias("_r")))
              .groupBy("landing_file")
              .agg(F.sum("_f").cast("long").alias("_flights"), F.sum("_r").cast("long").alias("_registry")))
    joined = landing.select("file_name", "kind", "landed_at").join(
        counts, F.col("file_name") == F.col("landing_file"), "full")
    f, r = F.coalesce("_flights", F.lit(0)), F.coalesce("_registry", F.lit(0))
    records = (F.when(F.col("kind") == "vra", f).when(F.col("kind") == "air_cia", r)
               .otherwise(f + r))
    return joined.select(F.coalesce("file_name", "landing_file").alias("file_name"),
                         "kind", "landed_at", records.cast("long").alias("records"))


def codes_to_fetch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes_to_fetch(T.flights(spark, tables_dir), T.responses(spark, tables_dir))


def airport_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_coverage(T.flights(spark, tables_dir), T.responses(spark, tables_dir))


def unregistered_airline_flights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unregistered_airline_flights(T.flights(spark, tables_dir), T.registry(spark, tables_dir))


def flights_after_authorisation_expiry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights_after_authorisation_expiry(T.flights(spark, tables_dir),
                                              T.registry(spark, tables_dir))


def source_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_manifest(T.landing_files(spark, tables_dir), T.flights(spark, tables_dir),
                           T.registry(spark, tables_dir))
