"""Planned connections between flights of one airline, and those lost to delays and cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith import tables as T
from aerolith.functions import CANCELLED, whole_minutes_between
from aerolith.plans.flights import flights_curated
from aerolith.session import work_dir

SHORTEST, LONGEST = 30, 180  # minutes between a planned arrival and the departure it connects to


def missed_connections(flights: DataFrame) -> DataFrame:
    """Per airport and year: planned connections, and whether they were kept, missed or cannot be judged.

    ``flights`` are curated.  Two flights connect if the second leaves the airport where the first
    arrives, ``SHORTEST`` to ``LONGEST`` minutes later by schedule, and does not lead back.  Time is
    cut into slots as long as that span, so an arrival meets the departures of two slots only, and
    a busy hub is spread over as many join keys as it has slots.
    """
    def slot(at, minutes):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.floor((whole_minutes_between(epoch, at) + minutes) / (LONGEST - SHORTEST))

    cancelled = F.col("situation") == CANCELLED
    first = flights.where("scheduled_arrival IS NOT NULL").select(
        "airline_icao", F.col("dest_icao").alias("airport_icao"), F.col("origin_icao").alias("came_from"),
        "scheduled_arrival", "arrived_at", cancelled.alias("first_cancelled"),
        F.explode(F.array_distinct(F.array(slot(F.col("scheduled_arrival"), SHORTEST),
                                           slot(F.col("scheduled_arrival"), LONGEST)))).alias("slot"))
    second = flights.select(
        "airline_icao", F.col("origin_icao").alias("airport_icao"), F.col("dest_icao").alias("leads_to"),
        "scheduled_departure", "departed_at", cancelled.alias("second_cancelled"),
        slot(F.col("scheduled_departure"), 0).alias("slot"))
    planned = first.join(second, ["airline_icao", "airport_icao", "slot"]).where(
        (F.col("came_from") != F.col("leads_to")) & F.expr(
            f"scheduled_departure BETWEEN scheduled_arrival + INTERVAL '{SHORTEST}' MINUTE"
            f" AND scheduled_arrival + INTERVAL '{LONGEST}' MINUTE"))
    in_time = F.expr(f"departed_at >= arrived_at + INTERVAL '{SHORTEST}' MINUTE")
    outcome = (F.when(F.col("first_cancelled") | F.col("second_cancelled"), "missed")
               .when(F.col("arrived_at").isNull() | F.col("departed_at").isNull(), "unknown")
               .when(in_time, "kept").otherwise("missed"))
    return (planned.select("airport_icao", F.year("scheduled_arrival").alias("year"), outcome.alias("outcome"))
            .groupBy("airport_icao", "year")
            .agg(F.count(F.lit(1)).alias("connections"),
                 *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in ("kept", "missed", "unknown")])
            .withColumn("missed_share", F.try_divide("missed", F.col("kept") + F.col("missed"))))


def missed_connections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missed_connections(flights_curated(spark, T.flights(spark, tables_dir), work_dir(spark, "connections")))
