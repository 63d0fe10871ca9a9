"""Route and airport-activity reports.

The two questions the pipeline answers: which route does each airline fly
most, and which airline is most active at each airport.  Flights are read
once per report; counting happens before any join, so the joins see one row
per group rather than one per flight, and the dimensions (a few thousand
rows) are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith import tables as T
from aerolith.operators.ranking import ties_per_group, top_per_group
from aerolith.plans.dimensions import airline_dim_latest, lookup_found

ACTIVITY_COLUMNS = ["airport_icao", "airport_name", "year", "airline_icao",
                    "airline_name", "departures", "arrivals", "movements"]

# ---------------------------------------------------------------- counting


def route_counts(flights: DataFrame) -> DataFrame:
    """Flights per airline and directed route; null codes form their own groups."""
    return (flights.groupBy("airline_icao", "origin_icao", "dest_icao")
                   .agg(F.count(F.lit(1)).alias("flights")))


def flown_route_counts(flights: DataFrame) -> DataFrame:
    """Route counts over rows with airline, origin and destination all present."""
    complete = flights.where(F.col("airline_icao").isNotNull()
                             & F.col("origin_icao").isNotNull()
                             & F.col("dest_icao").isNotNull())
    return route_counts(complete)


def route_column_maxima(flights: DataFrame) -> DataFrame:
    """Per airline: the largest route count, and independently the largest codes."""
    return (route_counts(flights).groupBy("airline_icao")
            .agg(F.max("flights").alias("max_flights"),
                 F.max("origin_icao").alias("max_origin"),
                 F.max("dest_icao").alias("max_dest")))


def movements(flights: DataFrame, period: F.Column) -> DataFrame:
    """Departures and arrivals per (airport, airline, period) in one pass.

    Each flight with an airline and an actual departure emits one movement at
    its origin and one at its destination, and a single aggregation counts
    both sides.  The period is taken from the actual departure for both ends.
    """
    base = (flights.where(F.col("airline_icao").isNotNull() & F.col("departed_at").isNotNull())
                   .select("airline_icao", period.alias("period"), "origin_icao", "dest_icao"))
    ends = base.select(
        "airline_icao", "period",
        F.inline(F.array(
            F.struct(F.col("origin_icao").alias("airport_icao"), F.lit(1).alias("dep"),
                     F.lit(0).alias("arr")),
            F.struct(F.col("dest_icao").alias("airport_icao"), F.lit(0).alias("dep"),
                     F.lit(1).alias("arr")))))
    return (ends.where(F.col("airport_icao").isNotNull())
                .groupBy("airport_icao", "airline_icao", "period")
                .agg(F.sum("dep").cast("long").alias("departures"),
                     F.sum("arr").cast("long").alias("arrivals"))
                .withColumn("movements", F.col("departures") + F.col("arrivals")))


def yearly_movements(flights: DataFrame) -> DataFrame:
    return movements(flights, F.year("departed_at")).withColumnRenamed("period", "year")


def departures_by_year(flights: DataFrame) -> DataFrame:
    """Departures per origin airport, airline and year of actual departure."""
    return (flights.where(F.col("origin_icao").isNotNull() & F.col("airline_icao").isNotNull()
                          & F.col("departed_at").isNotNull())
                   .groupBy(F.col("origin_icao").alias("airport_icao"), "airline_icao",
                            F.year("departed_at").alias("year"))
                   .agg(F.count(F.lit(1)).alias("departures")))


def arrivals_by_year(flights: DataFrame) -> DataFrame:
    """Arrivals per destination airport, airline and year of actual departure."""
    return (flights.where(F.col("dest_icao").isNotNull() & F.col("airline_icao").isNotNull()
                          & F.col("departed_at").isNotNull())
                   .groupBy(F.col("dest_icao").alias("airport_icao"), "airline_icao",
                            F.year("departed_at").alias("year"))
                   .agg(F.count(F.lit(1)).alias("arrivals")))


def distinct_endpoints(flights: DataFrame) -> DataFrame:
    """Every code used as origin or destination (null once), with its roles."""
    ends = flights.select(F.inline(F.array(
        F.struct(F.col("origin_icao").alias("icao"), F.lit(True).alias("o"), F.lit(False).alias("d")),
        F.struct(F.col("dest_icao").alias("icao"), F.lit(False).alias("o"), F.lit(True).alias("d")))))
    return ends.groupBy("icao").agg(F.max("o").alias("as_origin"),
                                    F.max("d").alias("as_destination"))


# ---------------------------------------------------------------- reports


def _airline_names(registry: DataFrame) -> DataFrame:
    return airline_dim_latest(registry).select(
        F.col("icao").alias("airline_icao"), "airline_name")


def _airports(responses: DataFrame) -> DataFrame:
    return lookup_found(responses).select("icao", "name", "state")


def top_route_ties(flights: DataFrame) -> DataFrame:
    """Every route tied for the highest flight count of its airline."""
    return ties_per_group(flown_route_counts(flights), ["airline_icao"], "flights")


def top_route(flights: DataFrame, registry: DataFrame, responses: DataFrame) -> DataFrame:
    """Most-flown route of each airline with names and states of both airports.

    Ties go to the smallest origin, then the smallest destination.
    """
    return top_route_with(flights, _airline_names(registry), _airports(responses))


def top_route_with(flights: DataFrame, airline_names: DataFrame, airports: DataFrame) -> DataFrame:
    """``top_route`` against prepared dimensions: (airline_icao, airline_name) and
    (icao, name, state), one row per code."""
    return top_route_of(flown_route_counts(flights), airline_names, airports)


def top_route_of(counts: DataFrame, airline_names: DataFrame, airports: DataFrame) -> DataFrame:
    """``top_route`` from the flights counted per airline and route, all three codes present."""
    best = top_per_group(counts, ["airline_icao"],
                         [F.col("flights").desc(), F.col("origin_icao"), F.col("dest_icao")])
    origin = airports.select(F.col("icao").alias("origin_icao"),
                             F.col("name").alias("origin_name"),
                             F.col("state").alias("origin_state"))
    dest = airports.select(F.col("icao").alias("dest_icao"),
                           F.col("name").alias("dest_name"),
                           F.col("state").alias("dest_state"))
    return (best.join(airline_names, "airline_icao", "left")
                .join(origin, "origin_icao", "left")
                .join(dest, "dest_icao", "left")
                .select("airline_icao", "airline_name", "origin_icao", "origin_name",
                        "origin_state", "dest_icao", "dest_name", "dest_state", "flights"))


def airport_activity(flights: DataFrame, registry: DataFrame, responses: DataFrame) -> DataFrame:
    """Departures, arrivals and movements per airport, airline and year, with names."""
    counts = yearly_movements(flights)
    names = _airports(responses).select(F.col("icao").alias("airport_icao"),
                                        F.col("name").alias("airport_name"))
    return (counts.join(names, "airport_icao", "left")
                  .join(_airline_names(registry), "airline_icao", "left")
                  .select(*ACTIVITY_COLUMNS))


def leading_airline(flights: DataFrame, registry: DataFrame, responses: DataFrame) -> DataFrame:
    """The airline with the most movements at each airport and year.

    The winner is chosen on the counts alone, before the names are joined, so
    the joins touch one row per airport and year.
    """
    return leading_airline_with(flights, _airline_names(registry), _airports(responses))


def leading_airline_with(flights: DataFrame, airline_names: DataFrame,
                         airports: DataFrame) -> DataFrame:
    """``leading_airline`` against prepared dimensions (see ``top_route_with``)."""
    return leading_airline_of(yearly_movements(flights), airline_names, airports)


def leading_airline_of(counts: DataFrame, airline_names: DataFrame, airports: DataFrame) -> DataFrame:
    """``leading_airline`` from counted movements (see ``yearly_movements``)."""
    best = top_per_group(counts, ["airport_icao", "year"],
                         [F.col("movements").desc(), F.col("airline_icao")])
    names = airports.select(F.col("icao").alias("airport_icao"), F.col("name").alias("airport_name"))
    return (best.join(names, "airport_icao", "left")
                .join(airline_names, "airline_icao", "left")
                .select(*ACTIVITY_COLUMNS))


PREVIEW_ROWS = 20


def report_preview(leading: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first rows of the leading-airline report in a stated total order."""
    return leading.orderBy(F.col("movements").desc(), F.col("airport_icao"),
                           F.col("year")).limit(rows)


# ---------------------------------------------------------------- jobs


def route_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_counts(T.flights(spark, tables_dir))


def route_column_maxima_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_column_maxima(T.flights(spark, tables_dir))


def departures_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return departures_by_year(T.flights(spark, tables_dir))


def arrivals_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrivals_by_year(T.flights(spark, tables_dir))


def distinct_endpoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_endpoints(T.flights(spark, tables_dir))


def top_route_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_route_ties(T.flights(spark, tables_dir))


def top_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_route(T.flights(spark, tables_dir), T.registry(spark, tables_dir),
                     T.responses(spark, tables_dir))


def airport_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_activity(T.flights(spark, tables_dir), T.registry(spark, tables_dir),
                            T.responses(spark, tables_dir))


def leading_airline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leading_airline(T.flights(spark, tables_dir), T.registry(spark, tables_dir),
                           T.responses(spark, tables_dir))


def report_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_preview(leading_airline_job(spark, tables_dir))
