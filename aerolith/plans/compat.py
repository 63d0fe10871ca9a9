"""The two original reports, reproduced exactly as first coded, defects included.

They differ from ``reports`` on purpose and are kept separate so that
results produced by the earlier implementation can be reconciled:

* the route report takes, per airline, the alphabetically largest origin and,
  independently, the largest destination - not the most-flown route;
* the activity report drops airport/airline/year groups that only depart or
  only arrive, hides the year, and multiplies rows by repeated dimension rows
  (every registry delivery and every lookup run).

Both are published as temporary views under their historical names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith import tables as T
from aerolith.plans.dimensions import found_airports, registered_airlines
from aerolith.plans.reports import yearly_movements

ROUTE_VIEW = "vra_cia_aerod"
ACTIVITY_VIEW = "atuacao_view"


def top_route_compat(flights: DataFrame, registry: DataFrame, responses: DataFrame) -> DataFrame:
    """Per airline code (null included): largest origin and largest destination, labelled."""
    maxima = (flights.groupBy("airline_icao")
                     .agg(F.max("origin_icao").alias("max_origin"),
                          F.max("dest_icao").alias("max_dest")))
    airlines = registered_airlines(registry)
    airports = found_airports(responses)
    orig = airports.select(F.col("icao").alias("icao_aerod_orig"),
                           F.col("name").alias("nome_aerod_orig"),
                           F.col("state").alias("estado_aerod_orig"))
    dest = airports.select(F.col("icao").alias("icao_aerod_dest"),
                           F.col("name").alias("nome_aerod_dest"),
                           F.col("state").alias("estado_aerod_dest"))
    return (maxima
            .join(airlines, maxima["airline_icao"] == airlines["icao"], "left")
            .join(orig, F.col("max_origin") == F.col("icao_aerod_orig"), "left")
            .join(dest, F.col("max_dest") == F.col("icao_aerod_dest"), "left")
            .select(F.col("airline_name").alias("razao_social"), "nome_aerod_orig",
                    "icao_aerod_orig", "estado_aerod_orig", "nome_aerod_dest",
                    "icao_aerod_dest", "estado_aerod_dest"))


def airport_activity_compat(flights: DataFrame, registry: DataFrame,
                            responses: DataFrame) -> DataFrame:
    """Departures and arrivals per airport and airline, two-sided groups only.

    The original counted both sides in two scans and inner-joined them; one
    aggregation over both ends, keeping groups where both counts are
    positive, gives the same groups from a single scan.
    """
    both = yearly_movements(flights).where((F.col("departures") > 0) & (F.col("arrivals") > 0))
    airports = found_airports(responses)
    airlines = registered_airlines(registry)
    return (both
            .join(airports, both["airport_icao"] == airports["icao"], "inner")
            .join(airlines, both["airline_icao"] == airlines["icao"], "inner")
            .select(F.col("name").alias("nome_aerodromo"),
                    airports["icao"].alias("icao_aerodromo"),
                    F.col("airline_name").alias("cia_aerea"),
                    F.col("departures").alias("rota_origem"),
                    F.col("arrivals").alias("rota_destino"),
                    F.col("movements").alias("pousos_e_decolagens")))


def top_route_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = top_route_compat(T.flights(spark, tables_dir), T.registry(spark, tables_dir),
                              T.responses(spark, tables_dir))
    result.createOrReplaceTempView(ROUTE_VIEW)
    return result


def airport_activity_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = airport_activity_compat(T.flights(spark, tables_dir),
                                     T.registry(spark, tables_dir),
                                     T.responses(spark, tables_dir))
    result.createOrReplaceTempView(ACTIVITY_VIEW)
    return result
