"""Approximate aggregates with stated error bounds.

* Quantiles use ``percentile_approx`` (a mergeable quantile summary): the
  returned value is one of the group's values and its rank error is at most
  ``n / accuracy``.
* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which merge
  map-side, so a hot airline never needs its full set of routes in one task.
  Small sets stay in the sketch's exact list mode.
* Heavy hitters come from the exact route counts: partial aggregation
  already bounds the shuffle by the number of distinct routes, so the
  estimate carries no error at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith import tables as T
from aerolith.functions import whole_minutes_between
from aerolith.plans.flights import flown

QUANTILE_ACCURACY = 10_000          # rank error <= n / 10,000
HLL_LG_CONFIG_K = 14                # relative standard error about 0.8%
HEAVY_HITTER_SHARE = 0.005


def delay_quantiles_approx(flights: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per airline."""
    delays = (flown(flights, ["departed_at"]).where(F.col("departed_at").isNotNull())
              .select("airline_icao",
                      whole_minutes_between(F.col("scheduled_departure"),
                                            F.col("departed_at")).alias("delay")))
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return (delays.groupBy("airline_icao")
                  .agg(F.count(F.lit(1)).alias("measured"), q.alias("_q"))
                  .select("airline_icao", "measured",
                          F.col("_q")[0].cast("double").alias("p50_delay_min"),
                          F.col("_q")[1].cast("double").alias("p90_delay_min")))


def distinct_routes_approx(flights: DataFrame, lg_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Approximate distinct directed routes and distinct airports per airline.

    Each flight contributes its two airports and its route hash; a sketch
    ignores repeated items, so one pass over the exploded ends feeds both.
    """
    complete = flights.where(F.col("airline_icao").isNotNull() & F.col("origin_icao").isNotNull()
                             & F.col("dest_icao").isNotNull())
    ends = complete.select("airline_icao",
                           F.xxhash64("origin_icao", "dest_icao").alias("route"),
                           F.explode(F.array("origin_icao", "dest_icao")).alias("airport"))
    return (ends.groupBy("airline_icao")
                .agg(F.hll_sketch_agg("route", lg_k).alias("_r"),
                     F.hll_sketch_agg("airport", lg_k).alias("_a"))
                .select("airline_icao",
                        F.hll_sketch_estimate("_r").alias("approx_routes"),
                        F.hll_sketch_estimate("_a").alias("approx_airports")))


def heavy_route_hitters(flights: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Directed routes carrying at least ``min_share`` of all flight records."""
    complete = flights.where(F.col("origin_icao").isNotNull() & F.col("dest_icao").isNotNull())
    counts = (complete.groupBy("origin_icao", "dest_icao")
                      .agg(F.count(F.lit(1)).alias("est_flights")))
    total = complete.count()
    return (counts.where(F.col("est_flights") >= F.lit(min_share * total))
                  .withColumn("share", F.col("est_flights") / F.lit(float(total) if total else 1.0)))


def delay_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_quantiles_approx(T.flights(spark, tables_dir))


def distinct_routes_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_routes_approx(T.flights(spark, tables_dir))


def heavy_route_hitters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_route_hitters(T.flights(spark, tables_dir))
