"""Operational analytics over the curated flights.

Most measures use the latest version of each flight (``flights_upsert``), so
revisions and resent files never double count.  Every job aggregates before
it joins or ranks; windows run over aggregated rows (one per airline and day,
route and year, ...) rather than over raw flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith import tables as T
from aerolith.functions import CANCELLED, FLOWN, minutes_between, month_start
from aerolith.operators.ranking import top_per_group
from aerolith.plans.dimensions import airline_registry_history, airport_history, lookup_found
from aerolith.plans.flights import flights_upsert, flown, latest_flights
from aerolith.plans.reports import movements

ON_TIME_MINUTES = 15


def _count(condition=None):
    return F.count(F.lit(1)) if condition is None else F.count(F.when(condition, 1))


def monthly_airline_flights(flights: DataFrame) -> DataFrame:
    """Scheduled flights per airline and month, split by status."""
    latest = latest_flights(flights, [])
    return (latest.groupBy("airline_icao", month_start(F.col("scheduled_departure")).alias("month"))
                  .agg(_count().alias("flights"),
                       _count(F.col("status") == FLOWN).alias("flown"),
                       _count(F.col("status") == CANCELLED).alias("cancelled"))
                  .withColumn("other", F.col("flights") - F.col("flown") - F.col("cancelled"))
                  .select("airline_icao", "month", "flights", "flown", "cancelled", "other"))


def on_time_performance(flights: DataFrame, on_time_minutes: int = ON_TIME_MINUTES) -> DataFrame:
    """Share of flown flights departing at most ``on_time_minutes`` late, and the mean delay."""
    measured = flown(flights, ["departed_at"]).where(F.col("departed_at").isNotNull())
    delay = minutes_between(F.col("scheduled_departure"), F.col("departed_at"))
    return (measured.select("airline_icao", month_start(F.col("scheduled_departure")).alias("month"),
                            delay.alias("delay"))
                    .groupBy("airline_icao", "month")
                    .agg(_count().alias("measured"),
                         _count(F.col("delay") <= on_time_minutes).alias("on_time"),
                         F.avg("delay").alias("avg_delay_min"))
                    .withColumn("on_time_share", F.col("on_time") / F.col("measured"))
                    .select("airline_icao", "month", "measured", "on_time", "on_time_share",
                            "avg_delay_min"))


def cancellation_rate_by_route(flights: DataFrame) -> DataFrame:
    """Cancellation rate per directed route."""
    latest = latest_flights(flights, ["origin_icao", "dest_icao"]).where(F.col("origin_icao").isNotNull()
                                           & F.col("dest_icao").isNotNull())
    return (latest.groupBy("origin_icao", "dest_icao")
                  .agg(_count().alias("flights"),
                       _count(F.col("status") == CANCELLED).alias("cancelled"))
                  .withColumn("cancel_rate", F.col("cancelled") / F.col("flights")))


def airport_hourly_peak(flights: DataFrame) -> DataFrame:
    """Busiest planned hour per airport and year (departures plus arrivals)."""
    planned = latest_flights(flights, ["origin_icao", "dest_icao", "scheduled_arrival"]).where(
        F.col("status").isNull() | (F.col("status") != CANCELLED))
    ends = planned.select(F.inline(F.array(
        F.struct(F.col("origin_icao").alias("airport_icao"),
                 F.col("scheduled_departure").alias("at")),
        F.struct(F.col("dest_icao").alias("airport_icao"),
                 F.col("scheduled_arrival").alias("at")))))
    counts = (ends.where(F.col("airport_icao").isNotNull() & F.col("at").isNotNull())
                  .groupBy("airport_icao", F.year("at").alias("year"), F.hour("at").alias("peak_hour"))
                  .agg(_count().alias("movements")))
    return top_per_group(counts, ["airport_icao", "year"],
                         [F.col("movements").desc(), F.col("peak_hour")])


def route_market_share(flights: DataFrame) -> DataFrame:
    """Each airline's share of flown flights per directed route and year."""
    per_airline = (flown(flights, ["origin_icao", "dest_icao"])
                   .where(F.col("origin_icao").isNotNull() & F.col("dest_icao").isNotNull())
                   .groupBy("origin_icao", "dest_icao",
                            F.year("scheduled_departure").alias("year"), "airline_icao")
                   .agg(_count().alias("flights")))
    route_year = Window.partitionBy("origin_icao", "dest_icao", "year")
    return per_airline.withColumn("share", F.col("flights") / F.sum("flights").over(route_year))


def airline_network_reach(flights: DataFrame) -> DataFrame:
    """Distinct airports served and distinct directed routes flown, per airline.

    Flown flights are first reduced to one row per (airline, origin,
    destination); both distinct counts are taken from those rows.
    """
    routes = (flown(flights, ["origin_icao", "dest_icao"]).groupBy("airline_icao", "origin_icao", "dest_icao")
                            .agg(_count().alias("n")))
    per_route = (routes.groupBy("airline_icao")
                       .agg(_count(F.col("origin_icao").isNotNull()
                                   & F.col("dest_icao").isNotNull()).alias("routes"),
                            F.sum("n").alias("flights")))
    airports = (routes.select("airline_icao",
                              F.explode(F.array("origin_icao", "dest_icao")).alias("icao"))
                      .where(F.col("icao").isNotNull())
                      .groupBy("airline_icao")
                      .agg(F.count_distinct("icao").alias("airports")))
    return (per_route.join(airports, "airline_icao", "left")
                     .select("airline_icao", F.coalesce("airports", F.lit(0)).alias("airports"),
                             "routes", "flights"))


def airport_yoy_growth(flights: DataFrame) -> DataFrame:
    """Flown movements per airport and year, and the change on the year before."""
    ends = flown(flights, ["origin_icao", "dest_icao"]).select(F.year("scheduled_departure").alias("year"),
                                 F.explode(F.array("origin_icao", "dest_icao")).alias("airport_icao"))
    yearly = (ends.where(F.col("airport_icao").isNotNull())
                  .groupBy("airport_icao", "year").agg(_count().alias("movements")))
    before = Window.partitionBy("airport_icao").orderBy("year")
    follows = F.lag("year").over(before) == F.col("year") - 1
    return (yearly.withColumn("prev_movements", F.when(follows, F.lag("movements").over(before)))
                  .withColumn("growth", (F.col("movements") - F.col("prev_movements"))
                              / F.col("prev_movements")))


def leading_airline_by_month(flights: DataFrame) -> DataFrame:
    """Most active airline per airport and month of actual departure."""
    counts = movements(flights, month_start(F.col("departed_at"))).withColumnRenamed("period", "month")
    best = top_per_group(counts, ["airport_icao", "month"],
                         [F.col("movements").desc(), F.col("airline_icao")])
    return best.select("airport_icao", "month", "airline_icao", "departures", "arrivals", "movements")


def interstate_flows(flights: DataFrame, responses: DataFrame) -> DataFrame:
    """Flown flights between the states of both ends, per year."""
    states = lookup_found(responses).select("icao", "state")
    origin = states.select(F.col("icao").alias("origin_icao"), F.col("state").alias("origin_state"))
    dest = states.select(F.col("icao").alias("dest_icao"), F.col("state").alias("dest_state"))
    return (flown(flights, ["origin_icao", "dest_icao"]).select("origin_icao", "dest_icao", "scheduled_departure")
            .join(origin, "origin_icao").join(dest, "dest_icao")
            .groupBy("origin_state", "dest_state", F.year("scheduled_departure").alias("year"))
            .agg(_count().alias("flights")))


ROLLING_DAYS = 7


def airline_daily_rolling(flights: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Daily flown flights per airline and the total over the trailing ``days`` days."""
    daily = (flown(flights, []).groupBy("airline_icao", F.to_date("scheduled_departure").alias("day"))
                           .agg(_count().alias("flights")))
    trailing = (Window.partitionBy("airline_icao").orderBy(F.unix_date("day"))
                .rangeBetween(-(days - 1), Window.currentRow))
    return daily.withColumn("rolling_7d", F.sum("flights").over(trailing))


TOP_ROUTES = 100


def top_routes_global(flights: DataFrame, k: int = TOP_ROUTES) -> DataFrame:
    """The ``k`` busiest directed routes over all airlines, ties at the cut kept.

    Spark evaluates the rank filter with a partial per-partition limit before
    the single ranking step, so only candidate rows reach it.
    """
    counts = (flown(flights, ["origin_icao", "dest_icao"]).where(F.col("origin_icao").isNotNull() & F.col("dest_icao").isNotNull())
                            .groupBy("origin_icao", "dest_icao").agg(_count().alias("flights")))
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.col("flights").desc())))
    return ranked.where(F.col("rank") <= k)


def block_time_stats(flights: DataFrame) -> DataFrame:
    """Scheduled and actual block times per directed route, in minutes."""
    rows = (flown(flights, ["origin_icao", "dest_icao", "departed_at", "arrived_at", "scheduled_arrival"])
            .where(F.col("origin_icao").isNotNull() & F.col("dest_icao").isNotNull()
                   & F.col("departed_at").isNotNull() & F.col("arrived_at").isNotNull()
                   & (F.col("arrived_at") >= F.col("departed_at")))
            .select("origin_icao", "dest_icao",
                    minutes_between(F.col("departed_at"), F.col("arrived_at")).alias("actual"),
                    minutes_between(F.col("scheduled_departure"),
                                    F.col("scheduled_arrival")).alias("planned")))
    return (rows.groupBy("origin_icao", "dest_icao")
                .agg(_count().alias("flights"),
                     F.median("actual").alias("median_actual_min"),
                     F.avg("actual").alias("mean_actual_min"),
                     F.avg("planned").alias("mean_planned_min")))


def airport_delay_summary(flights: DataFrame, threshold: int = ON_TIME_MINUTES) -> DataFrame:
    """Departures measured, mean delay and delays over ``threshold`` minutes, per origin and year."""
    rows = (flown(flights, ["origin_icao", "departed_at"])
            .where(F.col("origin_icao").isNotNull() & F.col("departed_at").isNotNull())
            .select("origin_icao", F.year("scheduled_departure").alias("year"),
                    minutes_between(F.col("scheduled_departure"), F.col("departed_at")).alias("delay")))
    return (rows.groupBy("origin_icao", "year")
                .agg(_count().alias("departures"), F.avg("delay").alias("avg_delay_min"),
                     _count(F.col("delay") > threshold).alias("delayed_15")))


def justification_breakdown(flights: DataFrame) -> DataFrame:
    """How often each justification code is given, per airline and year."""
    latest = latest_flights(flights, ["justification_code"]).where(F.col("justification_code").isNotNull())
    return (latest.groupBy("airline_icao", F.year("scheduled_departure").alias("year"),
                           "justification_code")
                  .agg(_count().alias("flights"),
                       _count(F.col("status") == CANCELLED).alias("cancelled")))


# ---------------------------------------------------------------- jobs


def delay_propagation(flights: DataFrame) -> DataFrame:
    """Per airline and day: late arrivals, and how many a late departure of the airline follows.

    A departure follows if another flight leaves the same airport at most two hours after the
    arrival.  Departures of the first two hours of a day also count for the day before, so each
    window covers one airline, airport and day, however busy the hub.
    """
    late = F.expr(f"INTERVAL '{ON_TIME_MINUTES}' MINUTE")
    done = flown(flights, ["origin_icao", "dest_icao", "departed_at", "scheduled_arrival", "arrived_at"])
    arrives = F.col("arrived_at") > F.col("scheduled_arrival") + late
    departs = F.col("departed_at") > F.col("scheduled_departure") + late
    # A flight back to its own origin must not count as its own follower.
    own = departs & (F.col("origin_icao") == F.col("dest_icao")) & F.expr(
        "departed_at BETWEEN arrived_at AND arrived_at + INTERVAL '2' HOUR")
    arrivals = done.where(arrives & F.col("dest_icao").isNotNull()).select(
        "airline_icao", F.col("dest_icao").alias("airport"), F.col("arrived_at").alias("at"),
        F.to_date("arrived_at").alias("day"), F.lit(0).alias("departures"),
        F.coalesce(own, F.lit(False)).cast("int").alias("own"))
    day = F.to_date("departed_at")
    days = F.when(F.hour("departed_at") < 2, F.array(day, F.date_sub(day, 1))).otherwise(F.array(day))
    departures = done.where(departs & F.col("origin_icao").isNotNull()).select(
        "airline_icao", F.col("origin_icao").alias("airport"), F.col("departed_at").alias("at"),
        F.explode(days).alias("day"), F.lit(1).alias("departures"), F.lit(None).cast("int").alias("own"))
    within = F.expr("""sum(departures) OVER (PARTITION BY airline_icao, airport, day ORDER BY at
                       RANGE BETWEEN CURRENT ROW AND INTERVAL '2' HOUR FOLLOWING)""")
    return (arrivals.unionByName(departures).withColumn("within", within)
            .where(F.col("own").isNotNull())
            .groupBy("airline_icao", "day")
            .agg(_count().alias("late_arrivals"), _count(F.col("within") > F.col("own")).alias("followed"))
            .withColumn("followed_share", F.col("followed") / F.col("late_arrivals")))


def leading_airline_restatements(flights: DataFrame) -> DataFrame:
    """Changes of each airport's and year's leading airline from one monthly refresh to the next.

    A refresh sees what landed before its month began.  Counts only grow, so the leader at a
    refresh is the best of all counts reached until then; ties go to the smallest airline code.
    """
    seen_at = F.add_months(month_start(F.col("landed_at")), 1)
    landed = movements(flights, F.struct(F.year("departed_at").alias("year"), seen_at.alias("refresh"))).select(
        "airport_icao", "airline_icao", "period.*", "movements")
    so_far = Window.partitionBy("airport_icao", "year", "airline_icao").orderBy("refresh")
    group = Window.partitionBy("airport_icao", "year").orderBy("refresh")
    best = F.min(F.struct((-F.col("reached")).alias("less"), "airline_icao"))
    return (landed.withColumn("reached", F.sum("movements").over(so_far))
            .groupBy("airport_icao", "year", "refresh").agg(best.alias("best"))
            .withColumn("best", F.min("best").over(group))
            .withColumn("previous_airline_icao", F.lag("best.airline_icao").over(group))
            .where(~F.col("previous_airline_icao").eqNullSafe(F.col("best.airline_icao")))
            .select("airport_icao", "year", "refresh", "best.airline_icao", (-F.col("best.less")).alias("movements"),
                    "previous_airline_icao"))


def flights_named_as_of(flights: DataFrame, registry: DataFrame, responses: DataFrame) -> DataFrame:
    """Latest flights with airline and airport names as they stood at the scheduled departure.

    A flight due before a code's first version takes that version.  Each code's versions travel
    as one short array, so no flight is multiplied by them.
    """
    def versions(history: DataFrame, code: str, *values: str) -> DataFrame:
        each = F.struct("version", "valid_from", *values)
        return history.groupBy(F.col("icao").alias(code)).agg(F.collect_list(each).alias(f"{code}_versions"))

    def as_of(code: str, value: str):
        all_of = F.col(f"{code}_versions")
        valid = F.filter(all_of, lambda v: v["valid_from"] <= F.col("scheduled_departure"))
        return F.coalesce(F.array_max(valid), F.array_min(all_of))[value]

    airports = airport_history(responses)
    named = flights_upsert(flights, ["origin_icao", "dest_icao", "situation"])
    named = named.join(versions(airline_registry_history(registry), "airline_icao", "airline_name"), "airline_icao", "left")
    for code in ("origin_icao", "dest_icao"):
        named = named.join(versions(airports, code, "name", "state"), code, "left")
    return named.select(
        *T.FLIGHT_KEY, as_of("airline_icao", "airline_name").alias("airline_name"),
        "origin_icao", as_of("origin_icao", "name").alias("origin_name"), as_of("origin_icao", "state").alias("origin_state"),
        "dest_icao", as_of("dest_icao", "name").alias("dest_name"), as_of("dest_icao", "state").alias("dest_state"),
        "situation")


def delay_propagation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delay_propagation(T.flights(spark, tables_dir))


def leading_airline_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leading_airline_restatements(T.flights(spark, tables_dir))


def flights_named_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights_named_as_of(T.flights(spark, tables_dir), T.registry(spark, tables_dir), T.responses(spark, tables_dir))


def monthly_airline_flights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_airline_flights(T.flights(spark, tables_dir))


def on_time_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_time_performance(T.flights(spark, tables_dir))


def cancellation_rate_by_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellation_rate_by_route(T.flights(spark, tables_dir))


def airport_hourly_peak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_hourly_peak(T.flights(spark, tables_dir)).select(
        "airport_icao", "year", "peak_hour", "movements")


def route_market_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_market_share(T.flights(spark, tables_dir))


def airline_network_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airline_network_reach(T.flights(spark, tables_dir))


def airport_yoy_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_yoy_growth(T.flights(spark, tables_dir))


def leading_airline_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leading_airline_by_month(T.flights(spark, tables_dir))


def interstate_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interstate_flows(T.flights(spark, tables_dir), T.responses(spark, tables_dir))


def airline_daily_rolling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airline_daily_rolling(T.flights(spark, tables_dir))


def top_routes_global_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_routes_global(T.flights(spark, tables_dir))


def block_time_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return block_time_stats(T.flights(spark, tables_dir))


def airport_delay_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airport_delay_summary(T.flights(spark, tables_dir))


def justification_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return justification_breakdown(T.flights(spark, tables_dir))


# ---------------------------------------------------------------- network and punctuality trends


def route_punctuality(flights: DataFrame, threshold: int = ON_TIME_MINUTES) -> DataFrame:
    """Per directed route and quarter: flown flights and on-time departure and arrival shares.

    Uses the latest version of each flown flight with both ends known.  A
    departure (arrival) is on time when it happened at most ``threshold``
    minutes after its schedule; flights without the actual time are left out
    of that share's denominator, and a share with no measured flight is null.
    """
    rows = (flown(flights, ["origin_icao", "dest_icao", "departed_at", "scheduled_arrival", "arrived_at"])
            .where(F.col("origin_icao").isNotNull() & F.col("dest_icao").isNotNull())
            .select("origin_icao", "dest_icao",
                    F.trunc(F.to_date("scheduled_departure"), "quarter").alias("quarter"),
                    minutes_between(F.col("scheduled_departure"), F.col("departed_at")).alias("dep_delay"),
                    minutes_between(F.col("scheduled_arrival"), F.col("arrived_at")).alias("arr_delay")))
    return (rows.groupBy("origin_icao", "dest_icao", "quarter")
                .agg(_count().alias("flights"),
                     F.count("dep_delay").alias("departures_measured"),
                     _count(F.col("dep_delay") <= threshold).alias("on_time_departures"),
                     F.count("arr_delay").alias("arrivals_measured"),
                     _count(F.col("arr_delay") <= threshold).alias("on_time_arrivals"))
                .withColumn("departure_on_time_share",
                            F.try_divide(F.col("on_time_departures"), F.col("departures_measured")))
                .withColumn("arrival_on_time_share",
                            F.try_divide(F.col("on_time_arrivals"), F.col("arrivals_measured"))))


def airline_route_lifetimes(flights: DataFrame) -> DataFrame:
    """Per airline and directed route: first and last month flown and the months in between flown.

    Routes whose last month is recent and first month late show network
    growth; an early last month shows a route that was dropped.
    """
    months = (flown(flights, ["origin_icao", "dest_icao"])
              .where(F.col("origin_icao").isNotNull() & F.col("dest_icao").isNotNull())
              .groupBy("airline_icao", "origin_icao", "dest_icao",
                       month_start(F.col("scheduled_departure")).alias("month"))
              .agg(_count().alias("n")))
    return (months.groupBy("airline_icao", "origin_icao", "dest_icao")
                  .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                       _count().alias("months_flown"), F.sum("n").alias("flights")))


def route_punctuality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_punctuality(T.flights(spark, tables_dir))


def airline_route_lifetimes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airline_route_lifetimes(T.flights(spark, tables_dir))
