"""Flight curation, registry quality, coverage and analytics against their SQL statements."""

import pytest
from pyspark.sql import functions as F

from aerolith.functions import standard_flight_number, trim_ws
from aerolith.plans import analytics, connections, coverage, dimensions, flights, registry
from tests.helpers import data_dir

JOBS = {
    "flights_upsert": flights.flights_upsert_job,
    "flights_dedup": flights.flights_dedup_job,
    "flights_standardised": flights.flights_standardised_job,
    "flight_revision_audit": flights.flight_revision_audit_job,
    "resent_files": flights.resent_files_job,
    "late_records": flights.late_records_job,
    "flight_validation": flights.flight_validation_job,
    "registry_duplicates": registry.registry_duplicates_job,
    "registry_validation": registry.registry_validation_job,
    "airlines_curated": registry.airlines_curated_job,
    "registry_tax_id_conflicts": registry.registry_tax_id_conflicts_job,
    "codes_to_fetch": coverage.codes_to_fetch_job,
    "airport_coverage": coverage.airport_coverage_job,
    "unregistered_airline_flights": coverage.unregistered_airline_flights_job,
    "flights_after_authorisation_expiry": coverage.flights_after_authorisation_expiry_job,
    "source_manifest": coverage.source_manifest_job,
    "monthly_airline_flights": analytics.monthly_airline_flights_job,
    "on_time_performance": analytics.on_time_performance_job,
    "cancellation_rate_by_route": analytics.cancellation_rate_by_route_job,
    "airport_hourly_peak": analytics.airport_hourly_peak_job,
    "route_market_share": analytics.route_market_share_job,
    "airline_network_reach": analytics.airline_network_reach_job,
    "airport_yoy_growth": analytics.airport_yoy_growth_job,
    "leading_airline_by_month": analytics.leading_airline_by_month_job,
    "interstate_flows": analytics.interstate_flows_job,
    "airline_daily_rolling": analytics.airline_daily_rolling_job,
    "top_routes_global": analytics.top_routes_global_job,
    "block_time_stats": analytics.block_time_stats_job,
    "airport_delay_summary": analytics.airport_delay_summary_job,
    "justification_breakdown": analytics.justification_breakdown_job,
    "route_punctuality": analytics.route_punctuality_job,
    "missed_connections": connections.missed_connections_job,
    "delay_propagation": analytics.delay_propagation_job,
    "leading_airline_restatements": analytics.leading_airline_restatements_job,
    "flights_curated": flights.flights_curated_job,
    "registry_authorisation_timeline": coverage.registry_authorisation_timeline_job,
    "airline_route_lifetimes": analytics.airline_route_lifetimes_job,
}


def test_names_as_of_departure(spark):
    """Every flight keeps its row, with the names that plain lookups in the histories give."""
    folder = data_dir("odd")
    histories = {"airline_icao": dimensions.airline_registry_history_job(spark, folder).collect(),
                 "airport": dimensions.airport_history_job(spark, folder).collect()}

    def version(kind, code, due):
        known = sorted((v for v in histories[kind] if v.icao == code), key=lambda v: v.version)
        return next((v for v in reversed(known) if v.valid_from <= due), known[0] if known else None)

    rows = analytics.flights_named_as_of_job(spark, folder).collect()
    assert len(rows) == flights.flights_upsert_job(spark, folder).count()
    for r in rows[::7]:
        airline = version("airline_icao", r.airline_icao, r.scheduled_departure)
        assert r.airline_name == (airline and airline.airline_name)
        for end in ("origin", "dest"):
            airport = version("airport", r[f"{end}_icao"], r.scheduled_departure)
            assert (r[f"{end}_name"], r[f"{end}_state"]) == ((airport.name, airport.state) if airport else (None, None))


def test_every_row_is_sound_or_in_quarantine(spark, tmp_path):
    received = spark.read.parquet(f"{data_dir('odd')}/flight_records.parquet")
    curated = flights.flights_curated(spark, received, str(tmp_path / "out"))
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert quarantine.where("size(reasons) = 0").count() == 0
    assert quarantine.drop("reasons").exceptAll(received.select(*quarantine.drop("reasons").columns)).count() == 0
    place = ["landing_file", "file_row"]
    assert 0 < quarantine.count() < received.count()
    assert curated.join(quarantine, place).count() == 0
    checked = spark.read.parquet(str(tmp_path / "out" / "checked"))  # each row once, and both tables are made from it
    assert checked.count() == received.count() and checked.where("size(reasons) > 0").count() == quarantine.count()


def test_clean_text_skips_the_regular_expression(spark):
    values = ["", " ", "A", " A", "A\t", "A B", "\u00a0A\u2003", "\u00c3O ", "O\u00c3", "007", " 0070", "000", "0 7", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", trim_ws(F.col("v")), standard_flight_number(F.col("v")))
    assert [tuple(r) for r in rows.collect()] == [(v, v and v.strip(), n) for v, n in zip(values, [
        None, None, "A", "A", "A", "A B", "A", "\u00c3O", "O\u00c3", "7", "70", "0", "7", None])]
    assert "CASE WHEN" in str(trim_ws(F.col("v")))


def test_only_files_that_may_equal_another_are_compared(spark):
    # Made-up files: b repeats a in another order, with one row twice; c lacks a row of theirs.
    rows = [(f, n) for f, numbers in (("a", "123"), ("b", "3211"), ("c", "12")) for n in numbers]
    records = spark.createDataFrame(rows, "landing_file string, flight_number string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in flights.DATA if c != "flight_number"],
        F.lit("2021-01-01").cast("timestamp_ntz").alias("landed_at"))
    assert {r.landing_file for r in flights._alike_files(records).collect()} == {"a", "b"}
    assert [tuple(r)[:3] for r in flights.resent_files(records).collect()] == [("a", "b", 3)]
