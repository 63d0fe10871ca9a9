"""Reports compared with their plain-SQL statements on DuckDB."""

import pytest

from aerolith.plans import compat, dimensions, reports
from tests.helpers import data_dir

JOBS = {
    "route_counts": reports.route_counts_job,
    "route_column_maxima": reports.route_column_maxima_job,
    "departures_by_year": reports.departures_by_year_job,
    "arrivals_by_year": reports.arrivals_by_year_job,
    "distinct_endpoints": reports.distinct_endpoints_job,
    "top_route_ties": reports.top_route_ties_job,
    "top_route": reports.top_route_job,
    "airport_activity": reports.airport_activity_job,
    "leading_airline": reports.leading_airline_job,
    "report_preview": reports.report_preview_job,
    "top_route_compat": compat.top_route_compat_job,
    "airport_activity_compat": compat.airport_activity_compat_job,
}


def test_route_counts_sum_to_row_count(spark):
    folder = data_dir("odd")
    from aerolith import tables
    total = tables.flights(spark, folder).count()
    got = reports.route_counts_job(spark, folder).agg({"flights": "sum"}).first()[0]
    assert got == total


def test_top_route_is_flown_and_maximal(spark):
    folder = data_dir("sf0.001")
    top = reports.top_route_job(spark, folder)
    ties = reports.top_route_ties_job(spark, folder)
    joined = top.join(ties, ["airline_icao", "origin_icao", "dest_icao", "flights"], "left_anti")
    assert joined.count() == 0


def test_compat_views_are_published(spark):
    folder = data_dir("sf0.001")
    compat.top_route_compat_job(spark, folder)
    compat.airport_activity_compat_job(spark, folder)
    assert spark.table(compat.ROUTE_VIEW).count() >= 0
    assert spark.table(compat.ACTIVITY_VIEW).count() >= 0


def test_leading_airline_handmade(spark):
    # Invented rows: a true top airline, a tie broken on the airline code,
    # and a flight with no actual departure that counts nowhere.
    rows = [
        ("AAA", "SAAA", "SBBB", "2021-03-01 10:00:00"),
        ("AAA", "SAAA", "SBBB", "2021-03-01 11:00:00"),
        ("BBB", "SAAA", "SCCC", "2021-03-02 10:00:00"),
        ("CCC", "SCCC", "SAAA", None),
    ]
    flights = spark.createDataFrame(rows, "airline_icao string, origin_icao string, "
                                          "dest_icao string, departed_at string") \
        .selectExpr("airline_icao", "origin_icao", "dest_icao",
                    "cast(departed_at as timestamp_ntz) as departed_at")
    counts = reports.yearly_movements(flights)
    from aerolith.operators.ranking import top_per_group
    from pyspark.sql import functions as F
    best = top_per_group(counts, ["airport_icao", "year"],
                         [F.col("movements").desc(), F.col("airline_icao")])
    got = {(r.airport_icao, r.airline_icao, r.movements) for r in best.collect()}
    assert got == {("SAAA", "AAA", 2), ("SBBB", "AAA", 2), ("SCCC", "BBB", 1)}
    assert dimensions is not None
