"""Time arithmetic must not depend on the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolith.functions.codes import standard_flight_number
from aerolith.functions.dates import minutes_between, run_stamp, whole_minutes_between


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_same_results_in_every_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Clocks in Sao Paulo skipped the first hour of this day.
        a, b = dt.datetime(2018, 11, 4, 0, 30), dt.datetime(2018, 11, 5, 1, 30, 45, 500000)
        row = spark.createDataFrame([(a, b)], "a timestamp_ntz, b timestamp_ntz").select(
            minutes_between(F.col("a"), F.col("b")), minutes_between(F.col("b"), F.col("a")),
            whole_minutes_between(F.col("b"), F.col("a")), run_stamp(F.col("a"))).first()
        assert tuple(row) == (pytest.approx(1500.7583333), pytest.approx(-1500.7583333), -1500, "20181104003000")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_flight_numbers_are_standard_after_one_pass(spark):
    rows = spark.createDataFrame([(x,) for x in ("0 12", "0070", "000", " 0 0 7", "", None)], "n string")
    once = standard_flight_number(F.col("n"))
    got = rows.select(once.alias("n")).select("n", standard_flight_number(F.col("n")).alias("again")).collect()
    assert [r.n for r in got] == ["12", "70", "0", "7", None, None] == [r.again for r in got]
