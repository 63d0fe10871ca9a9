"""Flights merged batch by batch, on small made-up deliveries."""

import datetime as dt
import os
import tempfile

from aerolith import tables as T
from aerolith.plans.flights import flights_upsert
from aerolith.streaming.tables import curated_flights, merge_flight_batches

DAY = dt.datetime(2021, 3, 1)


def _delivery(spark, number):
    """Ten flights of which five come again in the next delivery, one of them twice, and one without a number."""
    rows = [(str(i), number) for i in [*range(5 * number, 5 * number + 10), 5 * number]] + [(None, number)]
    known = {"airline_icao": "'AAA'", "flight_number": "flight", "remarks": "concat('r', n)", "landing_file": "concat('f', n)",
             "file_row": "cast(monotonically_increasing_id() % 1000 as int)",
             "scheduled_departure": f"timestamp_ntz'{DAY}'", "landed_at": f"timestamp_ntz'{DAY}' + make_dt_interval(n)"}
    frame = spark.createDataFrame(rows, "flight string, n int").coalesce(1)
    times = {"departed_at", "scheduled_arrival", "arrived_at"}
    return frame.selectExpr(*[f"{known.get(c, 'cast(null as ' + ('timestamp_ntz' if c in times else 'string') + ')')} as {c}"
                              for c in T.FLIGHT_COLUMNS])


def test_later_merges_need_no_shuffle_and_replays_change_nothing(spark):
    root = tempfile.mkdtemp(prefix="it's merged-")

    def run():
        stream = spark.readStream.schema(_delivery(spark, 0).schema).parquet(f"{root}/landing")
        merge_flight_batches(stream, f"{root}/changes", f"{root}/quarantine", f"{root}/checkpoint", compact_every=2).awaitTermination()
        return curated_flights(spark, f"{root}/changes")

    for number in range(5):
        _delivery(spark, number).write.mode("append").parquet(f"{root}/landing")
        merged = run()
        expected = flights_upsert(spark.read.parquet(f"{root}/landing")).select(merged.columns)
        assert sorted(map(str, merged.collect())) == sorted(map(str, expected.collect()))
        assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
        before = sorted(map(str, merged.collect()))
        for name in (str(number), f".{number}.crc"):  # as if stopped before the commit
            os.remove(f"{root}/checkpoint/commits/{name}")
        assert sorted(map(str, run().collect())) == before
    assert spark.read.parquet(f"{root}/quarantine").count() == 5
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("flights_")]
