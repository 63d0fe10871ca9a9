"""Streams keep their state off the heap, in sessions with any state store."""

import datetime as dt
import json

from aerolith import tables as T
from aerolith.session import work_dir
from aerolith.streaming import tables as streams

HEAP_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def test_seen_records_are_kept_in_rocksdb(spark):
    work = work_dir(spark, "stream-state")
    when = dt.datetime(2021, 3, 1)
    kinds = {c: "timestamp_ntz" for c in ("scheduled_departure", "departed_at", "scheduled_arrival", "arrived_at", "landed_at")}
    schema = ", ".join(f"{c} {'int' if c == 'file_row' else kinds.get(c, 'string')}" for c in T.FLIGHT_COLUMNS)
    row = {c: None for c in T.FLIGHT_COLUMNS} | {"airline_icao": "AAA", "landed_at": when}
    rows = [row | {"landing_file": f, "file_row": n} for f, n in (("a", 1), ("a", 0), ("b", 0))]
    spark.createDataFrame([tuple(r.values()) for r in rows], schema).write.parquet(f"{work}/in")
    before = spark.conf.get(streams.STATE_STORE)
    spark.conf.set(streams.STATE_STORE, HEAP_STORE)
    try:
        stream = spark.readStream.schema(schema).parquet(f"{work}/in")
        streams.emit_first_copies(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
        assert spark.conf.get(streams.STATE_STORE) == HEAP_STORE
    finally:
        spark.conf.set(streams.STATE_STORE, before)
    settings = json.loads(spark.read.text(f"{work}/checkpoint/offsets/0").collect()[1][0])["conf"]
    assert settings[streams.STATE_STORE].endswith("RocksDBStateStoreProvider")
    assert [(r.landing_file, r.file_row) for r in streams.first_copies(spark, f"{work}/out").collect()] == [("a", 0)]
