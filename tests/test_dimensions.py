"""Dimensions and lookup parsing compared with their plain-SQL statements."""

import pytest
from pyspark.sql import functions as F

from aerolith.functions import classify
from aerolith.plans import dimensions

JOBS = {
    "split_codes": dimensions.split_codes_job,
    "airline_dim_latest": dimensions.airline_dim_latest_job,
    "airline_registry_history": dimensions.airline_registry_history_job,
    "parse_json_payload": dimensions.parse_json_payload_job,
    "lookup_found": dimensions.lookup_found_job,
    "lookup_rejects": dimensions.lookup_rejects_job,
    "airport_history": dimensions.airport_history_job,
}


def test_split_codes_edge_cases(spark):
    rows = [("AAA 0A",), ("  AAA\t0A  ",), ("BBB",), (None,), ("A B C",), ("",), ("   ",)]
    df = spark.createDataFrame(rows, "icao_iata string") \
        .withColumn("landing_file", F.lit("f")).withColumn("file_row", F.lit(0))
    got = [(r.icao, r.iata) for r in dimensions.split_codes(df).collect()]
    assert got == [("AAA", "0A"), ("AAA", "0A"), ("BBB", None), (None, None), ("A", "B"),
                   (None, None), (None, None)]


def test_classify_shapes(spark):
    # Made-up response bodies covering each outcome.
    rows = [
        (200, '{"icao": "SAAA", "name": "Alpha", "state": "North", "extra": 1}'),
        (200, '{"error": "No airport found"}'),
        (200, '{"error": {"text": "No airport found"}}'),
        (200, '<html>oops</html>'),
        (429, '{"message": "Too many requests"}'),
        (None, None),
        (200, '{"icao": null, "name": "x"}'),
        (200, '{"icao": "SBBB", "name": "B\\u00e1", "state": null}'),
    ]
    df = spark.createDataFrame(rows, "status int, body string")
    got = df.select(classify(F.col("status"), F.col("body")).alias("c")).select("c.*").collect()
    assert [r.outcome for r in got] == ["found", "not_found", "not_found", "failed", "failed",
                                        "failed", "failed", "found"]
    assert got[0].extra_keys == ["extra"]
    assert got[7].name == "Bá" and got[7].state is None
