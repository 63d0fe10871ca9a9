"""Run-stamped history of the flight records, one run per landing time.

Every landing file's rows are written as the run stamped with the file's
landing time; files that landed at the same time share a run.  The latest
run is then written a second time, which must replace that run only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolith import tables as T
from aerolith.functions import run_stamp
from aerolith.sinks.run_stamped import RUN_COLUMN, read_runs, write_runs
from aerolith.session import work_dir

SINK_COLUMNS = ["airline_icao", "flight_number", "origin_icao", "dest_icao", "scheduled_departure",
                "departed_at", "situation", "remarks", "landing_file", "file_row"]


def stamped_by_landing(flights: DataFrame) -> DataFrame:
    return flights.select(*SINK_COLUMNS, run_stamp(F.col("landed_at")).alias(RUN_COLUMN))


def sink_run_stamped(spark: SparkSession, flights: DataFrame, out_dir: str,
                     rewrite_run: str | None = None) -> DataFrame:
    """Write every run, rewrite one run (default: the latest), and read the sink back."""
    rows = stamped_by_landing(flights)
    write_runs(rows, out_dir)
    if rewrite_run is None:
        rewrite_run = rows.agg(F.max(RUN_COLUMN)).first()[0]
    if rewrite_run is not None:
        write_runs(rows.where(F.col(RUN_COLUMN) == rewrite_run), out_dir)
    schema = StructType([f for f in flights.schema.fields if f.name in SINK_COLUMNS])
    ordered = StructType([schema[c] for c in SINK_COLUMNS])
    return read_runs(spark, out_dir, ordered)


def sink_run_stamped_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sink_run_stamped(spark, T.flights(spark, tables_dir), work_dir(spark, "run-stamped"))
