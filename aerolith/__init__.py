"""Civil-aviation analytics on Apache Spark.

The package turns raw aviation inputs (flight records from monthly landing
files, the airline registry, airport lookup responses and the landing file
log) into curated tables and reports, as plain functions from DataFrames to
DataFrames.  Every job is a declarative Spark plan: scans are pruned and
filtered at the Parquet reader, aggregations combine map-side before they
shuffle, and dimension joins are broadcast only after their size is checked.

Sub-packages:

* ``functions`` - column expressions (code splitting, status normalisation,
  JSON payload parsing, date helpers);
* ``operators`` - reusable relational building blocks (top row per group,
  latest row per key, change-run versioning, graph iteration, sketches);
* ``sources`` / ``sinks`` - landing-file readers, the airport lookup and
  run-stamped writers;
* ``plans`` - the reports, dimensions, quality checks and analytics;
* ``streaming`` - incremental ingest and continuously maintained tables.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
