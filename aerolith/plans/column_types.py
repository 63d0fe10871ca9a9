"""Types for text columns, learned from all runs of a table.

A column that holds numbers in one run and text in another has to be text in both.  So types
are not inferred run by run: every value of every run has a say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.sinks.run_stamped import RUN_COLUMN

_DIGITS = r"\A-?(0|[1-9][0-9]*)"
# From the narrowest type to the widest: the values that each can hold without a change.
FITS = {
    "bigint": rf"value RLIKE r'{_DIGITS}\z' AND try_cast(value AS BIGINT) IS NOT NULL",
    "double": rf"value RLIKE r'{_DIGITS}(\.[0-9]+)?\z'",
    "timestamp": r"value RLIKE r'\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z'"
                 " AND try_cast(value AS TIMESTAMP_NTZ) IS NOT NULL",
}


def column_types(runs: DataFrame) -> DataFrame:
    """Per column of ``runs`` (text columns and ``run_id``): the first type that fits all its values.

    ``run_types`` are the types that single runs would have had, ``nulls`` and ``distinct_values``
    count over all runs.  A column without a value has no type; a table without rows gives none.  Equal values of a run are merged
    before anything else, so a value that fills a column costs one row for each run.
    """
    columns = [c for c in runs.columns if c != RUN_COLUMN]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in columns])
    values = (runs.select(RUN_COLUMN, F.inline(pairs))
              .groupBy("column_name", "value", RUN_COLUMN).agg(F.count(F.lit(1)).alias("n")))
    merged = (values.groupBy("column_name", "value").agg(F.sum("n").alias("n"))
              .groupBy("column_name").agg(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                                          F.count("value").alias("distinct_values")))
    # Nulls are left out last and the counts kept, so that both results share one scan and shuffle of the values.
    fits = (values.groupBy("column_name", RUN_COLUMN)
            .agg(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
                 *[F.expr(f"bool_and(value IS NULL OR {rule})").alias(name) for name, rule in FITS.items()])
            .where("filled > 0"))
    first = F.coalesce(*[F.when(F.col(name), name) for name in FITS], F.lit("string"))
    by_run = (fits.withColumn("run_type", first).groupBy("column_name")
              .agg(F.array_sort(F.collect_set("run_type")).alias("run_types"), *[F.bool_and(name).alias(name) for name in FITS])
              .select("column_name", "run_types", first.alias("type")))
    return merged.join(by_run, "column_name", "left").select(
        "column_name", "type", F.coalesce("run_types", F.array().cast("array<string>")).alias("run_types"),
        "nulls", "distinct_values")


def with_types(runs: DataFrame, types: DataFrame) -> DataFrame:
    """``runs`` with each column in the type that ``column_types`` found; columns without one stay text."""
    found = {r.column_name: r.type.replace("timestamp", "timestamp_ntz") for r in types.collect() if r.type}
    return runs.select(*[F.col(f"`{c}`").cast(found.get(c, "string")).alias(c) for c in runs.columns])
