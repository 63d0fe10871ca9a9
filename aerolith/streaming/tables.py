"""Continuously maintained tables fed by streams of flight and registry rows.

All of them keep running without a watermark: a late file for an old month
or year still changes the result.  State lives in the query checkpoint (and
in per-batch output partitions), so a stopped query resumes where it left
off, and writes are keyed by batch id so that a replayed batch is a no-op.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolith import tables as T
from aerolith.operators.versioning import change_runs
from aerolith.plans.dimensions import HISTORY_ATTRIBUTES, with_codes
from aerolith.plans.flights import UPSERT_VALUES, complete_key
from aerolith.session import RECOMMENDED_CONF, checkpoint_root
from aerolith.sources.files import list_dirs

BATCH_COLUMN = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STREAM_ORDER = ["landed_at", "landing_file", "file_row"]


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_COLUMN).parquet(path))


def _start(df: DataFrame, handler, checkpoint_dir: str, output_mode: str = "update") -> StreamingQuery:
    """Start a query that keeps its state in RocksDB, whatever the session's store.

    Spark's default store holds all state on the heap.  A query takes its settings along when it
    starts, so the session gets its own back; a checkpoint that exists stays with its store.
    """
    conf = df.sparkSession.conf
    own = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        return (df.writeStream.outputMode(output_mode).foreachBatch(handler)
                  .option("checkpointLocation", checkpoint_dir)
                  .trigger(availableNow=True).start())
    finally:
        conf.unset(STATE_STORE) if own is None else conf.set(STATE_STORE, own)


# ---------------------------------------------------------------- running counts


def route_counts_stream(flights: DataFrame) -> DataFrame:
    """Running flight count per (airline, origin, destination); nulls are groups."""
    return (flights.groupBy("airline_icao", "origin_icao", "dest_icao")
                   .agg(F.count(F.lit(1)).alias("flights")))


def activity_stream(flights: DataFrame) -> DataFrame:
    """Running departures and arrivals per (airport, airline, year of actual departure)."""
    base = (flights.where(F.col("airline_icao").isNotNull() & F.col("departed_at").isNotNull())
                   .select("airline_icao", F.year("departed_at").alias("year"),
                           F.inline(F.array(
                               F.struct(F.col("origin_icao").alias("airport_icao"),
                                        F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                               F.struct(F.col("dest_icao").alias("airport_icao"),
                                        F.lit(0).alias("dep"), F.lit(1).alias("arr"))))))
    return (base.where(F.col("airport_icao").isNotNull())
                .groupBy("airport_icao", "airline_icao", "year")
                .agg(F.sum("dep").cast("long").alias("departures"),
                     F.sum("arr").cast("long").alias("arrivals")))


def keep_current(aggregate: DataFrame, result_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Maintain a result table holding the aggregate's full current state.

    The aggregation state is kept in the checkpoint; each batch rewrites the
    result table with the complete state, which is idempotent under replay.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    return _start(aggregate, write, checkpoint_dir, output_mode="complete")


# ---------------------------------------------------------------- de-duplication


def copy_positions(flights: DataFrame) -> DataFrame:
    """First delivery position per record content, and the first and last batch that held it.

    A streaming aggregation kept in the state store: one entry per distinct
    record, combined map-side within each batch, entirely in the JVM.  Within
    a stream the current timestamp is that of the batch, also when a batch is
    run again after a stop.
    """
    return (flights.withColumn("_batch", F.current_timestamp()).groupBy(*T.FLIGHT_DATA_COLUMNS)
                   .agg(F.min(F.struct(*STREAM_ORDER)).alias("first"),
                        F.min("_batch").alias("since"), F.max("_batch").alias("until")))


def emit_first_copies(flights: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append each record the first time it arrives; later copies are dropped.

    Copies agree on every data column (null equal to null).  A batch updates
    the records that it holds; those that no earlier batch held are new,
    whatever landing time their file claims.  A batch that is run again
    rewrites the same output.
    """
    def write(updated: DataFrame, batch_id: int) -> None:
        fresh = updated.where(F.col("since") == F.col("until")).select(
            *T.FLIGHT_DATA_COLUMNS,
            *[F.col(f"first.{c}").alias(c) for c in ("landing_file", "file_row", "landed_at")])
        _overwrite_batch(fresh, out_dir, batch_id)

    return _start(copy_positions(flights), write, checkpoint_dir, output_mode="update")


def first_copies(spark: SparkSession, out_dir: str) -> DataFrame:
    """The de-duplicated flight records emitted so far."""
    return spark.read.parquet(out_dir).select(*T.FLIGHT_COLUMNS)


# ---------------------------------------------------------------- upsert by flight key


COMPACT_EVERY = 8
CHANGES, SNAPSHOT = "changes", "snapshot"
TYPES = {"file_row": "int", "records": "long"} | dict.fromkeys(
    ("scheduled_departure", "departed_at", "scheduled_arrival", "arrived_at", "landed_at"), "timestamp_ntz")
# The greatest version of a flight is the newest: what decides comes first.
VERSION = [*STREAM_ORDER, *[c for c in UPSERT_VALUES if c not in STREAM_ORDER]]


def merge_flight_batches(flights: DataFrame, changes_dir: str, quarantine_dir: str,
                         checkpoint_dir: str, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Merge each batch into the curated flight table by flight key.

    A batch is reduced to the newest row per key (stream order: landing time,
    file, position) with its record count and stored as that batch's change
    set; rows with an incomplete key go to quarantine.  Every
    ``compact_every`` batches the change sets are folded into a snapshot of
    the merged table, so reading it never has to go back further than the
    last snapshot.  Everything is keyed by batch id, so replaying a batch
    rewrites the same files and changes nothing.

    Change sets and snapshots are bucketed by flight key: a row is shuffled
    once, when it arrives, and later merges read each bucket of all of them together.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        changes = _newest(batch.where(complete_key(batch)), F.count(F.lit(1)))
        _write_buckets(changes, changes_dir, CHANGES, batch_id)
        _overwrite_batch(batch.where(~complete_key(batch)), quarantine_dir, batch_id)
        batch.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            _write_buckets(_merged_changes(spark, changes_dir, batch_id), changes_dir, SNAPSHOT, batch_id)

    return _start(flights, write, checkpoint_dir, output_mode="append")


def _newest(rows: DataFrame, records: Column) -> DataFrame:
    """The newest version per flight key with its number of records."""
    return (rows.groupBy(*T.FLIGHT_KEY).agg(F.max(F.struct(*VERSION)).alias("_v"), records.alias("records"))
                .select(*T.FLIGHT_KEY, "_v.*", "records"))


def _buckets(spark: SparkSession, changes_dir: str) -> tuple[str, int]:
    """Folder of the bucketed files, and the number of buckets in its name, which the first batch fixes for good."""
    made = list_dirs(spark, changes_dir)
    number = int(made[0].rsplit("=", 1)[1]) if made else int(spark.conf.get("spark.sql.shuffle.partitions"))
    return f"{changes_dir}/buckets={number}", number


def _write_buckets(rows: DataFrame, changes_dir: str, kind: str, batch_id: int) -> None:
    """Write a batch's rows bucketed by flight key.  Spark only does so for a table, which is forgotten at once; its files stay."""
    folder, buckets = _buckets(rows.sparkSession, changes_dir)
    name = f"flights_{uuid.uuid4().hex}"
    (rows.write.mode("overwrite").option("path", f"{folder}/{kind}/{BATCH_COLUMN}={batch_id}").option("compression", "zstd")
         .bucketBy(buckets, *T.FLIGHT_KEY).sortBy(*T.FLIGHT_KEY).saveAsTable(name))
    rows.sparkSession.sql(f"DROP TABLE {name}")


def _read_buckets(spark: SparkSession, changes_dir: str) -> DataFrame:
    """All change sets and snapshots as one bucketed table, whose rows need no shuffle to be merged by flight key."""
    folder, buckets = _buckets(spark, changes_dir)
    name, literal = f"flights_{uuid.uuid4().hex}", folder.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in [*T.FLIGHT_KEY, *VERSION, "records"])
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') "
              f"CLUSTERED BY ({', '.join(T.FLIGHT_KEY)}) INTO {buckets} BUCKETS LOCATION '{literal}'")
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    ids = []
    for path in list_dirs(spark, folder):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(f"{BATCH_COLUMN}="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _merged_changes(spark: SparkSession, changes_dir: str, up_to: int | None = None) -> DataFrame:
    """Change sets (and the newest snapshot below them) merged: newest row per key, counts summed."""
    folder = _buckets(spark, changes_dir)[0]
    base = [b for b in _batch_ids(spark, f"{folder}/{SNAPSHOT}") if up_to is None or b < up_to][-1:]
    later = [b for b in _batch_ids(spark, f"{folder}/{CHANGES}") if b > max(base, default=-1) and (up_to is None or b <= up_to)]
    # Spark drops all other files when it plans the scan, so a snapshot that is written again is not read meanwhile.
    parts = "|".join(f"{kind}/{BATCH_COLUMN}={b}" for kind, ids in ((SNAPSHOT, base), (CHANGES, later)) for b in ids)
    return _newest(_read_buckets(spark, changes_dir).where(F.col("_metadata.file_path").rlike(f"/({parts})/[^/]+$")), F.sum("records"))


def curated_flights(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The merged flight table: newest version per key, records summed over batches."""
    return _merged_changes(spark, changes_dir).select(*T.FLIGHT_KEY, *UPSERT_VALUES, "records")


# ---------------------------------------------------------------- registry history


HISTORY_COLUMNS = ["icao", "version", *HISTORY_ATTRIBUTES, "valid_from", "valid_to", "is_current"]


def merge_registry_batch(history: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge newly landed registry rows into the versioned airline table.

    The current version of each code is placed before the batch's rows and
    the change runs are recomputed over them: rows equal to the current
    version extend it, and each change closes it (``valid_to``) and opens
    the next version.  Closed versions are carried over untouched.
    """
    rows = (with_codes(batch).where(F.col("icao").isNotNull())
            .select("icao", *HISTORY_ATTRIBUTES, F.col("landed_at").alias("_ts"),
                    F.lit(1).alias("_src"), F.col("landing_file").alias("_file"),
                    F.col("file_row").alias("_row"), F.lit(None).cast("int").alias("_base")))
    if history is None:
        merged = rows
        closed = None
    else:
        current = history.where(F.col("is_current")).select(
            "icao", *HISTORY_ATTRIBUTES, F.col("valid_from").alias("_ts"), F.lit(0).alias("_src"),
            F.lit("").alias("_file"), F.lit(-1).alias("_row"), F.col("version").alias("_base"))
        merged = current.unionByName(rows)
        closed = history.where(~F.col("is_current")).select(*HISTORY_COLUMNS)
    base = merged.groupBy("icao").agg(F.max("_base").alias("_base"))
    runs = change_runs(merged, "icao", ["_src", "_ts", "_file", "_row"], HISTORY_ATTRIBUTES, "_ts")
    renumbered = (runs.join(base, "icao", "left")
                      .withColumn("version", (F.col("version")
                                              + F.coalesce(F.col("_base") - 1, F.lit(0))).cast("int"))
                      .select(*HISTORY_COLUMNS))
    return renumbered if closed is None else closed.unionByName(renumbered)


def keep_registry_history(registry: DataFrame, history_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Maintain the versioned airline table, one snapshot per batch.

    Batch ``n`` reads the newest snapshot older than ``n``, merges its rows
    and writes snapshot ``n`` (replacing an earlier attempt), so a replayed
    batch produces the same snapshot.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = [b for b in _snapshot_ids(spark, history_dir) if b < batch_id]
        history = None
        if previous:
            history = (spark.read.parquet(history_dir)
                            .where(F.col(BATCH_COLUMN) == max(previous)).drop(BATCH_COLUMN))
        # The merge reads the previous snapshot from the same table it writes
        # to; checkpointing it first cuts that dependency before the write.
        checkpoint_root(spark)
        merged = merge_registry_batch(history, batch).checkpoint(eager=True)
        _overwrite_batch(merged, history_dir, batch_id)

    return _start(registry, write, checkpoint_dir, output_mode="append")


def _snapshot_ids(spark: SparkSession, history_dir: str) -> list[int]:
    ids = []
    for folder in list_dirs(spark, history_dir):
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(f"{BATCH_COLUMN}="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def current_registry_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The newest snapshot of the versioned airline table."""
    ids = _snapshot_ids(spark, history_dir)
    if not ids:
        return spark.createDataFrame([], ", ".join(
            ["icao string", "version int"] + [f"{c} string" for c in HISTORY_ATTRIBUTES]
            + ["valid_from timestamp_ntz", "valid_to timestamp_ntz", "is_current boolean"]))
    return (spark.read.parquet(history_dir).where(F.col(BATCH_COLUMN) == ids[-1])
                 .select(*HISTORY_COLUMNS))
