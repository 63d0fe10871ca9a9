"""Curating flight records: standardising, de-duplicating, merging revisions.

Flight landing files repeat themselves in three ways: a record line written
twice, a whole file landing again under a new name, and later revision files
restating flights with new times or status.  These jobs tell the cases apart.
All of them are grouped aggregations; ``max_by`` / ``min`` over ordering
structs let Spark combine rows map-side, so a heavily repeated record never
arrives whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith import tables as T
from aerolith.functions import (CANCELLED, FLOWN, NOT_INFORMED, normalise_status,
                                standard_code, standard_flight_number, trim_ws)
from aerolith.operators.ranking import latest_per_key
from aerolith.session import work_dir

KEY = T.FLIGHT_KEY
DATA = T.FLIGHT_DATA_COLUMNS
NON_KEY_DATA = [c for c in DATA if c not in KEY]

# ---------------------------------------------------------------- standardise


def flights_standardised(flights: DataFrame) -> DataFrame:
    """Codes trimmed and upper-cased, flight numbers without leading zeros,
    status text trimmed, upper-cased and without accents."""
    return flights.select(
        "landing_file", "file_row",
        standard_code(F.col("airline_icao")).alias("airline_icao"),
        standard_flight_number(F.col("flight_number")).alias("flight_number"),
        standard_code(F.col("origin_icao")).alias("origin_icao"),
        standard_code(F.col("dest_icao")).alias("dest_icao"),
        normalise_status(F.col("situation")).alias("situation"))


# ---------------------------------------------------------------- de-duplicate


def flights_dedup(flights: DataFrame) -> DataFrame:
    """One row per distinct data content: the earliest delivered copy.

    Copies agree on every data column (null equal to null); the kept copy is
    the one with the earliest landing time, then file name, then position.
    """
    first = F.min(F.struct("landed_at", "landing_file", "file_row")).alias("_first")
    return (flights.groupBy(*DATA).agg(first)
                   .select(*DATA, "_first.landing_file", "_first.file_row", "_first.landed_at"))


# ---------------------------------------------------------------- upsert


UPSERT_VALUES = NON_KEY_DATA + ["landing_file", "landed_at"]
UPSERT_COLUMNS = KEY + UPSERT_VALUES + ["records"]


def complete_key(flights: DataFrame) -> Column:
    return F.col("airline_icao").isNotNull() & F.col("flight_number").isNotNull() \
        & F.col("scheduled_departure").isNotNull()


def flights_upsert(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per flight key: its most recently landed version, with the record count.

    The newest version is the row with the latest landing time, then the
    greatest file name, then the greatest position in the file.  Rows with an
    incomplete key are left out (see ``incomplete_key_rows``).  ``columns``
    limits the carried values to those a caller needs: the choice of the
    newest row does not depend on them, and narrower rows make the sort and
    shuffle behind the merge cheaper.
    """
    carried = UPSERT_VALUES if columns is None else [c for c in UPSERT_VALUES if c in columns]
    values = F.struct(*[F.col(c) for c in carried])
    order = F.struct("landed_at", "landing_file", "file_row")
    return (flights.where(complete_key(flights))
                   .groupBy(*KEY)
                   .agg(F.max_by(values, order).alias("_v"), F.count(F.lit(1)).alias("records"))
                   .select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in carried], "records"))


def incomplete_key_rows(flights: DataFrame) -> DataFrame:
    """Quarantine: rows that cannot be merged because a key part is missing."""
    return flights.where(~complete_key(flights))


def latest_flights(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of each flight with its normalised status as ``status``.

    ``columns`` names the value columns to carry besides the key and status.
    """
    carried = None if columns is None else list(dict.fromkeys([*columns, "situation"]))
    return (flights_upsert(flights, carried)
            .withColumn("status", normalise_status(F.col("situation"))))


def flown(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest versions of flights whose status is flown."""
    return latest_flights(flights, columns).where(F.col("status") == FLOWN)


# ---------------------------------------------------------------- revisions


def flight_revision_audit(flights: DataFrame) -> DataFrame:
    """Flights restated with different content: version count and changed columns.

    Contents are first reduced to one row per (key, content), so the second
    aggregation sees each distinct version once.  A column changed when it
    takes more than one value across versions, null counting as a value:
    its minimum differs from its maximum, or it is null in some versions only.
    """
    versions = (flights.where(complete_key(flights))
                       .groupBy(*KEY, *NON_KEY_DATA)
                       .agg(F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last")))
    changed_flags = []
    for c in NON_KEY_DATA:
        varies = (F.max(c) != F.min(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        changed_flags.append(F.when(F.coalesce(varies, F.lit(False)), F.lit(c)))
    per_key = (versions.groupBy(*KEY)
               .agg(F.count(F.lit(1)).alias("versions"),
                    F.min("_first").alias("first_landed_at"),
                    F.max("_last").alias("last_landed_at"),
                    F.array_sort(F.filter(F.array(*changed_flags),
                                          lambda x: x.isNotNull())).alias("changed")))
    return per_key.where(F.col("versions") >= 2)


# ---------------------------------------------------------------- resent files


def _content_hashes(flights: DataFrame) -> DataFrame:
    """Distinct (file, content) pairs with two independent 64-bit content hashes."""
    distinct = flights.select("landing_file", "landed_at", *DATA).dropDuplicates(["landing_file", *DATA])
    content = [F.col(c) for c in DATA]
    return distinct.select(
        "landing_file", "landed_at", *DATA,
        F.xxhash64(*content).alias("_h1"),
        F.xxhash64(F.lit("salt"), *content).alias("_h2"))


def _alike_files(flights: DataFrame) -> DataFrame:
    """Files that may hold the same contents as another: the extremes of their content hashes agree.

    Extremes do not depend on repeats, so no row has to be shuffled to find them.
    """
    hashes = [F.xxhash64(*DATA), F.xxhash64(F.lit("salt"), *DATA)]
    extremes = [f"_{n}" for n in range(4)]
    files = flights.groupBy("landing_file").agg(
        *[f(h).alias(n) for n, (f, h) in zip(extremes, [(f, h) for f in (F.min, F.max) for h in hashes])])
    shared = files.groupBy(*extremes).agg(F.count(F.lit(1)).alias("_files")).where("_files > 1")
    return files.join(shared, extremes, "left_semi").select("landing_file")


def resent_files(flights: DataFrame) -> DataFrame:
    """Pairs of files that hold exactly the same set of record contents.

    Each file's content set is summarised by a fingerprint (its size and the
    exact sums of two independent 64-bit content hashes, which do not depend
    on row order); only files with equal fingerprints are paired, and each
    candidate pair is then confirmed exactly by matching its contents.  Files that
    cannot equal another are left out before any of this.
    """
    hashed = _content_hashes(flights.join(F.broadcast(_alike_files(flights)), "landing_file", "left_semi"))
    prints = (hashed.groupBy("landing_file")
                    .agg(F.count(F.lit(1)).alias("records"),
                         F.max("landed_at").alias("landed_at"),
                         F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_s1"),
                         F.sum(F.col("_h2").cast("decimal(38,0)")).alias("_s2")))
    a = prints.select(F.col("landing_file").alias("file_a"), F.col("records"),
                      F.col("landed_at").alias("file_a_landed_at"),
                      F.col("_s1"), F.col("_s2"))
    b = prints.select(F.col("landing_file").alias("file_b"), F.col("records").alias("_rb"),
                      F.col("landed_at").alias("file_b_landed_at"),
                      F.col("_s1").alias("_s1b"), F.col("_s2").alias("_s2b"))
    pairs = (a.join(b, (F.col("records") == F.col("_rb")) & (F.col("_s1") == F.col("_s1b"))
                    & (F.col("_s2") == F.col("_s2b")) & (F.col("file_a") < F.col("file_b")))
              .select("file_a", "file_b", "records", "file_a_landed_at", "file_b_landed_at"))
    # Exact confirmation: every distinct content of file_a is also one of file_b.
    ca = hashed.select(F.col("landing_file").alias("file_a"), "_h1", *DATA)
    cb = hashed.select(F.col("landing_file").alias("_fb"), F.col("_h1").alias("_h1b"),
                       *[F.col(c).alias(f"_b_{c}") for c in DATA])
    same_content = F.expr(" AND ".join(f"{c} <=> _b_{c}" for c in DATA))
    matched = (pairs.select("file_a", "file_b").join(ca, "file_a")
                    .join(cb, (F.col("file_b") == F.col("_fb")) & (F.col("_h1") == F.col("_h1b"))
                          & same_content)
                    .groupBy("file_a", "file_b")
                    .agg(F.count(F.lit(1)).alias("_matched")))
    return (pairs.join(matched, ["file_a", "file_b"])
                 .where(F.col("_matched") == F.col("records"))
                 .select("file_a", "file_b", "records", "file_a_landed_at", "file_b_landed_at"))


# ---------------------------------------------------------------- late records


LATE_AFTER_DAYS = 35


def late_records(flights: DataFrame, threshold_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Records that landed more than ``threshold_days`` after their month closed."""
    month = F.trunc(F.to_date("scheduled_departure"), "month")
    closes = F.add_months(month, 1)
    deadline = F.to_timestamp_ntz(F.date_add(closes, threshold_days).cast("string"))
    return (flights.where(F.col("scheduled_departure").isNotNull())
                   .select("landing_file", "landed_at", month.alias("month"), deadline.alias("_deadline"))
                   .where(F.col("landed_at") > F.col("_deadline"))
                   .groupBy("landing_file", "month")
                   .agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("records"))
                   .select("landing_file", "month", "landed_at", "records"))


# ---------------------------------------------------------------- validation


def _blank(c: Column) -> Column:
    return c.isNull() | (trim_ws(c) == "")


def _rule(name: str, broken: Column) -> Column:
    return F.when(F.coalesce(broken, F.lit(False)), F.lit(name))


def flight_rule_reasons(flights: DataFrame, standard: bool = False) -> Column:
    """Array of broken validation rules, in rule order; empty when the row is clean.

    ``standard`` rows have been standardised: their codes are never blank, their status needs no clean-up.
    """
    status = F.col("situation") if standard else normalise_status(F.col("situation"))
    blank = F.isnull if standard else _blank
    airline, origin, dest = F.col("airline_icao"), F.col("origin_icao"), F.col("dest_icao")
    rules = [
        _rule("missing_airline", blank(airline)),
        _rule("bad_airline", ~blank(airline) & ~airline.rlike(r"^[A-Z]{3}\z")),
        _rule("missing_origin", blank(origin)),
        _rule("missing_destination", blank(dest)),
        _rule("bad_airport", (~blank(origin) & ~origin.rlike(r"^[A-Z]{4}\z"))
              | (~blank(dest) & ~dest.rlike(r"^[A-Z]{4}\z"))),
        _rule("same_endpoints", origin == dest),
        _rule("missing_schedule", F.col("scheduled_departure").isNull()),
        _rule("unknown_situation", status.isNull() | ~status.isin(FLOWN, CANCELLED, NOT_INFORMED)),
        _rule("flown_without_departure", (status == FLOWN) & F.col("departed_at").isNull()),
        _rule("arrival_before_departure", F.col("arrived_at") < F.col("departed_at")),
    ]
    return F.filter(F.array(*rules), lambda x: x.isNotNull())


def flight_validation(flights: DataFrame) -> DataFrame:
    """Quarantine: one row per record position breaking at least one rule."""
    checked = flights.select("landing_file", "file_row", flight_rule_reasons(flights).alias("reasons"))
    # Rows sharing a file and position are copies, so they break the same
    # rules: a hash-based distinct collapses them without sorting.
    return checked.where(F.size("reasons") > 0).distinct()


def clean_flights(flights: DataFrame) -> DataFrame:
    """Rows breaking no validation rule, for the curated flight table."""
    return flights.where(F.size(flight_rule_reasons(flights)) == 0)


# ---------------------------------------------------------------- curated table


def flights_curated(spark: SparkSession, flights: DataFrame, out_dir: str) -> DataFrame:
    """Write the latest sound version of each flight, and quarantine all broken rows.

    Rows are checked after standardising; a missing flight number also breaks a row.  Below
    ``out_dir``, ``checked`` gets every standardised row with its ``reasons``, ``quarantine`` the
    broken rows as received with theirs, and ``flights`` the curated table, which is returned.
    Both are made from the stored check, so every rule is evaluated once for each row.
    """
    codes = ["airline_icao", "origin_icao", "dest_icao"]
    changed = [*codes, "flight_number", "situation"]
    standard = flights.select(
        F.struct(*changed).alias("received"), *[standard_code(F.col(c)).alias(c) for c in codes],
        standard_flight_number(F.col("flight_number")).alias("flight_number"),
        normalise_status(F.col("situation")).alias("situation"), *[c for c in T.FLIGHT_COLUMNS if c not in changed])
    unnumbered = F.when(F.col("flight_number").isNull(), F.array(F.lit("missing_flight_number"))).otherwise(
        F.array().cast("array<string>"))
    standard.withColumn("reasons", F.concat(flight_rule_reasons(standard, standard=True), unnumbered)).write.parquet(f"{out_dir}/checked")
    checked = spark.read.parquet(f"{out_dir}/checked")
    checked.where("size(reasons) > 0").select(
        *[F.col(f"received.{c}") if c in changed else c for c in T.FLIGHT_COLUMNS], "reasons").write.parquet(f"{out_dir}/quarantine")
    latest_per_key(checked.where("size(reasons) = 0"), KEY, ["landed_at", "landing_file", "file_row"],
                   NON_KEY_DATA + ["landing_file", "file_row", "landed_at"]).write.parquet(f"{out_dir}/flights")
    return spark.read.parquet(f"{out_dir}/flights")


# ---------------------------------------------------------------- jobs


def flights_curated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights_curated(spark, T.flights(spark, tables_dir), work_dir(spark, "curated-flights"))


def flights_standardised_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights_standardised(T.flights(spark, tables_dir))


def flights_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights_dedup(T.flights(spark, tables_dir))


def flights_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights_upsert(T.flights(spark, tables_dir))


def flight_revision_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_revision_audit(T.flights(spark, tables_dir))


def resent_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_files(T.flights(spark, tables_dir))


def late_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_records(T.flights(spark, tables_dir))


def flight_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flight_validation(T.flights(spark, tables_dir))
