"""Airline registry quality: repeated deliveries, format rules, tax-id conflicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith import tables as T
from aerolith.functions import parse_day_month_year, tokens, trim_ws
from aerolith.functions.codes import iata_token, icao_token
from aerolith.functions.text import blank_to_null
from aerolith.operators.ranking import latest_per_key
from aerolith.session import work_dir

DATA = T.REGISTRY_DATA_COLUMNS


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """Entries delivered more than once unchanged, with their files and first landing."""
    return (registry.groupBy(*DATA)
                    .agg(F.count(F.lit(1)).alias("copies"),
                         F.array_sort(F.collect_set("landing_file")).alias("files"),
                         F.min("landed_at").alias("first_landed_at"))
                    .where(F.col("copies") > 1))


def _rule(name: str, broken: Column) -> Column:
    return F.when(F.coalesce(broken, F.lit(False)), F.lit(name))


TAX_ID_PUNCTUATED = r"^\d{2}\.\d{3}\.\d{3}/\d{4}-\d{2}\z"
TAX_ID_DIGITS = r"^\d{14}\z"


def registry_rule_reasons() -> Column:
    """Array of broken registry rules, in rule order; empty when the entry is clean."""
    toks = tokens(F.col("icao_iata"))
    n_tokens = F.coalesce(F.size(toks), F.lit(0))
    first, second = F.get(toks, 0), F.get(toks, 1)
    name = F.col("airline_name")
    tax = F.col("tax_id")
    decided = parse_day_month_year(F.col("decision_date"))
    valid = parse_day_month_year(F.col("valid_until"))
    rules = [
        _rule("missing_name", name.isNull() | (trim_ws(name) == "")),
        _rule("missing_icao", first.isNull()),
        _rule("bad_icao", first.isNotNull() & ~first.rlike(r"^[A-Z]{3}\z")),
        _rule("bad_iata", second.isNotNull() & ~second.rlike(r"^[A-Z0-9]{2}\z")),
        _rule("extra_tokens", n_tokens > 2),
        _rule("bad_tax_id", tax.isNull() | ~(tax.rlike(TAX_ID_PUNCTUATED) | tax.rlike(TAX_ID_DIGITS))),
        _rule("bad_decision_date", decided.isNull()),
        _rule("bad_valid_until", F.col("valid_until").isNotNull() & valid.isNull()),
    ]
    return F.filter(F.array(*rules), lambda x: x.isNotNull())


def registry_validation(registry: DataFrame) -> DataFrame:
    """Quarantine: registry lines breaking at least one format rule, with every reason."""
    return (registry.select("landing_file", "file_row", registry_rule_reasons().alias("reasons"))
                    .where(F.size("reasons") > 0))


def clean_registry(registry: DataFrame) -> DataFrame:
    """Registry lines that break no rule, for the curated airline table."""
    return registry.where(F.size(registry_rule_reasons()) == 0)


def airlines_curated(spark: SparkSession, registry: DataFrame, out_dir: str) -> DataFrame:
    """Write the latest sound entry of each airline with typed fields, and quarantine all broken lines.

    Values are trimmed before they are checked, and a value left empty is null.  Below ``out_dir``,
    ``quarantine`` gets the broken lines as received with their ``reasons``, and ``airlines`` the
    curated table, which is returned.  A broken later entry never replaces a sound earlier one.
    """
    delivery = ["landing_file", "file_row", "landed_at"]
    checked = registry.select(F.struct(*DATA, *delivery).alias("received"), *[blank_to_null(F.col(c)).alias(c) for c in DATA],
                              *delivery).withColumn("reasons", registry_rule_reasons())
    checked.where(F.size("reasons") > 0).select("received.*", "reasons").write.parquet(f"{out_dir}/quarantine")
    parts = F.transform(F.split("activities", ","), trim_ws)
    sound = checked.where(F.size("reasons") == 0).withColumns({
        "icao": icao_token(F.col("icao_iata")), "iata": iata_token(F.col("icao_iata")),
        "tax_id": F.regexp_replace("tax_id", "[^0-9]", ""), "activities": F.filter(parts, lambda x: x != ""),
        "decision_date": parse_day_month_year(F.col("decision_date")), "valid_until": parse_day_month_year(F.col("valid_until"))})
    latest_per_key(sound, ["icao"], ["landed_at", "landing_file", -F.col("file_row")],
                   ["iata", *[c for c in DATA if c != "icao_iata"], *delivery]).write.parquet(f"{out_dir}/airlines")
    return spark.read.parquet(f"{out_dir}/airlines")


def registry_tax_id_conflicts(registry: DataFrame) -> DataFrame:
    """Tax ids (digits only) registered under more than one ICAO code or name."""
    digits = F.regexp_replace(F.col("tax_id"), r"[^0-9]", "")
    return (registry.select(digits.alias("tax_digits"),
                            icao_token(F.col("icao_iata")).alias("icao"), "airline_name")
                    .where(F.col("tax_digits").isNotNull() & (F.col("tax_digits") != ""))
                    .groupBy("tax_digits")
                    .agg(F.array_sort(F.collect_set("icao")).alias("icaos"),
                         F.array_sort(F.collect_set("airline_name")).alias("names"),
                         F.count(F.lit(1)).alias("rows"))
                    .where((F.size("icaos") > 1) | (F.size("names") > 1)))


def registry_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_duplicates(T.registry(spark, tables_dir))


def registry_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_validation(T.registry(spark, tables_dir))


def registry_tax_id_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_tax_id_conflicts(T.registry(spark, tables_dir))


def airlines_curated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return airlines_curated(spark, T.registry(spark, tables_dir), work_dir(spark, "curated-airlines"))
