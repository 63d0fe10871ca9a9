"""Airline registry landing files: ';'-separated text with a header per file.

Each file is read whole (registry files are small) and split into lines, so
every data line keeps its exact zero-based position in its file.  Values are
looked up by the header of their own file, which aligns files whose column
order or column set differ in the same single scan: a column missing from a
file is null for its rows, and no value is ever placed by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.codes import iata_token, icao_token

# Header of a registry file as published (the registry's own column titles).
RAW_HEADER = ["Razão Social", "ICAO IATA", "CNPJ", "Atividades Aéreas", "Endereço Sede",
              "Telefone", "E-Mail", "Decisão Operacional", "Data Decisão Operacional",
              "Validade Operacional"]

# Normalised header (lower case, blanks as underscores) -> curated column name.
COLUMN_FOR_HEADER = {
    "razão_social": "airline_name",
    "icao_iata": "icao_iata",
    "cnpj": "tax_id",
    "atividades_aéreas": "activities",
    "endereço_sede": "address",
    "telefone": "phone",
    "e-mail": "email",
    "decisão_operacional": "decision",
    "data_decisão_operacional": "decision_date",
    "validade_operacional": "valid_until",
}
REGISTRY_COLUMNS = list(COLUMN_FOR_HEADER.values())
CURATED_COLUMNS = REGISTRY_COLUMNS + ["icao", "iata", "source_file", "source_row"]
SEPARATOR = ";"


def normalise_header(col: Column) -> Column:
    """Lower case, each blank replaced by an underscore."""
    return F.translate(F.lower(col), " ", "_")


def _field(header: str) -> Column:
    """The value under ``header``; an empty field (or a missing column) is null."""
    raw = F.col("fields")[header]
    return F.when(raw != "", raw)


def parse_registry_text(files: DataFrame) -> DataFrame:
    """Rows of registry files given as (``source_file``, ``value`` = whole text)."""
    lines = F.split(F.regexp_replace(F.regexp_replace(F.col("value"), "^\ufeff", ""), "\r\n", "\n"), "\n")
    header = F.transform(F.split(F.get(lines, 0), SEPARATOR, -1), normalise_header)
    exploded = files.select("source_file", header.alias("header"),
                            F.posexplode(lines).alias("line_no", "line"))
    split = F.split(F.col("line"), SEPARATOR, -1)
    body = exploded.where((F.col("line_no") > 0) & (F.col("line") != ""))
    fields = F.map_from_arrays(
        F.slice(F.col("header"), 1, F.least(F.size("header"), F.size(split))),
        F.slice(split, 1, F.least(F.size("header"), F.size(split))))
    by_name = body.select(
        "source_file", (F.col("line_no") - 1).cast("long").alias("source_row"),
        fields.alias("fields"))
    return by_name.select(
        *[_field(h).alias(name) for h, name in COLUMN_FOR_HEADER.items()],
        "source_file", "source_row")


def empty_registry(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], ", ".join(f"`{c}` string" for c in REGISTRY_COLUMNS + ["icao", "iata", "source_file"])
        + ", source_row bigint")


def read_registry_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The given registry files, aligned by header name.

    Returns the registry columns, the ICAO and IATA tokens split from the
    combined code field, the file name and the line position.  No files give
    an empty table with the same columns.
    """
    if not paths:
        return empty_registry(spark)
    files = (spark.read.text(paths, wholetext=True)
                  .select(F.col("_metadata.file_name").alias("source_file"), "value"))
    rows = parse_registry_text(files)
    return rows.select(*REGISTRY_COLUMNS,
                       icao_token(F.col("icao_iata")).alias("icao"),
                       iata_token(F.col("icao_iata")).alias("iata"),
                       "source_file", "source_row")
