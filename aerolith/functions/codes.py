"""Airline, airport and flight code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolith.functions.text import blank_to_null, tokens, trim_ws

# Normalised flight status values.
FLOWN = "REALIZADO"
CANCELLED = "CANCELADO"
NOT_INFORMED = "NAO INFORMADO"


def icao_token(icao_iata: Column) -> Column:
    """First white-space separated token of the registry's combined code field."""
    return F.get(tokens(icao_iata), 0)


def iata_token(icao_iata: Column) -> Column:
    """Second token of the combined code field, null when absent."""
    return F.get(tokens(icao_iata), 1)


def standard_code(col: Column) -> Column:
    """Trimmed, upper-cased code; null when null or blank."""
    return F.upper(blank_to_null(col))


def standard_flight_number(col: Column) -> Column:
    """Trimmed flight number without leading zeros ('0070' -> '70', '000' -> '0')."""
    trimmed = trim_ws(col)
    return F.when(F.startswith(trimmed, F.lit("0")), F.regexp_replace(trimmed, r"^[0\s]+(?!$)", "")).when(trimmed != "", trimmed)
