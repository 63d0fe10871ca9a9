"""Column expressions used across the jobs."""

from aerolith.functions.codes import (CANCELLED, FLOWN, NOT_INFORMED, iata_token,
                                      icao_token, standard_code,
                                      standard_flight_number)
from aerolith.functions.dates import (minutes_between, month_start,
                                      parse_day_month_year, run_stamp,
                                      whole_minutes_between)
from aerolith.functions.payload import classify, parse_responses
from aerolith.functions.text import (blank_to_null, normalise_status,
                                     strip_accents, tokens, trim_ws)

__all__ = [
    "CANCELLED", "FLOWN", "NOT_INFORMED", "iata_token", "icao_token",
    "standard_code", "standard_flight_number", "minutes_between", "month_start",
    "parse_day_month_year", "run_stamp", "whole_minutes_between", "classify",
    "parse_responses", "blank_to_null", "normalise_status", "strip_accents",
    "tokens", "trim_ws",
]
