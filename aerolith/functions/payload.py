"""Airport lookup responses: JSON parsing and outcome classification.

A response is ``found`` when the status is 200 and the body is a JSON object
with a non-null ``icao`` and no top-level ``error`` key; ``not_found`` when
the status is 200 and the object carries an ``error`` key (in either of the
service's shapes); and ``failed`` otherwise (throttling, server errors,
timeouts, non-JSON bodies).  Parsing uses ``from_json`` and
``json_object_keys``, so it runs as generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "found"
NOT_FOUND = "not_found"
FAILED = "failed"

# Fields read from a found airport.
AIRPORT_SCHEMA = ("icao string, name string, state string, iata string, "
                  "city string, latitude double, longitude double")
AIRPORT_FIELDS = ["icao", "name", "state", "iata", "city", "latitude", "longitude"]

# Top-level keys the lookup service documents for an airport; anything else
# is reported as an extra key.
KNOWN_KEYS = [
    "id", "iata", "icao", "name", "location", "street_number", "street",
    "city", "county", "state", "country_iso", "country", "postal_code",
    "phone", "latitude", "longitude", "uct", "website",
]


def classify(status: Column, body: Column) -> Column:
    """Struct with the outcome, the parsed airport fields and the extra keys."""
    keys = F.json_object_keys(body)
    parsed = F.from_json(body, AIRPORT_SCHEMA)
    # The lenient parser stops at the end of the first object and turns numbers into text.
    strict = F.try_parse_json(body)
    is_object = keys.isNotNull() & strict.isNotNull() & body.rlike(r"(?s)^\s*\{.*\}\s*\z")
    has_code = F.schema_of_variant(F.try_variant_get(strict, "$.icao", "variant")) == "STRING"
    has_error = F.array_contains(keys, "error")
    ok = status == 200
    outcome = (F.when(ok & is_object & ~has_error & has_code, F.lit(FOUND))
               .when(ok & is_object & has_error, F.lit(NOT_FOUND))
               .otherwise(F.lit(FAILED)))
    found = outcome == FOUND
    fields = [F.when(found, parsed[name]).alias(name) for name in AIRPORT_FIELDS]
    extra = F.when(found, F.array_sort(F.array_except(
        keys, F.array(*[F.lit(k) for k in KNOWN_KEYS]))))
    return F.struct(outcome.alias("outcome"), *fields, extra.alias("extra_keys"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """One row per response with its outcome and, when found, typed fields."""
    c = classify(F.col("status"), F.col("body")).alias("p")
    return responses.select(
        "request_icao", "run_stamp", "requested_at", "status", "body", c,
    ).select(
        "request_icao", "run_stamp", "requested_at", "status", "body",
        "p.outcome", *[f"p.{n}" for n in AIRPORT_FIELDS], "p.extra_keys",
    )
