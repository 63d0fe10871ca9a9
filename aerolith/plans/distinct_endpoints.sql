-- Distinct origin/destination codes (null once) and their roles.
WITH ends AS (
  SELECT origin_icao AS icao, true AS o, false AS d FROM flight_records
  UNION ALL
  SELECT dest_icao AS icao, false AS o, true AS d FROM flight_records
)
SELECT icao, bool_or(o) AS as_origin, bool_or(d) AS as_destination FROM ends GROUP BY icao
