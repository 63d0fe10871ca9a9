-- Per airline: largest route count and, independently, the largest codes.
WITH routes AS (
  SELECT airline_icao, origin_icao, dest_icao, count(*) AS flights
  FROM flight_records
  GROUP BY airline_icao, origin_icao, dest_icao
)
SELECT airline_icao, max(flights) AS max_flights, max(origin_icao) AS max_origin, max(dest_icao) AS max_dest
FROM routes GROUP BY airline_icao
