-- Every route tied for the highest flight count of its airline.
WITH routes AS (
  SELECT airline_icao, origin_icao, dest_icao, count(*) AS flights
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND origin_icao IS NOT NULL AND dest_icao IS NOT NULL
  GROUP BY airline_icao, origin_icao, dest_icao
)
SELECT * FROM routes
QUALIFY flights = max(flights) OVER (PARTITION BY airline_icao)
