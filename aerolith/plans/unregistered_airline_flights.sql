-- Airline codes that fly but match no registry ICAO token.
WITH registered AS (
  SELECT DISTINCT regexp_extract_all(icao_iata, '\S+')[1] AS icao FROM airline_registry
)
SELECT airline_icao, count(*) AS flights, min(scheduled_departure) AS first_departure, max(scheduled_departure) AS last_departure
FROM flight_records
WHERE airline_icao IS NOT NULL AND airline_icao NOT IN (SELECT icao FROM registered WHERE icao IS NOT NULL)
GROUP BY airline_icao
