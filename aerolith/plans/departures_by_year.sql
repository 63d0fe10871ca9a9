-- Departures per origin, airline and year of actual departure.
SELECT origin_icao AS airport_icao, airline_icao, CAST(year(departed_at) AS INTEGER) AS year, count(*) AS departures
FROM flight_records
WHERE origin_icao IS NOT NULL AND airline_icao IS NOT NULL AND departed_at IS NOT NULL
GROUP BY ALL
