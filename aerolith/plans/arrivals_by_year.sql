-- Arrivals per destination, airline and year of actual departure.
SELECT dest_icao AS airport_icao, airline_icao, CAST(year(departed_at) AS INTEGER) AS year, count(*) AS arrivals
FROM flight_records
WHERE dest_icao IS NOT NULL AND airline_icao IS NOT NULL AND departed_at IS NOT NULL
GROUP BY ALL
