-- Flights per airline and directed route; nulls form their own groups.
SELECT airline_icao, origin_icao, dest_icao, count(*) AS flights
FROM flight_records
GROUP BY airline_icao, origin_icao, dest_icao
