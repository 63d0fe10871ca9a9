-- Airline share of flown flights per directed route and year.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status,
         count(*) OVER (PARTITION BY airline_icao, flight_number, scheduled_departure) AS records
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), flown AS (SELECT * FROM latest WHERE status = 'REALIZADO'),
c AS (SELECT origin_icao, dest_icao, CAST(year(scheduled_departure) AS INTEGER) AS year, airline_icao, count(*) AS flights
      FROM flown WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, flights / sum(flights) OVER (PARTITION BY origin_icao, dest_icao, year) AS share FROM c
