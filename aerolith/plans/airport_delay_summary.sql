-- Departures measured, mean delay and delays over 15 minutes per origin and year.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status,
         count(*) OVER (PARTITION BY airline_icao, flight_number, scheduled_departure) AS records
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), flown AS (SELECT * FROM latest WHERE status = 'REALIZADO'),
d AS (SELECT origin_icao, CAST(year(scheduled_departure) AS INTEGER) AS year,
             (date_diff('microsecond', scheduled_departure, departed_at) / 60000000.0) AS delay
      FROM flown WHERE origin_icao IS NOT NULL AND departed_at IS NOT NULL)
SELECT origin_icao, year, count(*) AS departures, avg(delay) AS avg_delay_min,
       count(*) FILTER (WHERE delay > 15) AS delayed_15
FROM d GROUP BY 1, 2
