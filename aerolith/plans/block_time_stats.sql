-- Scheduled and actual block times per directed route, in minutes.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status,
         count(*) OVER (PARTITION BY airline_icao, flight_number, scheduled_departure) AS records
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), flown AS (SELECT * FROM latest WHERE status = 'REALIZADO'),
b AS (SELECT origin_icao, dest_icao, (date_diff('microsecond', departed_at, arrived_at) / 60000000.0) AS actual,
             (date_diff('microsecond', scheduled_departure, scheduled_arrival) / 60000000.0) AS planned
      FROM flown WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL AND departed_at IS NOT NULL
        AND arrived_at IS NOT NULL AND arrived_at >= departed_at)
SELECT origin_icao, dest_icao, count(*) AS flights, median(actual) AS median_actual_min,
       avg(actual) AS mean_actual_min, avg(planned) AS mean_planned_min
FROM b GROUP BY 1, 2
