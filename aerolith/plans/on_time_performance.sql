-- On-time share and mean departure delay per airline and month.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status,
         count(*) OVER (PARTITION BY airline_icao, flight_number, scheduled_departure) AS records
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), flown AS (SELECT * FROM latest WHERE status = 'REALIZADO'),
d AS (SELECT airline_icao, CAST(date_trunc('month', scheduled_departure) AS DATE) AS month,
             (date_diff('microsecond', scheduled_departure, departed_at) / 60000000.0) AS delay
      FROM flown WHERE departed_at IS NOT NULL)
SELECT airline_icao, month, count(*) AS measured, count(*) FILTER (WHERE delay <= 15) AS on_time,
       (count(*) FILTER (WHERE delay <= 15)) / count(*) AS on_time_share, avg(delay) AS avg_delay_min
FROM d GROUP BY 1, 2
