-- Cancellation rate per directed route, latest versions.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status,
         count(*) OVER (PARTITION BY airline_icao, flight_number, scheduled_departure) AS records
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
)
SELECT origin_icao, dest_icao, count(*) AS flights, count(*) FILTER (WHERE status = 'CANCELADO') AS cancelled,
       (count(*) FILTER (WHERE status = 'CANCELADO')) / count(*) AS cancel_rate
FROM latest WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL GROUP BY 1, 2
