-- Scheduled flights per airline and month by status, latest versions.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status,
         count(*) OVER (PARTITION BY airline_icao, flight_number, scheduled_departure) AS records
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
)
SELECT airline_icao, CAST(date_trunc('month', scheduled_departure) AS DATE) AS month, count(*) AS flights,
  count(*) FILTER (WHERE status = 'REALIZADO') AS flown, count(*) FILTER (WHERE status = 'CANCELADO') AS cancelled,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('REALIZADO', 'CANCELADO')) AS other
FROM latest GROUP BY 1, 2
