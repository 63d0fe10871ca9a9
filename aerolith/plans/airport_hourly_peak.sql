-- Busiest planned hour per airport and year.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status,
         count(*) OVER (PARTITION BY airline_icao, flight_number, scheduled_departure) AS records
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
),
planned AS (SELECT * FROM latest WHERE status IS DISTINCT FROM 'CANCELADO'),
ends AS (
  SELECT origin_icao AS airport_icao, scheduled_departure AS ts FROM planned
  UNION ALL SELECT dest_icao, scheduled_arrival FROM planned
), counts AS (
  SELECT airport_icao, CAST(year(ts) AS INTEGER) AS year, CAST(hour(ts) AS INTEGER) AS peak_hour, count(*) AS movements
  FROM ends WHERE airport_icao IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
)
SELECT * FROM counts
QUALIFY row_number() OVER (PARTITION BY airport_icao, year ORDER BY movements DESC, peak_hour) = 1
