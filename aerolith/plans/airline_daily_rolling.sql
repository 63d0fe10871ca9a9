-- Daily flown flights per airline with a trailing seven-day total.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status,
         count(*) OVER (PARTITION BY airline_icao, flight_number, scheduled_departure) AS records
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), flown AS (SELECT * FROM latest WHERE status = 'REALIZADO'),
d AS (SELECT airline_icao, CAST(scheduled_departure AS DATE) AS day, count(*) AS flights FROM flown GROUP BY 1, 2)
SELECT a.airline_icao, a.day, a.flights,
  (SELECT sum(b.flights) FROM d b WHERE b.airline_icao = a.airline_icao AND b.day BETWEEN a.day - 6 AND a.day) AS rolling_7d
FROM d a
