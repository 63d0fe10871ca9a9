-- Flown movements per airport and year with the change on the previous year.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status,
         count(*) OVER (PARTITION BY airline_icao, flight_number, scheduled_departure) AS records
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), flown AS (SELECT * FROM latest WHERE status = 'REALIZADO'),
ends AS (SELECT origin_icao AS airport_icao, scheduled_departure FROM flown UNION ALL SELECT dest_icao, scheduled_departure FROM flown),
y AS (SELECT airport_icao, CAST(year(scheduled_departure) AS INTEGER) AS year, count(*) AS movements
      FROM ends WHERE airport_icao IS NOT NULL GROUP BY 1, 2)
SELECT y.airport_icao, y.year, y.movements, p.movements AS prev_movements,
       (y.movements - p.movements) / p.movements AS growth
FROM y LEFT JOIN y p ON p.airport_icao = y.airport_icao AND p.year = y.year - 1
