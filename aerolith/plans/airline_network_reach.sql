-- Distinct airports served and directed routes flown per airline.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status,
         count(*) OVER (PARTITION BY airline_icao, flight_number, scheduled_departure) AS records
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), flown AS (SELECT * FROM latest WHERE status = 'REALIZADO'),
ends AS (SELECT airline_icao, origin_icao AS icao FROM flown UNION ALL SELECT airline_icao, dest_icao FROM flown),
a AS (SELECT airline_icao, count(DISTINCT icao) AS airports FROM ends GROUP BY 1),
r AS (SELECT airline_icao, count(DISTINCT (origin_icao, dest_icao)) FILTER (WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL) AS routes,
             count(*) AS flights FROM flown GROUP BY 1)
SELECT r.airline_icao, coalesce(a.airports, 0) AS airports, r.routes, r.flights FROM r LEFT JOIN a USING (airline_icao)
