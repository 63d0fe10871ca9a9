-- Late arrivals per airline and day, and those that a late departure follows within two hours.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), flown AS (SELECT * FROM latest WHERE status = 'REALIZADO'),
arrivals AS (
  SELECT * FROM flown WHERE arrived_at > scheduled_arrival + INTERVAL 15 MINUTE AND dest_icao IS NOT NULL
), departures AS (SELECT * FROM flown WHERE departed_at > scheduled_departure + INTERVAL 15 MINUTE),
judged AS (
  SELECT a.airline_icao, CAST(a.arrived_at AS DATE) AS day, EXISTS (
    SELECT 1 FROM departures d
    WHERE d.airline_icao = a.airline_icao AND d.origin_icao = a.dest_icao
      AND d.departed_at >= a.arrived_at AND d.departed_at <= a.arrived_at + INTERVAL 2 HOUR
      AND (d.flight_number != a.flight_number OR d.scheduled_departure != a.scheduled_departure)) AS followed
  FROM arrivals a
)
SELECT airline_icao, day, count(*) AS late_arrivals, count(*) FILTER (followed) AS followed,
       count(*) FILTER (followed) / count(*) AS followed_share
FROM judged GROUP BY 1, 2
