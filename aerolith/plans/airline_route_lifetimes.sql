-- First and last month flown, months flown and flights per airline and directed route.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), flown AS (SELECT * FROM latest WHERE status = 'REALIZADO')
SELECT airline_icao, origin_icao, dest_icao,
       CAST(min(date_trunc('month', scheduled_departure)) AS DATE) AS first_month,
       CAST(max(date_trunc('month', scheduled_departure)) AS DATE) AS last_month,
       count(DISTINCT date_trunc('month', scheduled_departure)) AS months_flown, count(*) AS flights
FROM flown WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL
GROUP BY 1, 2, 3
