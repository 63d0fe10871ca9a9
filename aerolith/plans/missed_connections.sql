-- Planned connections of one airline per airport and year, and what became of them.
WITH standard AS (
  SELECT * REPLACE (
    nullif(upper(regexp_replace(airline_icao, '^\s+|\s+$', '', 'g')), '') AS airline_icao,
    nullif(upper(regexp_replace(origin_icao, '^\s+|\s+$', '', 'g')), '') AS origin_icao,
    nullif(upper(regexp_replace(dest_icao, '^\s+|\s+$', '', 'g')), '') AS dest_icao,
    CASE WHEN regexp_replace(flight_number, '^\s+|\s+$', '', 'g') = '' THEN NULL
         WHEN regexp_full_match(regexp_replace(flight_number, '^\s+|\s+$', '', 'g'), '0+') THEN '0'
         ELSE regexp_replace(regexp_replace(flight_number, '^\s+|\s+$', '', 'g'), '^0+', '') END AS flight_number,
    strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS situation)
  FROM flight_records
), curated AS (
  SELECT airline_icao, flight_number, scheduled_departure, authorization_code, line_type, origin_icao, dest_icao,
         departed_at, scheduled_arrival, arrived_at, situation, justification_code, remarks, landing_file, file_row, landed_at
  FROM standard
  WHERE regexp_full_match(airline_icao, '[A-Z]{3}') AND regexp_full_match(origin_icao, '[A-Z]{4}')
    AND regexp_full_match(dest_icao, '[A-Z]{4}') AND origin_icao != dest_icao
    AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
    AND situation IN ('REALIZADO', 'CANCELADO', 'NAO INFORMADO')
    AND NOT (situation = 'REALIZADO' AND departed_at IS NULL)
    AND coalesce(arrived_at >= departed_at, true)
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), pairs AS (
  SELECT a.dest_icao AS airport_icao, CAST(year(a.scheduled_arrival) AS INT) AS year,
         CASE WHEN 'CANCELADO' IN (a.situation, b.situation) THEN 'missed'
              WHEN a.arrived_at IS NULL OR b.departed_at IS NULL THEN 'unknown'
              WHEN b.departed_at >= a.arrived_at + INTERVAL 30 MINUTE THEN 'kept' ELSE 'missed' END AS outcome
  FROM curated a JOIN curated b
    ON a.airline_icao = b.airline_icao AND a.dest_icao = b.origin_icao AND a.origin_icao != b.dest_icao
   AND b.scheduled_departure BETWEEN a.scheduled_arrival + INTERVAL 30 MINUTE AND a.scheduled_arrival + INTERVAL 180 MINUTE
)
SELECT airport_icao, year, count(*) AS connections, count(*) FILTER (outcome = 'kept') AS kept,
       count(*) FILTER (outcome = 'missed') AS missed, count(*) FILTER (outcome = 'unknown') AS unknown,
       count(*) FILTER (outcome = 'missed') / nullif(count(*) FILTER (outcome != 'unknown'), 0) AS missed_share
FROM pairs GROUP BY 1, 2
