-- The latest sound version of each flight, after standardising its codes.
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
)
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
