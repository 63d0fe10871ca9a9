-- Flown flights between the states of both ends, per year.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status,
         count(*) OVER (PARTITION BY airline_icao, flight_number, scheduled_departure) AS records
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), flown AS (SELECT * FROM latest WHERE status = 'REALIZADO'), resp AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys
  FROM airport_responses
), found AS (
  SELECT request_icao, json_extract_string(body, '$.icao') AS icao, json_extract_string(body, '$.state') AS state,
         requested_at, run_stamp
  FROM resp
  WHERE status = 200 AND keys IS NOT NULL AND NOT list_contains(keys, 'error')
    AND json_extract_string(body, '$.icao') IS NOT NULL
), airports AS (
  SELECT * FROM found
  QUALIFY row_number() OVER (PARTITION BY icao ORDER BY requested_at DESC, run_stamp DESC) = 1
)
SELECT o.state AS origin_state, d.state AS dest_state, CAST(year(f.scheduled_departure) AS INTEGER) AS year, count(*) AS flights
FROM flown f JOIN airports o ON o.icao = f.origin_icao JOIN airports d ON d.icao = f.dest_icao
GROUP BY 1, 2, 3
