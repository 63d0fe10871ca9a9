-- Coverage of flight airport codes by the airport dimension.
WITH ends AS (
  SELECT DISTINCT icao FROM (SELECT origin_icao AS icao FROM flight_records UNION ALL SELECT dest_icao FROM flight_records)
  WHERE icao IS NOT NULL
), resp AS (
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
SELECT coalesce(e.icao, a.icao) AS icao, e.icao IS NOT NULL AS in_flights, a.icao IS NOT NULL AS in_airports
FROM ends e FULL JOIN airports a ON a.icao = e.icao
