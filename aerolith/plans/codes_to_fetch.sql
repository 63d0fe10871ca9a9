-- Flight airport codes never found by a lookup, with their flight counts.
WITH ends AS (
  SELECT origin_icao AS icao FROM flight_records WHERE origin_icao IS NOT NULL
  UNION ALL SELECT dest_icao FROM flight_records WHERE dest_icao IS NOT NULL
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
SELECT icao, count(*) AS flights FROM ends
WHERE icao NOT IN (SELECT request_icao FROM found)
GROUP BY icao
