-- Original route report: per airline, largest origin and largest destination, independently.
WITH maxima AS (
  SELECT airline_icao, max(origin_icao) AS max_origin, max(dest_icao) AS max_dest
  FROM flight_records GROUP BY airline_icao
), reg AS (
  SELECT *, regexp_extract_all(icao_iata, '\S+')[1] AS icao FROM airline_registry
), airlines AS (
  SELECT airline_name, icao FROM reg WHERE airline_name IS NOT NULL AND icao IS NOT NULL
), resp AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys
  FROM airport_responses
), airports AS (
  SELECT json_extract_string(body, '$.icao') AS icao, json_extract_string(body, '$.name') AS name,
         json_extract_string(body, '$.state') AS state
  FROM resp
  WHERE status = 200 AND keys IS NOT NULL AND NOT list_contains(keys, 'error')
    AND json_extract_string(body, '$.icao') IS NOT NULL
)
SELECT a.airline_name AS razao_social, o.name AS nome_aerod_orig, o.icao AS icao_aerod_orig,
       o.state AS estado_aerod_orig, d.name AS nome_aerod_dest, d.icao AS icao_aerod_dest,
       d.state AS estado_aerod_dest
FROM maxima m
LEFT JOIN airlines a ON a.icao = m.airline_icao
LEFT JOIN airports o ON o.icao = m.max_origin
LEFT JOIN airports d ON d.icao = m.max_dest
