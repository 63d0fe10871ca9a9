-- Departures, arrivals and movements per airport, airline and year, with names.
WITH dep AS (
  SELECT origin_icao AS airport_icao, airline_icao, CAST(year(departed_at) AS INTEGER) AS year, count(*) AS n
  FROM flight_records
  WHERE origin_icao IS NOT NULL AND airline_icao IS NOT NULL AND departed_at IS NOT NULL GROUP BY ALL
), arr AS (
  SELECT dest_icao AS airport_icao, airline_icao, CAST(year(departed_at) AS INTEGER) AS year, count(*) AS n
  FROM flight_records
  WHERE dest_icao IS NOT NULL AND airline_icao IS NOT NULL AND departed_at IS NOT NULL GROUP BY ALL
), act AS (
  SELECT coalesce(d.airport_icao, a.airport_icao) AS airport_icao, coalesce(d.airline_icao, a.airline_icao) AS airline_icao,
         coalesce(d.year, a.year) AS year, coalesce(d.n, 0) AS departures, coalesce(a.n, 0) AS arrivals
  FROM dep d FULL JOIN arr a ON d.airport_icao = a.airport_icao AND d.airline_icao = a.airline_icao AND d.year = a.year
), reg AS (
  SELECT *, regexp_extract_all(icao_iata, '\S+')[1] AS icao FROM airline_registry
), airlines AS (
  SELECT icao, airline_name FROM reg WHERE icao IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY icao ORDER BY landed_at DESC, landing_file DESC, file_row) = 1
), resp AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys
  FROM airport_responses
), found AS (
  SELECT json_extract_string(body, '$.icao') AS icao, json_extract_string(body, '$.name') AS name,
         requested_at, run_stamp
  FROM resp
  WHERE status = 200 AND keys IS NOT NULL AND NOT list_contains(keys, 'error')
    AND json_extract_string(body, '$.icao') IS NOT NULL
), airports AS (
  SELECT * FROM found
  QUALIFY row_number() OVER (PARTITION BY icao ORDER BY requested_at DESC, run_stamp DESC) = 1
)
SELECT act.airport_icao, p.name AS airport_name, act.year, act.airline_icao, a.airline_name,
       act.departures, act.arrivals, act.departures + act.arrivals AS movements
FROM act
LEFT JOIN airports p ON p.icao = act.airport_icao
LEFT JOIN airlines a ON a.icao = act.airline_icao
