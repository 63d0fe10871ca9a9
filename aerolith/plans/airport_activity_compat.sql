-- Original activity report: two-sided groups only, every dimension row multiplies, year hidden.
WITH dep AS (
  SELECT origin_icao AS airport_icao, airline_icao, year(departed_at) AS year, count(*) AS n
  FROM flight_records GROUP BY ALL
), arr AS (
  SELECT dest_icao AS airport_icao, airline_icao, year(departed_at) AS year, count(*) AS n
  FROM flight_records GROUP BY ALL
), both_sides AS (
  SELECT d.airport_icao, d.airline_icao, d.n AS departures, a.n AS arrivals
  FROM dep d JOIN arr a ON d.airport_icao = a.airport_icao AND d.airline_icao = a.airline_icao AND d.year = a.year
), reg AS (
  SELECT *, regexp_extract_all(icao_iata, '\S+')[1] AS icao FROM airline_registry
), airlines AS (
  SELECT airline_name, icao FROM reg WHERE airline_name IS NOT NULL AND icao IS NOT NULL
), resp AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys
  FROM airport_responses
), airports AS (
  SELECT json_extract_string(body, '$.icao') AS icao, json_extract_string(body, '$.name') AS name
  FROM resp
  WHERE status = 200 AND keys IS NOT NULL AND NOT list_contains(keys, 'error')
    AND json_extract_string(body, '$.icao') IS NOT NULL
)
SELECT p.name AS nome_aerodromo, p.icao AS icao_aerodromo, c.airline_name AS cia_aerea,
       b.departures AS rota_origem, b.arrivals AS rota_destino, b.departures + b.arrivals AS pousos_e_decolagens
FROM both_sides b
JOIN airports p ON p.icao = b.airport_icao
JOIN airlines c ON c.icao = b.airline_icao
