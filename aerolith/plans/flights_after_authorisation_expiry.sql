-- Flown flights scheduled after the airline's authorisation expired.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status,
         count(*) OVER (PARTITION BY airline_icao, flight_number, scheduled_departure) AS records
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), flown AS (SELECT * FROM latest WHERE status = 'REALIZADO'), coded AS (
  SELECT *, regexp_extract_all(icao_iata, '\S+')[1] AS icao FROM airline_registry
), airlines AS (
  SELECT * FROM coded WHERE icao IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY icao ORDER BY landed_at DESC, landing_file DESC, file_row) = 1
),
expiry AS (
  SELECT icao, CASE WHEN (regexp_full_match(valid_until, '\d{2}/\d{2}/\d{4}') AND try_strptime(valid_until, '%d/%m/%Y') IS NOT NULL) THEN CAST(strptime(valid_until, '%d/%m/%Y') AS DATE) END AS expiry
  FROM airlines
)
SELECT f.airline_icao, e.expiry, count(*) AS flights, max(f.scheduled_departure) AS last_departure
FROM flown f JOIN expiry e ON e.icao = f.airline_icao
WHERE e.expiry IS NOT NULL AND CAST(f.scheduled_departure AS DATE) > e.expiry
GROUP BY 1, 2
