-- One registry entry per ICAO token: latest landed_at, then greatest file, then first line.
WITH coded AS (
  SELECT *, regexp_extract_all(icao_iata, '\S+')[1] AS icao, regexp_extract_all(icao_iata, '\S+')[2] AS iata
  FROM airline_registry
)
SELECT icao, iata, airline_name, tax_id, activities, email, decision_date, valid_until, landing_file, landed_at
FROM coded WHERE icao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY icao ORDER BY landed_at DESC, landing_file DESC, file_row) = 1
