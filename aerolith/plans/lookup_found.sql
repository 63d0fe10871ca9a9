-- Airport dimension: per code in the body, its latest found response.
WITH parsed AS (
WITH r AS (
  SELECT request_icao, run_stamp, requested_at, status, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS keys
  FROM airport_responses
), c AS (
  SELECT *,
    CASE WHEN status = 200 AND keys IS NOT NULL AND NOT list_contains(keys, 'error')
              AND json_extract_string(body, '$.icao') IS NOT NULL THEN 'found'
         WHEN status = 200 AND keys IS NOT NULL AND list_contains(keys, 'error') THEN 'not_found'
         ELSE 'failed' END AS outcome
  FROM r
)
SELECT request_icao, run_stamp, requested_at, outcome,
  CASE WHEN outcome = 'found' THEN json_extract_string(body, '$.icao') END AS icao,
  CASE WHEN outcome = 'found' THEN json_extract_string(body, '$.name') END AS name,
  CASE WHEN outcome = 'found' THEN json_extract_string(body, '$.state') END AS state,
  CASE WHEN outcome = 'found' THEN json_extract_string(body, '$.iata') END AS iata,
  CASE WHEN outcome = 'found' THEN json_extract_string(body, '$.city') END AS city,
  CASE WHEN outcome = 'found' THEN TRY_CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS latitude,
  CASE WHEN outcome = 'found' THEN TRY_CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS longitude,
  CASE WHEN outcome = 'found' THEN list_sort(list_filter(keys, lambda k: NOT list_contains(
    ['id', 'iata', 'icao', 'name', 'location', 'street_number', 'street', 'city', 'county', 'state',
     'country_iso', 'country', 'postal_code', 'phone', 'latitude', 'longitude', 'uct', 'website'], k))) END AS extra_keys
FROM c
)
SELECT icao, name, state, iata, city, latitude, longitude, run_stamp, requested_at
FROM parsed WHERE outcome = 'found'
QUALIFY row_number() OVER (PARTITION BY icao ORDER BY requested_at DESC, run_stamp DESC) = 1
