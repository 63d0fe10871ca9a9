-- Versioned airport table over found responses: a new version when attributes change.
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
), found AS (SELECT * FROM parsed WHERE outcome = 'found'
), marked AS (
  SELECT *,
    CASE WHEN row_number() OVER w = 1
           OR name IS DISTINCT FROM lag(name) OVER w
           OR state IS DISTINCT FROM lag(state) OVER w
           OR iata IS DISTINCT FROM lag(iata) OVER w
           OR city IS DISTINCT FROM lag(city) OVER w
           OR latitude IS DISTINCT FROM lag(latitude) OVER w
           OR longitude IS DISTINCT FROM lag(longitude) OVER w
         THEN 1 ELSE 0 END AS starts
  FROM found
  WINDOW w AS (PARTITION BY icao ORDER BY requested_at, run_stamp)
), numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY icao ORDER BY requested_at, run_stamp
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version
  FROM marked
), versions AS (
  SELECT icao, version, name, state, iata, city, latitude, longitude, requested_at AS valid_from
  FROM numbered WHERE starts = 1
)
SELECT *, lead(valid_from) OVER (PARTITION BY icao ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY icao ORDER BY version) IS NULL AS is_current
FROM versions
