-- Flights restated with different content: versions and changed columns.
WITH keyed AS (
  SELECT * FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
), per_key AS (
  SELECT airline_icao, flight_number, scheduled_departure,
    count(DISTINCT (authorization_code, line_type, origin_icao, dest_icao, departed_at, scheduled_arrival, arrived_at,
                    situation, justification_code, remarks)) AS versions,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
    list_sort(list_filter([
      CASE WHEN count(DISTINCT authorization_code) + max(CASE WHEN authorization_code IS NULL THEN 1 ELSE 0 END) > 1 THEN 'authorization_code' END,
      CASE WHEN count(DISTINCT line_type) + max(CASE WHEN line_type IS NULL THEN 1 ELSE 0 END) > 1 THEN 'line_type' END,
      CASE WHEN count(DISTINCT origin_icao) + max(CASE WHEN origin_icao IS NULL THEN 1 ELSE 0 END) > 1 THEN 'origin_icao' END,
      CASE WHEN count(DISTINCT dest_icao) + max(CASE WHEN dest_icao IS NULL THEN 1 ELSE 0 END) > 1 THEN 'dest_icao' END,
      CASE WHEN count(DISTINCT departed_at) + max(CASE WHEN departed_at IS NULL THEN 1 ELSE 0 END) > 1 THEN 'departed_at' END,
      CASE WHEN count(DISTINCT scheduled_arrival) + max(CASE WHEN scheduled_arrival IS NULL THEN 1 ELSE 0 END) > 1 THEN 'scheduled_arrival' END,
      CASE WHEN count(DISTINCT arrived_at) + max(CASE WHEN arrived_at IS NULL THEN 1 ELSE 0 END) > 1 THEN 'arrived_at' END,
      CASE WHEN count(DISTINCT situation) + max(CASE WHEN situation IS NULL THEN 1 ELSE 0 END) > 1 THEN 'situation' END,
      CASE WHEN count(DISTINCT justification_code) + max(CASE WHEN justification_code IS NULL THEN 1 ELSE 0 END) > 1 THEN 'justification_code' END,
      CASE WHEN count(DISTINCT remarks) + max(CASE WHEN remarks IS NULL THEN 1 ELSE 0 END) > 1 THEN 'remarks' END
    ], lambda x: x IS NOT NULL)) AS changed
  FROM keyed GROUP BY airline_icao, flight_number, scheduled_departure
)
SELECT * FROM per_key WHERE versions >= 2
