-- Pairs of files holding exactly the same set of record contents.
WITH contents AS (
  SELECT DISTINCT landing_file, airline_icao, flight_number, authorization_code, line_type, origin_icao, dest_icao,
         scheduled_departure, departed_at, scheduled_arrival, arrived_at, situation, justification_code, remarks
  FROM flight_records
), sizes AS (
  SELECT landing_file, count(*) AS n FROM contents GROUP BY landing_file
), landed AS (
  SELECT landing_file, max(landed_at) AS landed_at FROM flight_records GROUP BY landing_file
), shared AS (
  SELECT a.landing_file AS file_a, b.landing_file AS file_b, count(*) AS common
  FROM contents a JOIN contents b
    ON a.landing_file < b.landing_file
   AND a.airline_icao IS NOT DISTINCT FROM b.airline_icao AND a.flight_number IS NOT DISTINCT FROM b.flight_number
   AND a.authorization_code IS NOT DISTINCT FROM b.authorization_code AND a.line_type IS NOT DISTINCT FROM b.line_type
   AND a.origin_icao IS NOT DISTINCT FROM b.origin_icao AND a.dest_icao IS NOT DISTINCT FROM b.dest_icao
   AND a.scheduled_departure IS NOT DISTINCT FROM b.scheduled_departure AND a.departed_at IS NOT DISTINCT FROM b.departed_at
   AND a.scheduled_arrival IS NOT DISTINCT FROM b.scheduled_arrival AND a.arrived_at IS NOT DISTINCT FROM b.arrived_at
   AND a.situation IS NOT DISTINCT FROM b.situation AND a.justification_code IS NOT DISTINCT FROM b.justification_code
   AND a.remarks IS NOT DISTINCT FROM b.remarks
  GROUP BY 1, 2
)
SELECT s.file_a, s.file_b, s.common AS records, la.landed_at AS file_a_landed_at, lb.landed_at AS file_b_landed_at
FROM shared s
JOIN sizes sa ON sa.landing_file = s.file_a JOIN sizes sb ON sb.landing_file = s.file_b
JOIN landed la ON la.landing_file = s.file_a JOIN landed lb ON lb.landing_file = s.file_b
WHERE s.common = sa.n AND s.common = sb.n
