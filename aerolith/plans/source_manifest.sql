-- Per landed file: kind, landing time and records delivered.
WITH f AS (SELECT landing_file, count(*) AS n FROM flight_records GROUP BY 1),
r AS (SELECT landing_file, count(*) AS n FROM airline_registry GROUP BY 1),
names AS (SELECT file_name AS name FROM landing_files UNION SELECT landing_file FROM f UNION SELECT landing_file FROM r)
SELECT n.name AS file_name, l.kind, l.landed_at,
  CASE WHEN l.kind = 'vra' THEN coalesce(f.n, 0) WHEN l.kind = 'air_cia' THEN coalesce(r.n, 0)
       ELSE coalesce(f.n, 0) + coalesce(r.n, 0) END AS records
FROM names n LEFT JOIN landing_files l ON l.file_name = n.name
LEFT JOIN f ON f.landing_file = n.name LEFT JOIN r ON r.landing_file = n.name
