-- Most active airline per airport and month of actual departure.
WITH ends AS (
  SELECT origin_icao AS airport_icao, airline_icao, CAST(date_trunc('month', departed_at) AS DATE) AS month, 1 AS dep, 0 AS arr
  FROM flight_records WHERE origin_icao IS NOT NULL AND airline_icao IS NOT NULL AND departed_at IS NOT NULL
  UNION ALL
  SELECT dest_icao, airline_icao, CAST(date_trunc('month', departed_at) AS DATE), 0, 1
  FROM flight_records WHERE dest_icao IS NOT NULL AND airline_icao IS NOT NULL AND departed_at IS NOT NULL
), c AS (
  SELECT airport_icao, month, airline_icao, sum(dep) AS departures, sum(arr) AS arrivals, sum(dep + arr) AS movements
  FROM ends GROUP BY 1, 2, 3
)
SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY airport_icao, month ORDER BY movements DESC, airline_icao) = 1
