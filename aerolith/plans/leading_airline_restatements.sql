-- The leader of each airport and year at every monthly refresh, counted anew; rows where it changes.
WITH refreshes AS (
  SELECT unnest(generate_series(date_trunc('month', min(landed_at)) + INTERVAL 1 MONTH,
                                date_trunc('month', max(landed_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS refresh
  FROM flight_records
), ends AS (
  SELECT unnest([origin_icao, dest_icao]) AS airport_icao, airline_icao, year(departed_at) AS year, landed_at
  FROM flight_records WHERE airline_icao IS NOT NULL AND departed_at IS NOT NULL
), landed AS (
  SELECT airport_icao, airline_icao, year, date_trunc('month', landed_at) AS month, count(*) AS n
  FROM ends WHERE airport_icao IS NOT NULL GROUP BY ALL
), leaders AS (
  SELECT airport_icao, year, refresh, airline_icao, sum(n) AS movements
  FROM refreshes JOIN landed ON month < refresh GROUP BY 1, 2, 3, 4
  QUALIFY row_number() OVER (PARTITION BY airport_icao, year, refresh ORDER BY sum(n) DESC, airline_icao) = 1
)
SELECT airport_icao, CAST(year AS INTEGER) AS year, CAST(refresh AS DATE) AS refresh, airline_icao,
       CAST(movements AS BIGINT) AS movements,
       lag(airline_icao) OVER (PARTITION BY airport_icao, year ORDER BY refresh) AS previous_airline_icao
FROM leaders
QUALIFY previous_airline_icao IS DISTINCT FROM airline_icao
