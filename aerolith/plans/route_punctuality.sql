-- Flown flights and on-time departure and arrival shares per directed route and quarter.
WITH latest AS (
  SELECT *, strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS status
  FROM flight_records
  WHERE airline_icao IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, scheduled_departure
                             ORDER BY landed_at DESC, landing_file DESC, file_row DESC) = 1
), flown AS (SELECT * FROM latest WHERE status = 'REALIZADO'),
d AS (
  SELECT origin_icao, dest_icao, CAST(date_trunc('quarter', scheduled_departure) AS DATE) AS quarter,
         date_diff('microsecond', scheduled_departure, departed_at) / 60000000.0 AS dep_delay,
         date_diff('microsecond', scheduled_arrival, arrived_at) / 60000000.0 AS arr_delay
  FROM flown WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL
)
SELECT origin_icao, dest_icao, quarter, count(*) AS flights,
       count(dep_delay) AS departures_measured, count(*) FILTER (WHERE dep_delay <= 15) AS on_time_departures,
       count(arr_delay) AS arrivals_measured, count(*) FILTER (WHERE arr_delay <= 15) AS on_time_arrivals,
       (count(*) FILTER (WHERE dep_delay <= 15)) / nullif(count(dep_delay), 0) AS departure_on_time_share,
       (count(*) FILTER (WHERE arr_delay <= 15)) / nullif(count(arr_delay), 0) AS arrival_on_time_share
FROM d GROUP BY 1, 2, 3
