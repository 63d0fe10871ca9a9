-- Records landing more than 35 days after their month closed, per file and month.
SELECT landing_file, CAST(date_trunc('month', scheduled_departure) AS DATE) AS month,
       max(landed_at) AS landed_at, count(*) AS records
FROM flight_records
WHERE scheduled_departure IS NOT NULL
  AND landed_at > CAST(date_trunc('month', scheduled_departure) AS DATE) + INTERVAL 1 MONTH + INTERVAL 35 DAY
GROUP BY 1, 2
