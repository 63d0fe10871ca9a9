-- Flight rows read back from the run-stamped sink: each row once, run stamp from its landing time.
SELECT airline_icao, flight_number, origin_icao, dest_icao, scheduled_departure, departed_at, situation, remarks,
       landing_file, file_row, strftime(landed_at, '%Y%m%d%H%M%S') AS run_id
FROM flight_records
