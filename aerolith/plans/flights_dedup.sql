-- One row per distinct data content: the earliest delivered copy.
SELECT * FROM flight_records
QUALIFY row_number() OVER (PARTITION BY airline_icao, flight_number, authorization_code, line_type, origin_icao, dest_icao,
        scheduled_departure, departed_at, scheduled_arrival, arrived_at, situation, justification_code, remarks
        ORDER BY landed_at, landing_file, file_row) = 1
