-- First and second white-space separated tokens of the combined ICAO/IATA field.
SELECT landing_file, file_row, icao_iata,
       regexp_extract_all(icao_iata, '\S+')[1] AS icao,
       regexp_extract_all(icao_iata, '\S+')[2] AS iata
FROM airline_registry
