-- Record positions breaking at least one validation rule, with every reason.
WITH checked AS (
  SELECT landing_file, file_row, list_filter([
    CASE WHEN airline_icao IS NULL OR trim(airline_icao) = '' THEN 'missing_airline' END,
    CASE WHEN NOT (airline_icao IS NULL OR trim(airline_icao) = '') AND NOT regexp_full_match(airline_icao, '[A-Z]{3}') THEN 'bad_airline' END,
    CASE WHEN origin_icao IS NULL OR trim(origin_icao) = '' THEN 'missing_origin' END,
    CASE WHEN dest_icao IS NULL OR trim(dest_icao) = '' THEN 'missing_destination' END,
    CASE WHEN (NOT (origin_icao IS NULL OR trim(origin_icao) = '') AND NOT regexp_full_match(origin_icao, '[A-Z]{4}'))
           OR (NOT (dest_icao IS NULL OR trim(dest_icao) = '') AND NOT regexp_full_match(dest_icao, '[A-Z]{4}')) THEN 'bad_airport' END,
    CASE WHEN origin_icao = dest_icao THEN 'same_endpoints' END,
    CASE WHEN scheduled_departure IS NULL THEN 'missing_schedule' END,
    CASE WHEN strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) IS NULL OR strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) NOT IN ('REALIZADO', 'CANCELADO', 'NAO INFORMADO') THEN 'unknown_situation' END,
    CASE WHEN strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) = 'REALIZADO' AND departed_at IS NULL THEN 'flown_without_departure' END,
    CASE WHEN arrived_at < departed_at THEN 'arrival_before_departure' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM flight_records
)
SELECT DISTINCT landing_file, file_row, reasons FROM checked WHERE len(reasons) > 0
