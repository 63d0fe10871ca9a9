-- The latest sound registry entry of each airline, with typed fields.
WITH trimmed AS (
  SELECT landing_file, file_row, landed_at, nullif(regexp_replace(COLUMNS(lambda c: c NOT IN ('landing_file', 'file_row', 'landed_at')), '^\s+|\s+$', '', 'g'), '')
  FROM airline_registry
), t AS (SELECT *, regexp_extract_all(icao_iata, '\S+') AS toks FROM trimmed)
SELECT toks[1] AS icao, toks[2] AS iata, airline_name, regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_id,
       list_filter(list_transform(string_split(activities, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS activities,
       address, phone, email, decision, CAST(strptime(decision_date, '%d/%m/%Y') AS DATE) AS decision_date,
       CAST(strptime(valid_until, '%d/%m/%Y') AS DATE) AS valid_until, landing_file, file_row, landed_at
FROM t
WHERE airline_name IS NOT NULL AND len(toks) <= 2 AND regexp_full_match(toks[1], '[A-Z]{3}')
  AND (toks[2] IS NULL OR regexp_full_match(toks[2], '[A-Z0-9]{2}'))
  AND (regexp_full_match(tax_id, '\d{2}\.\d{3}\.\d{3}/\d{4}-\d{2}') OR regexp_full_match(tax_id, '\d{14}'))
  AND regexp_full_match(decision_date, '\d{2}/\d{2}/\d{4}') AND try_strptime(decision_date, '%d/%m/%Y') IS NOT NULL
  AND (valid_until IS NULL OR (regexp_full_match(valid_until, '\d{2}/\d{2}/\d{4}') AND try_strptime(valid_until, '%d/%m/%Y') IS NOT NULL))
QUALIFY row_number() OVER (PARTITION BY toks[1] ORDER BY landed_at DESC, landing_file DESC, file_row) = 1
