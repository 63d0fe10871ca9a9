-- Registry lines breaking at least one format rule, with every reason.
WITH t AS (
  SELECT *, regexp_extract_all(icao_iata, '\S+') AS toks FROM airline_registry
), checked AS (
  SELECT landing_file, file_row, list_filter([
    CASE WHEN airline_name IS NULL OR trim(airline_name) = '' THEN 'missing_name' END,
    CASE WHEN toks[1] IS NULL THEN 'missing_icao' END,
    CASE WHEN toks[1] IS NOT NULL AND NOT regexp_full_match(toks[1], '[A-Z]{3}') THEN 'bad_icao' END,
    CASE WHEN toks[2] IS NOT NULL AND NOT regexp_full_match(toks[2], '[A-Z0-9]{2}') THEN 'bad_iata' END,
    CASE WHEN coalesce(len(toks), 0) > 2 THEN 'extra_tokens' END,
    CASE WHEN tax_id IS NULL OR NOT (regexp_full_match(tax_id, '\d{2}\.\d{3}\.\d{3}/\d{4}-\d{2}')
                                     OR regexp_full_match(tax_id, '\d{14}')) THEN 'bad_tax_id' END,
    CASE WHEN decision_date IS NULL OR NOT (regexp_full_match(decision_date, '\d{2}/\d{2}/\d{4}') AND try_strptime(decision_date, '%d/%m/%Y') IS NOT NULL) THEN 'bad_decision_date' END,
    CASE WHEN valid_until IS NOT NULL AND NOT (regexp_full_match(valid_until, '\d{2}/\d{2}/\d{4}') AND try_strptime(valid_until, '%d/%m/%Y') IS NOT NULL) THEN 'bad_valid_until' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM t
)
SELECT * FROM checked WHERE len(reasons) > 0
