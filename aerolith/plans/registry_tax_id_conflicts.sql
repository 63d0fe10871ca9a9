-- Tax ids registered under more than one ICAO code or name.
WITH t AS (
  SELECT regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_digits,
         regexp_extract_all(icao_iata, '\S+')[1] AS icao, airline_name
  FROM airline_registry
), g AS (
  SELECT tax_digits, list_sort(list_distinct(list(icao) FILTER (WHERE icao IS NOT NULL))) AS icaos,
         list_sort(list_distinct(list(airline_name) FILTER (WHERE airline_name IS NOT NULL))) AS names, count(*) AS rows
  FROM t WHERE tax_digits IS NOT NULL AND tax_digits <> '' GROUP BY tax_digits
)
SELECT tax_digits, coalesce(icaos, []) AS icaos, coalesce(names, []) AS names, rows FROM g
WHERE len(coalesce(icaos, [])) > 1 OR len(coalesce(names, [])) > 1
