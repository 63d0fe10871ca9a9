-- Registry entries delivered more than once unchanged.
SELECT airline_name, icao_iata, tax_id, activities, address, phone, email, decision, decision_date, valid_until,
       count(*) AS copies, list_sort(list_distinct(list(landing_file))) AS files, min(landed_at) AS first_landed_at
FROM airline_registry
GROUP BY airline_name, icao_iata, tax_id, activities, address, phone, email, decision, decision_date, valid_until
HAVING count(*) > 1
