-- Codes, flight numbers and status text standardised.
SELECT landing_file, file_row,
  nullif(upper(regexp_replace(airline_icao, '^\s+|\s+$', '', 'g')), '') AS airline_icao,
  CASE WHEN regexp_replace(flight_number, '^\s+|\s+$', '', 'g') <> ''
       THEN CASE WHEN regexp_full_match(regexp_replace(flight_number, '^\s+|\s+$', '', 'g'), '0+') THEN '0'
                 ELSE regexp_replace(regexp_replace(flight_number, '^\s+|\s+$', '', 'g'), '^0+', '') END END AS flight_number,
  nullif(upper(regexp_replace(origin_icao, '^\s+|\s+$', '', 'g')), '') AS origin_icao,
  nullif(upper(regexp_replace(dest_icao, '^\s+|\s+$', '', 'g')), '') AS dest_icao,
  strip_accents(upper(regexp_replace(situation, '^\s+|\s+$', '', 'g'))) AS situation
FROM flight_records
