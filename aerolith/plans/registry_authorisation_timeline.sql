-- Unbroken periods in which any registry entry authorises an airline code.
WITH entries AS (
  SELECT regexp_extract_all(icao_iata, '\S+')[1] AS icao,
         CASE WHEN regexp_full_match(decision_date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(decision_date, '%d/%m/%Y') AS DATE) END AS first,
         coalesce(CASE WHEN regexp_full_match(valid_until, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(valid_until, '%d/%m/%Y') AS DATE) END, 'infinity'::DATE) AS last
  FROM airline_registry
), opening AS (
  SELECT DISTINCT icao, first FROM entries e
  WHERE icao IS NOT NULL AND first <= last AND NOT EXISTS (
    SELECT 1 FROM entries o WHERE o.icao = e.icao AND o.first < e.first AND o.first <= o.last
      AND (o.last = 'infinity'::DATE OR o.last + 1 >= e.first))
), periods AS (
  SELECT icao, first, lead(first) OVER (PARTITION BY icao ORDER BY first) AS next FROM opening
)
SELECT p.icao, p.first AS authorised_from, nullif(max(e.last), 'infinity'::DATE) AS authorised_to
FROM periods p JOIN entries e ON e.icao = p.icao AND e.first >= p.first AND e.first <= e.last
  AND (p.next IS NULL OR e.first < p.next)
GROUP BY 1, 2
