-- Each offer's start text as a date, an immediate start, missing, or unknown.
WITH d AS (
  SELECT id, start_date AS raw,
         CASE WHEN regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(start_date, '%Y-%m-%d')::DATE
              WHEN regexp_matches(start_date, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(start_date, '%d/%m/%Y')::DATE END AS start
  FROM offer_feed)
SELECT id, raw, start,
       CASE WHEN start IS NOT NULL THEN 'date'
            WHEN lower(trim(raw)) = 'incorporación inmediata' THEN 'immediate'
            WHEN raw IS NULL OR trim(raw) = '' THEN 'missing' ELSE 'unknown' END AS kind
FROM d
