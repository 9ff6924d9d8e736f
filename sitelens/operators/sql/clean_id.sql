-- Every distinct shift key as delivered, with one trailing '.0' removed; null gives ''.
SELECT raw, coalesce(regexp_replace(raw, '\.0$', ''), '') AS cleaned
FROM (SELECT DISTINCT facility_id AS raw FROM shift_feed)
