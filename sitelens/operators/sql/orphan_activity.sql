-- Open shifts and published offers whose key is null, empty or matches no site.
WITH a AS (
  SELECT 'shifts' AS feed, facility_id FROM shift_feed WHERE status = 'PUBLISHED' AND coalesce(external_visible, false) AND CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END > TIMESTAMPTZ '2025-07-01 00:00:00+00'
  UNION ALL
  SELECT 'offers', facility_id FROM offer_feed WHERE status = 'PUBLISHED'),
k AS (
  SELECT feed, facility_id, regexp_replace(facility_id, '\.0$', '') AS key FROM a),
c AS (
  SELECT feed, key,
         CASE WHEN facility_id IS NULL THEN 'null_key'
              WHEN key = '' THEN 'empty_key'
              WHEN key NOT IN (SELECT CAST(id AS VARCHAR) FROM facility_raw) THEN 'unknown_site' END AS cause
  FROM k)
SELECT feed, cause, count(*)::BIGINT AS rows,
       count(DISTINCT CASE WHEN cause <> 'null_key' THEN key END)::BIGINT AS keys
FROM c WHERE cause IS NOT NULL GROUP BY feed, cause
