-- Final streamed open-shift counts: equal to the batch counts per cleaned site key.
SELECT key, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE category = 'ENF')::BIGINT AS enf,
       count(*) FILTER (WHERE category = 'TCAE')::BIGINT AS tcae
FROM (SELECT CASE WHEN facility_id IS NOT NULL AND regexp_replace(facility_id, '\.0$', '') <> '' THEN regexp_replace(facility_id, '\.0$', '') END AS key, category FROM shift_feed WHERE status = 'PUBLISHED' AND coalesce(external_visible, false) AND CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END > TIMESTAMPTZ '2025-07-01 00:00:00+00')
WHERE key IS NOT NULL
GROUP BY key
