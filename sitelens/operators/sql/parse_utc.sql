-- Every distinct shift start text with its parsed UTC instant.
SELECT raw, timezone('UTC', CASE WHEN regexp_matches(raw, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(raw, '(Z|[+-]\d{2}:\d{2})$') THEN raw ELSE raw || 'Z' END AS TIMESTAMPTZ) END) AS instant
FROM (SELECT DISTINCT start_time_utc AS raw FROM shift_feed)
