-- Per site key, its open shifts ordered by shift id, times in Madrid time.
WITH s AS (
  SELECT CASE WHEN facility_id IS NOT NULL AND regexp_replace(facility_id, '\.0$', '') <> '' THEN regexp_replace(facility_id, '\.0$', '') END AS key, id, CAST(id AS VARCHAR) AS shift_id, CASE WHEN start_time_utc IS NULL THEN 'N/A' WHEN CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END IS NULL THEN start_time_utc ELSE strftime(timezone('Europe/Madrid', CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END), '%d %b %Y, %H:%M') || ' (' || CASE date_diff('minute', timezone('UTC', CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END), timezone('Europe/Madrid', CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END)) WHEN 60 THEN 'CET' WHEN 120 THEN 'CEST' END || ')' END AS start_time,
         CASE WHEN finish_time_utc IS NULL THEN 'N/A' WHEN CASE WHEN regexp_matches(finish_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(finish_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN finish_time_utc ELSE finish_time_utc || 'Z' END AS TIMESTAMPTZ) END IS NULL THEN finish_time_utc ELSE strftime(timezone('Europe/Madrid', CASE WHEN regexp_matches(finish_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(finish_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN finish_time_utc ELSE finish_time_utc || 'Z' END AS TIMESTAMPTZ) END), '%d %b %Y, %H:%M') || ' (' || CASE date_diff('minute', timezone('UTC', CASE WHEN regexp_matches(finish_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(finish_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN finish_time_utc ELSE finish_time_utc || 'Z' END AS TIMESTAMPTZ) END), timezone('Europe/Madrid', CASE WHEN regexp_matches(finish_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(finish_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN finish_time_utc ELSE finish_time_utc || 'Z' END AS TIMESTAMPTZ) END)) WHEN 60 THEN 'CET' WHEN 120 THEN 'CEST' END || ')' END AS finish_time, coalesce(specialization_display_text, specialization) AS specialization,
         category, capacity
  FROM shift_feed WHERE status = 'PUBLISHED' AND coalesce(external_visible, false) AND CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END > TIMESTAMPTZ '2025-07-01 00:00:00+00')
SELECT key, list({'shift_id': shift_id, 'start_time': start_time, 'finish_time': finish_time,
                   'specialization': specialization, 'category': category, 'capacity': capacity}
                 ORDER BY id, shift_id NULLS FIRST, start_time NULLS FIRST, finish_time NULLS FIRST,
                          specialization NULLS FIRST, category NULLS FIRST, capacity NULLS FIRST) AS shifts
FROM s WHERE key IS NOT NULL GROUP BY key
