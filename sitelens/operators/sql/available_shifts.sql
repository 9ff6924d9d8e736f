-- Open shifts: published, visible, starting after 2025-07-01T00:00:00Z; both times parsed.
SELECT facility_id, id,
       timezone('UTC', CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END) AS start_time_utc,
       timezone('UTC', CASE WHEN regexp_matches(finish_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(finish_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN finish_time_utc ELSE finish_time_utc || 'Z' END AS TIMESTAMPTZ) END) AS finish_time_utc,
       specialization, specialization_display_text, category, capacity, facility_name
FROM shift_feed
WHERE status = 'PUBLISHED' AND coalesce(external_visible, false) AND CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END > TIMESTAMPTZ '2025-07-01 00:00:00+00'
