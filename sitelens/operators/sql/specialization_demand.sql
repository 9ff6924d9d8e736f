-- Open shifts, places and sites per specialization label, with colour.
SELECT label, count(*)::BIGINT AS shifts, coalesce(sum(capacity), 0)::BIGINT AS places,
       count(DISTINCT key)::BIGINT AS sites, CASE label WHEN 'Consulta de enfermería' THEN '#007bff' WHEN 'Médico' THEN '#28a745'
  WHEN 'Pediatría' THEN '#e67e22' WHEN 'Urgencias' THEN '#e74c3c' WHEN 'Farmacia' THEN '#8e44ad'
  ELSE '#007bff' END AS colour
FROM (SELECT coalesce(specialization_display_text, specialization, '') AS label, capacity, CASE WHEN facility_id IS NOT NULL AND regexp_replace(facility_id, '\.0$', '') <> '' THEN regexp_replace(facility_id, '\.0$', '') END AS key
      FROM shift_feed WHERE status = 'PUBLISHED' AND coalesce(external_visible, false) AND CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END > TIMESTAMPTZ '2025-07-01 00:00:00+00')
GROUP BY label
