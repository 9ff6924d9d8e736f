-- One nested marker per site: display fields, logo, counts, ordered shift and offer lists.
WITH s AS (
  SELECT CASE WHEN facility_id IS NOT NULL AND regexp_replace(facility_id, '\.0$', '') <> '' THEN regexp_replace(facility_id, '\.0$', '') END AS key, id, CAST(id AS VARCHAR) AS shift_id, CASE WHEN start_time_utc IS NULL THEN 'N/A' WHEN CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END IS NULL THEN start_time_utc ELSE strftime(timezone('Europe/Madrid', CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END), '%d %b %Y, %H:%M') || ' (' || CASE date_diff('minute', timezone('UTC', CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END), timezone('Europe/Madrid', CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END)) WHEN 60 THEN 'CET' WHEN 120 THEN 'CEST' END || ')' END AS start_time,
         CASE WHEN finish_time_utc IS NULL THEN 'N/A' WHEN CASE WHEN regexp_matches(finish_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(finish_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN finish_time_utc ELSE finish_time_utc || 'Z' END AS TIMESTAMPTZ) END IS NULL THEN finish_time_utc ELSE strftime(timezone('Europe/Madrid', CASE WHEN regexp_matches(finish_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(finish_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN finish_time_utc ELSE finish_time_utc || 'Z' END AS TIMESTAMPTZ) END), '%d %b %Y, %H:%M') || ' (' || CASE date_diff('minute', timezone('UTC', CASE WHEN regexp_matches(finish_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(finish_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN finish_time_utc ELSE finish_time_utc || 'Z' END AS TIMESTAMPTZ) END), timezone('Europe/Madrid', CASE WHEN regexp_matches(finish_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(finish_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN finish_time_utc ELSE finish_time_utc || 'Z' END AS TIMESTAMPTZ) END)) WHEN 60 THEN 'CET' WHEN 120 THEN 'CEST' END || ')' END AS finish_time, coalesce(specialization_display_text, specialization) AS specialization,
         category, capacity
  FROM shift_feed WHERE status = 'PUBLISHED' AND coalesce(external_visible, false) AND CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END > TIMESTAMPTZ '2025-07-01 00:00:00+00'),
sa AS (
  SELECT key, count(*)::BIGINT AS total, count(*) FILTER (WHERE category = 'ENF')::BIGINT AS enf,
         count(*) FILTER (WHERE category = 'TCAE')::BIGINT AS tcae,
         list({'shift_id': shift_id, 'start_time': start_time, 'finish_time': finish_time, 'specialization': specialization, 'category': category, 'capacity': capacity} ORDER BY id, shift_id NULLS FIRST, start_time NULLS FIRST, finish_time NULLS FIRST, specialization NULLS FIRST, category NULLS FIRST, capacity NULLS FIRST) AS shifts
  FROM s WHERE key IS NOT NULL GROUP BY key),
o AS (
  SELECT CASE WHEN facility_id IS NOT NULL AND regexp_replace(facility_id, '\.0$', '') <> '' THEN regexp_replace(facility_id, '\.0$', '') END AS key, id, CAST(id AS VARCHAR) AS offer_id, external_id, category, skill, contract_type,
         salary_min, salary_max, salary_period, start_date, status,
         CASE WHEN job_description IS NULL THEN '' WHEN length(job_description) > 100
              THEN substr(job_description, 1, 100) || '...' ELSE job_description END AS job_description
  FROM offer_feed WHERE status = 'PUBLISHED'),
oa AS (
  SELECT key, count(*)::BIGINT AS offers, list({'offer_id': offer_id, 'external_id': external_id, 'category': category, 'skill': skill, 'contract_type': contract_type, 'salary_min': salary_min, 'salary_max': salary_max, 'salary_period': salary_period, 'start_date': start_date, 'status': status, 'job_description': job_description} ORDER BY id, offer_id NULLS FIRST, external_id NULLS FIRST, category NULLS FIRST, skill NULLS FIRST, contract_type NULLS FIRST, salary_min NULLS FIRST, salary_max NULLS FIRST, salary_period NULLS FIRST, start_date NULLS FIRST, status NULLS FIRST, job_description NULLS FIRST) AS offer_list
  FROM o WHERE key IS NOT NULL GROUP BY key)
SELECT CAST(f.id AS VARCHAR) AS id, coalesce(f.name, 'N/A') AS name, coalesce(f.address_city, 'N/A') AS city,
       coalesce(f.address, 'N/A') AS address, CASE WHEN isnan(address_latitude) THEN NULL ELSE address_latitude END AS latitude, CASE WHEN isnan(address_longitude) THEN NULL ELSE address_longitude END AS longitude, (SELECT coalesce(arg_min(b.logo, b.ord), 'logo.png') FROM brand_rule b WHERE contains(lower(f.name), b.keyword)) AS logo_path,
       {'total': coalesce(sa.total, 0), 'enf': coalesce(sa.enf, 0), 'tcae': coalesce(sa.tcae, 0),
        'offers': coalesce(oa.offers, 0)} AS shift_stats,
       coalesce(sa.shifts, []) AS shifts, coalesce(oa.offer_list, []) AS offers
FROM facility_raw f
LEFT JOIN sa ON sa.key = CAST(f.id AS VARCHAR)
LEFT JOIN oa ON oa.key = CAST(f.id AS VARCHAR)
