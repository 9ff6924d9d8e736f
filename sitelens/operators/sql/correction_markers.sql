-- The published map: one marker per merged correction, with its site's activity.
WITH google AS (
  SELECT request_id, query, requested_at, j,
         coalesce(http_status = 200 AND json_type(j) = 'OBJECT' AND json_extract_string(j, '$.status') = 'OK'
                  AND json_type(j, '$.results[0].geometry.location.lat') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','INTEGER')
                  AND json_type(j, '$.results[0].geometry.location.lng') IN ('BIGINT','UBIGINT','DOUBLE','HUGEINT','INTEGER'), false) AS hit
  FROM (SELECT *, try_cast(body AS JSON) AS j FROM geocode_response WHERE provider = 'google')),
gparsed AS (
  SELECT request_id, query, hit,
         CASE WHEN hit THEN CAST(json_extract(j, '$.results[0].geometry.location.lat') AS DOUBLE) END AS latitude,
         CASE WHEN hit THEN CAST(json_extract(j, '$.results[0].geometry.location.lng') AS DOUBLE) END AS longitude,
         CASE WHEN hit THEN json_extract_string(j, '$.results[0].formatted_address') END AS place,
         requested_at
  FROM google),
nomi AS (
  SELECT request_id, query, requested_at, http_status,
         json_extract_string(f, '$.lat') AS lat_t, json_extract_string(f, '$.lon') AS lon_t,
         json_extract_string(f, '$.display_name') AS name_t
  FROM (SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN json_extract(try_cast(body AS JSON), '$[0]') END AS f
        FROM geocode_response WHERE provider = 'nominatim')),
nparsed AS (
  SELECT request_id, query, hit,
         CASE WHEN hit THEN CAST(trim(lat_t) AS DOUBLE) END AS latitude,
         CASE WHEN hit THEN CAST(trim(lon_t) AS DOUBLE) END AS longitude,
         CASE WHEN hit THEN name_t END AS place, requested_at
  FROM (SELECT *, coalesce(http_status = 200 AND regexp_matches(lat_t, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') AND regexp_matches(lon_t, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$'), false) AS hit FROM nomi)),
gaz AS (
  SELECT city AS g_city, min(ord) AS ord, arg_min(latitude, ord) AS lat, arg_min(longitude, ord) AS lon
  FROM city_gazetteer GROUP BY city),
w AS (SELECT id, name, address, address_city AS city, concat_ws(', ', nullif(address, ''), nullif(address_city, ''), 'Spain') AS query FROM facility_raw WHERE NOT coalesce(lower(name) IN (SELECT lower(Nombre_Original) FROM coord_override WHERE Nombre_Original IS NOT NULL), false)),
gh AS (SELECT query, latitude AS lat, longitude AS lon, place FROM (
    SELECT *, row_number() OVER (PARTITION BY query ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM gparsed WHERE hit) WHERE rn = 1),
nh AS (SELECT query, latitude AS lat, longitude AS lon, place FROM (
    SELECT *, row_number() OVER (PARTITION BY query ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM nparsed WHERE hit) WHERE rn = 1),
t1 AS (SELECT w.*, 'google' AS tier, gh.lat, gh.lon, 'Geocoded via Google Maps API - ' || coalesce(gh.place, '') AS fuente
       FROM w JOIN gh USING (query)),
r1 AS (SELECT * FROM w WHERE query NOT IN (SELECT query FROM gh)),
t2 AS (SELECT r1.*, 'nominatim' AS tier, nh.lat, nh.lon, 'Geocoded via OpenStreetMap Nominatim - ' || coalesce(nh.place, '') AS fuente
       FROM r1 JOIN nh USING (query)),
r2 AS (SELECT * FROM r1 WHERE query NOT IN (SELECT query FROM nh)),
t3 AS (SELECT r2.*, 'city_exact' AS tier, gaz.lat, gaz.lon, 'Geocoded via city lookup - ' || r2.city AS fuente
       FROM r2 JOIN gaz ON lower(r2.city) = gaz.g_city WHERE r2.city <> ''),
r3 AS (SELECT * FROM r2 WHERE id NOT IN (SELECT id FROM t3)),
t4 AS (SELECT r3.id, any_value(r3.name) AS name, any_value(r3.address) AS address, any_value(r3.city) AS city,
              any_value(r3.query) AS query, 'city_partial' AS tier, arg_min(gaz.lat, gaz.ord) AS lat,
              arg_min(gaz.lon, gaz.ord) AS lon, 'Geocoded via city lookup - ' || any_value(r3.city) AS fuente
       FROM r3 JOIN gaz ON r3.city <> '' AND (contains(lower(r3.city), gaz.g_city) OR contains(gaz.g_city, lower(r3.city)))
       GROUP BY r3.id),
casc AS (
  SELECT id AS site_id, name AS Nombre_Original, name AS Nombre_Correcto, city AS Ciudad,
         'TO_BE_DETERMINED' AS Tipo, address AS Direccion, lat AS Latitud_Corregida, lon AS Longitud_Corregida,
         fuente AS Fuente_Problema, tier
  FROM (SELECT * FROM t1 UNION ALL SELECT * FROM t2 UNION ALL SELECT * FROM t3 UNION ALL SELECT * FROM t4)),
u AS (
  SELECT Nombre_Original, Nombre_Correcto, Ciudad, Tipo, Direccion, Latitud_Corregida, Longitud_Corregida,
         Fuente_Problema, 0 AS priority, sheet_row AS order_key, 'manual' AS source FROM coord_override
  UNION ALL
  SELECT Nombre_Original, Nombre_Correcto, Ciudad, Tipo, Direccion, Latitud_Corregida, Longitud_Corregida,
         Fuente_Problema, 1, site_id, tier FROM casc),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Nombre_Original ORDER BY priority, order_key) AS rn FROM u) WHERE rn = 1),
ids AS (SELECT lower(name) AS k, max(id) AS id FROM facility_raw WHERE name IS NOT NULL GROUP BY 1),
merged AS (
  SELECT kept.Nombre_Original, Nombre_Correcto, Ciudad, Tipo, Direccion, Latitud_Corregida, Longitud_Corregida,
         Fuente_Problema, ids.id AS facility_id, source
  FROM kept LEFT JOIN ids ON lower(kept.Nombre_Original) = ids.k),
s AS (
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
SELECT CAST(f.facility_id AS VARCHAR) AS id, coalesce(f.Nombre_Correcto, 'N/A') AS name,
       coalesce(f.Ciudad, 'N/A') AS city, coalesce(f.Direccion, 'N/A') AS address,
       CASE WHEN isnan(f.Latitud_Corregida) THEN NULL ELSE f.Latitud_Corregida END AS latitude,
       CASE WHEN isnan(f.Longitud_Corregida) THEN NULL ELSE f.Longitud_Corregida END AS longitude,
       (SELECT coalesce(arg_min(b.logo, b.ord), 'logo.png') FROM brand_rule b WHERE contains(lower(f.Nombre_Correcto), b.keyword)) AS logo_path,
       {'total': coalesce(sa.total, 0), 'enf': coalesce(sa.enf, 0), 'tcae': coalesce(sa.tcae, 0),
        'offers': coalesce(oa.offers, 0)} AS shift_stats,
       coalesce(sa.shifts, []) AS shifts, coalesce(oa.offer_list, []) AS offers
FROM merged f
LEFT JOIN sa ON sa.key = CAST(f.facility_id AS VARCHAR)
LEFT JOIN oa ON oa.key = CAST(f.facility_id AS VARCHAR)
