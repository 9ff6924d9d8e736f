-- Each site's outcome of a correction build.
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
  FROM (SELECT * FROM t1 UNION ALL SELECT * FROM t2 UNION ALL SELECT * FROM t3 UNION ALL SELECT * FROM t4))
SELECT f.id, coalesce(lower(f.name) IN (SELECT lower(Nombre_Original) FROM coord_override WHERE Nombre_Original IS NOT NULL), false) AS corrected,
       CASE WHEN coalesce(lower(f.name) IN (SELECT lower(Nombre_Original) FROM coord_override WHERE Nombre_Original IS NOT NULL), false) THEN 'manual' ELSE coalesce(casc.tier, 'none') END AS tier
FROM facility_raw f LEFT JOIN casc ON casc.site_id = f.id
