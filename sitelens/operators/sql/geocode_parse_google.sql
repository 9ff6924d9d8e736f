-- Saved Google responses decoded into hits and misses.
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
gaz AS (
  SELECT city AS g_city, min(ord) AS ord, arg_min(latitude, ord) AS lat, arg_min(longitude, ord) AS lon
  FROM city_gazetteer GROUP BY city)
SELECT request_id, query, hit, latitude, longitude, place AS formatted_address FROM gparsed
