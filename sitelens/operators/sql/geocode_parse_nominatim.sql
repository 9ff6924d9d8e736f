-- Saved Nominatim responses decoded into hits and misses.
WITH nomi AS (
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
  FROM (SELECT *, coalesce(http_status = 200 AND regexp_matches(lat_t, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') AND regexp_matches(lon_t, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$'), false) AS hit FROM nomi))
SELECT request_id, query, hit, latitude, longitude, place AS display_name FROM nparsed
