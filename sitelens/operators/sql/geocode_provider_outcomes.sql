-- Requests and distinct queries per provider and outcome.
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
hits AS (SELECT request_id, hit FROM gparsed UNION ALL SELECT request_id, hit FROM nparsed)
SELECT provider, outcome, count(*)::BIGINT AS requests, count(DISTINCT query)::BIGINT AS queries
FROM (SELECT r.provider, r.query,
             CASE WHEN coalesce(h.hit, false) THEN 'hit' WHEN r.http_status IS NULL THEN 'no_answer'
                  WHEN r.http_status <> 200 THEN 'error' ELSE 'miss' END AS outcome
      FROM geocode_response r LEFT JOIN hits h USING (request_id))
GROUP BY provider, outcome
