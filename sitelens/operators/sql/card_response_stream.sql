-- Final streamed state: per saved query, the newest usable fetch and its record count.
WITH r AS (SELECT *, try_cast(body AS JSON) AS j FROM card_response
           WHERE endpoint = 'card_query_json' AND card_id IS NOT NULL),
u AS (SELECT * FROM r WHERE coalesce(http_status = 200 AND (json_type(j) = 'ARRAY' OR (json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT' AND json_type(j, '$.data.cols') = 'ARRAY' AND json_type(j, '$.data.rows') = 'ARRAY')), false))
SELECT card_id, fetch_id, timezone('UTC', fetched_at) AS fetched_at,
       CASE WHEN json_type(j) = 'ARRAY' THEN json_array_length(j) ELSE json_array_length(j, '$.data.rows') END::BIGINT AS records
FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM u)
WHERE rn = 1
