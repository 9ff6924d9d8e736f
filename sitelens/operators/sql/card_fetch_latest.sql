-- Per saved query: fetches, failures, last fetch time, latest usable fetch.
WITH r AS (SELECT *, try_cast(body AS JSON) AS j FROM card_response
           WHERE endpoint = 'card_query_json' AND card_id IS NOT NULL),
u AS (SELECT *, coalesce(http_status = 200 AND (json_type(j) = 'ARRAY' OR (json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT' AND json_type(j, '$.data.cols') = 'ARRAY' AND json_type(j, '$.data.rows') = 'ARRAY')), false) AS usable FROM r)
SELECT card_id, count(*)::BIGINT AS fetches, count(*) FILTER (WHERE NOT usable)::BIGINT AS failures,
       timezone('UTC', max(fetched_at)) AS last_fetched_at,
       arg_max(fetch_id, (fetched_at, fetch_id)) FILTER (WHERE usable) AS usable_fetch_id
FROM u GROUP BY card_id
