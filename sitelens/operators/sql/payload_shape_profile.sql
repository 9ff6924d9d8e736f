-- Shape, item count, keys and route of every landed body.
WITH r AS (SELECT *, try_cast(body AS JSON) AS j FROM card_response),
s AS (SELECT *, CASE WHEN body IS NULL THEN 'none' WHEN j IS NULL THEN 'not_json' WHEN json_type(j) = 'ARRAY' THEN 'list'
                     WHEN json_type(j) = 'OBJECT' THEN 'object' ELSE 'scalar' END AS shape FROM r)
SELECT fetch_id, http_status, shape,
       CASE shape WHEN 'list' THEN json_array_length(j) WHEN 'object' THEN len(json_keys(j)) END::BIGINT AS items,
       CASE WHEN shape = 'object' THEN list_sort(list_distinct(json_keys(j)))
            WHEN shape = 'list' AND json_type(j, '$[0]') = 'OBJECT' THEN list_sort(list_distinct(json_keys(j, '$[0]')))
            ELSE []::VARCHAR[] END AS keys,
       CASE WHEN NOT (coalesce(http_status = 200, false) AND shape IN ('list', 'object')) THEN 'reject'
            WHEN endpoint = 'card_list' THEN 'catalog' WHEN shape = 'list' THEN 'records'
            WHEN (json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT' AND json_type(j, '$.data.cols') = 'ARRAY' AND json_type(j, '$.data.rows') = 'ARRAY') THEN 'rows_cols' ELSE 'reject' END AS route
FROM s
