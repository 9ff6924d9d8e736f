-- Rows-and-columns bodies as a header list and text rows.
WITH a AS (SELECT fetch_id, try_cast(body AS JSON) AS j FROM card_response
           WHERE endpoint = 'card_query_json' AND http_status = 200)
SELECT fetch_id,
       list_transform(json_extract(j, '$.data.cols[*]'), lambda c: c->>'display_name') AS columns,
       list_transform(json_extract(j, '$.data.rows[*]'), lambda r: list_transform(json_extract(r, '$[*]'), lambda x: x->>'$')) AS rows
FROM a WHERE (json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'OBJECT' AND json_type(j, '$.data.cols') = 'ARRAY' AND json_type(j, '$.data.rows') = 'ARRAY')
