-- Record-list bodies as one row per object field, values as text.
WITH a AS (SELECT fetch_id, try_cast(body AS JSON) AS j FROM card_response
           WHERE endpoint = 'card_query_json' AND http_status = 200),
i AS (SELECT fetch_id, pos, json_extract(j, '$[' || pos || ']') AS item
      FROM (SELECT fetch_id, j, unnest(range(json_array_length(j)::BIGINT)) AS pos FROM a WHERE json_type(j) = 'ARRAY')),
k AS (SELECT fetch_id, pos, item, unnest(json_keys(item)) AS key FROM i WHERE json_type(item) = 'OBJECT')
SELECT fetch_id, pos::INTEGER AS pos, key, item->>key AS value FROM k
