-- The newest catalog's first 20 cards, flattened and flagged.
WITH r AS (SELECT fetch_id, fetched_at, try_cast(body AS JSON) AS j FROM card_response
       WHERE endpoint = 'card_list' AND http_status = 200),
l AS (SELECT fetch_id, fetched_at, CASE WHEN json_type(j) = 'ARRAY' THEN j WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data') END AS lst FROM r),
i AS (SELECT fetch_id, fetched_at, pos::INTEGER AS pos, json_extract(lst, '$[' || pos || ']') AS item
      FROM (SELECT fetch_id, fetched_at, lst, unnest(range(json_array_length(lst)::BIGINT)) AS pos FROM l WHERE lst IS NOT NULL)),
best AS (SELECT arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM l WHERE lst IS NOT NULL),
f AS (SELECT fetch_id, fetched_at, pos,
         coalesce(item->>'id', 'unknown_' || pos) AS id,
         coalesce(item->>'name', 'Unknown') AS name,
         item->>'name' IS NOT NULL AS has_name,
         coalesce(substr(item->>'description', 1, 100), 'N/A') AS description,
         coalesce(CASE WHEN json_type(item, '$.collection') = 'OBJECT' THEN item->'collection'->>'name' END, 'N/A') AS collection_name,
         coalesce(item->>'database_id', 'N/A') AS database_id,
         coalesce(item->>'table_id', 'N/A') AS table_id
  FROM i WHERE json_type(item) = 'OBJECT')
SELECT pos, id, name, description, collection_name, database_id, table_id, coalesce(has_name AND (contains(lower(name), 'facility') OR contains(lower(name), 'hospital') OR contains(lower(name), 'clinic') OR contains(lower(name), 'centro') OR contains(lower(name), 'instalacion') OR contains(lower(name), 'healthcare') OR contains(lower(name), 'health')), false) AS relevant
FROM f WHERE pos < 20 AND fetch_id = (SELECT fetch_id FROM best)
