-- Published offers and sites per skill item.
SELECT skill, count(*)::BIGINT AS offers, count(DISTINCT key)::BIGINT AS sites
FROM (SELECT CASE WHEN facility_id IS NOT NULL AND regexp_replace(facility_id, '\.0$', '') <> '' THEN regexp_replace(facility_id, '\.0$', '') END AS key, unnest(list_distinct(list_filter(list_transform(string_split(coalesce(skill, ''), ','), lambda x: regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), lambda x: x <> ''))) AS skill FROM offer_feed WHERE status = 'PUBLISHED')
GROUP BY skill
