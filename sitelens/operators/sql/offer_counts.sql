-- Published offers per cleaned site key.
SELECT key, count(*)::BIGINT AS offers
FROM (SELECT CASE WHEN facility_id IS NOT NULL AND regexp_replace(facility_id, '\.0$', '') <> '' THEN regexp_replace(facility_id, '\.0$', '') END AS key FROM offer_feed WHERE status = 'PUBLISHED')
WHERE key IS NOT NULL
GROUP BY key
