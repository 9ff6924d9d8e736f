-- Exact points shared by at least two sites.
SELECT lat AS latitude, lon AS longitude, count(*)::BIGINT AS sites, list_sort(list(id)) AS ids
FROM (SELECT id, CASE WHEN isnan(address_latitude) THEN NULL ELSE address_latitude END AS lat, CASE WHEN isnan(address_longitude) THEN NULL ELSE address_longitude END AS lon FROM facility_raw)
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY lat, lon HAVING count(*) >= 2
