-- One coordinate class per site, first rule wins.
SELECT id, class FROM (SELECT f.*, CASE WHEN coalesce(lower(f.name) IN (SELECT lower(Nombre_Original) FROM coord_override WHERE Nombre_Original IS NOT NULL), false) THEN 'corrected' ELSE CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing' WHEN lat = 0 AND lon = 0 THEN 'zero' WHEN abs(lat) > 100 OR abs(lon) > 100 THEN 'extreme' WHEN lat = 1 AND lon = 1 THEN 'default' WHEN NOT (lat BETWEEN 35 AND 44 AND lon BETWEEN -10 AND 5) THEN 'outside' ELSE 'good' END END AS class FROM (SELECT *, CASE WHEN isnan(address_latitude) THEN NULL ELSE address_latitude END AS lat, CASE WHEN isnan(address_longitude) THEN NULL ELSE address_longitude END AS lon FROM facility_raw) f)
