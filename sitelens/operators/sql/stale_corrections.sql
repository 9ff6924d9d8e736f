-- Each sheet line with its matched sites and whether the correction is still needed.
WITH f AS (
  SELECT lower(name) AS k,
         CASE WHEN isnan(address_latitude) THEN NULL ELSE address_latitude END AS lat,
         CASE WHEN isnan(address_longitude) THEN NULL ELSE address_longitude END AS lon
  FROM facility_raw WHERE name IS NOT NULL),
c AS (
  SELECT k, count(*) AS sites,
         count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
                          AND abs(lat) <= 100 AND abs(lon) <= 100 AND NOT (lat = 1 AND lon = 1)
                          AND lat BETWEEN 35 AND 44 AND lon BETWEEN -10 AND 5) AS good_sites
  FROM f GROUP BY k)
SELECT o.sheet_row, o.Nombre_Original, coalesce(c.sites, 0)::BIGINT AS sites,
       coalesce(c.good_sites, 0)::BIGINT AS good_sites,
       CASE WHEN coalesce(c.sites, 0) = 0 THEN 'no_site'
            WHEN coalesce(c.good_sites, 0) = c.sites THEN 'site_now_good' ELSE 'needed' END AS status
FROM coord_override o LEFT JOIN c ON lower(o.Nombre_Original) = c.k
