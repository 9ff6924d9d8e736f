-- Padded extent of the in-box points.
WITH p AS (SELECT CASE WHEN isnan(address_latitude) THEN NULL ELSE address_latitude END AS lat, CASE WHEN isnan(address_longitude) THEN NULL ELSE address_longitude END AS lon FROM facility_raw),
e AS (SELECT count(*) AS n, min(lat) AS s, max(lat) AS nn, min(lon) AS w, max(lon) AS ee FROM p
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN 35 AND 44 AND lon BETWEEN -10 AND 5)
SELECT s - 0.1 * (nn - s) AS south, w - 0.1 * (ee - w) AS west, nn + 0.1 * (nn - s) AS north, ee + 0.1 * (ee - w) AS east
FROM e WHERE n > 0
