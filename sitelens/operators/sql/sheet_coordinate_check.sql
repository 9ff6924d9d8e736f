-- The sheet's own corrected points classed by the point rules.
SELECT sheet_row, Nombre_Original, CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing' WHEN lat = 0 AND lon = 0 THEN 'zero' WHEN abs(lat) > 100 OR abs(lon) > 100 THEN 'extreme' WHEN lat = 1 AND lon = 1 THEN 'default' WHEN NOT (lat BETWEEN 35 AND 44 AND lon BETWEEN -10 AND 5) THEN 'outside' ELSE 'good' END AS class
FROM (SELECT *, CASE WHEN isnan(Latitud_Corregida) THEN NULL ELSE Latitud_Corregida END AS lat, CASE WHEN isnan(Longitud_Corregida) THEN NULL ELSE Longitud_Corregida END AS lon FROM coord_override)
