-- Exact, case-sensitive name match to the sheet replaces the point, nulls included.
WITH line AS (
  SELECT o.Nombre_Original AS k, o.Latitud_Corregida AS clat, o.Longitud_Corregida AS clon
  FROM coord_override o
  JOIN (SELECT Nombre_Original, min(sheet_row) AS r FROM coord_override GROUP BY 1) m
    ON o.Nombre_Original = m.Nombre_Original AND o.sheet_row = m.r)
SELECT f.id,
       CASE WHEN line.k IS NOT NULL AND f.name <> '' THEN CASE WHEN isnan(line.clat) THEN NULL ELSE line.clat END ELSE CASE WHEN isnan(address_latitude) THEN NULL ELSE address_latitude END END AS latitude,
       CASE WHEN line.k IS NOT NULL AND f.name <> '' THEN CASE WHEN isnan(line.clon) THEN NULL ELSE line.clon END ELSE CASE WHEN isnan(address_longitude) THEN NULL ELSE address_longitude END END AS longitude,
       coalesce(line.k IS NOT NULL AND f.name <> '', false) AS matched
FROM facility_raw f LEFT JOIN line ON f.name = line.k
