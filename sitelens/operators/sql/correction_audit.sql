-- Corrected sites beside the first matching sheet line (lowest sheet_row).
WITH first AS (
  SELECT lower(Nombre_Original) AS k, arg_min(Latitud_Corregida, sheet_row) AS clat,
         arg_min(Longitud_Corregida, sheet_row) AS clon, arg_min(Fuente_Problema, sheet_row) AS reason,
         min(sheet_row) AS r
  FROM coord_override WHERE Nombre_Original IS NOT NULL GROUP BY 1),
line AS (
  SELECT lower(o.Nombre_Original) AS k, o.Latitud_Corregida AS clat, o.Longitud_Corregida AS clon,
         o.Fuente_Problema AS reason
  FROM coord_override o JOIN first ON lower(o.Nombre_Original) = first.k AND o.sheet_row = first.r)
SELECT f.id, f.name, CASE WHEN isnan(address_latitude) THEN NULL ELSE address_latitude END AS original_latitude, CASE WHEN isnan(address_longitude) THEN NULL ELSE address_longitude END AS original_longitude,
       line.clat AS corrected_latitude, line.clon AS corrected_longitude, line.reason
FROM facility_raw f JOIN line ON lower(f.name) = line.k
