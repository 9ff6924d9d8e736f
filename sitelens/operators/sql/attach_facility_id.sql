-- Each sheet line with the highest site id of the same lower-cased name.
SELECT o.sheet_row, o.Nombre_Original, m.id AS facility_id
FROM coord_override o
LEFT JOIN (SELECT lower(name) AS k, max(id) AS id FROM facility_raw WHERE name IS NOT NULL GROUP BY 1) m
  ON lower(o.Nombre_Original) = m.k
