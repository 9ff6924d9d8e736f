-- Sites whose lower-cased name equals a lower-cased sheet name.
SELECT f.id, f.name FROM facility_raw f WHERE coalesce(lower(f.name) IN (SELECT lower(Nombre_Original) FROM coord_override WHERE Nombre_Original IS NOT NULL), false)
