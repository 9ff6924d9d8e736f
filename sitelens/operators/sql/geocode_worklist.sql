-- Every site without a manual correction, null names included.
SELECT f.id, f.name, f.address, f.address_city AS city FROM facility_raw f WHERE NOT coalesce(lower(f.name) IN (SELECT lower(Nombre_Original) FROM coord_override WHERE Nombre_Original IS NOT NULL), false)
