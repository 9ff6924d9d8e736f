-- The correction sheet after a CSV round trip: empty text reads back as null.
SELECT sheet_row, nullif(Nombre_Original, '') AS Nombre_Original, nullif(Nombre_Correcto, '') AS Nombre_Correcto,
       nullif(Ciudad, '') AS Ciudad, nullif(Tipo, '') AS Tipo, nullif(Direccion, '') AS Direccion,
       Latitud_Corregida, Longitud_Corregida, nullif(Fuente_Problema, '') AS Fuente_Problema
FROM coord_override
