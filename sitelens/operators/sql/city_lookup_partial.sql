-- Substring city matches for sites the exact lookup misses; first ord wins.
WITH gaz AS (
  SELECT city AS g_city, min(ord) AS ord, arg_min(latitude, ord) AS lat, arg_min(longitude, ord) AS lon
  FROM city_gazetteer GROUP BY city),
f AS (SELECT id, address_city, lower(address_city) AS c FROM facility_raw
      WHERE address_city <> '' AND lower(address_city) NOT IN (SELECT g_city FROM gaz))
SELECT f.id, any_value(f.address_city) AS city, arg_min(gaz.g_city, gaz.ord) AS matched,
       arg_min(gaz.lat, gaz.ord) AS latitude, arg_min(gaz.lon, gaz.ord) AS longitude
FROM f JOIN gaz ON contains(f.c, gaz.g_city) OR contains(gaz.g_city, f.c)
GROUP BY f.id
