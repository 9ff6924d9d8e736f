-- Sites whose lower-cased city is a gazetteer city.
WITH gaz AS (
  SELECT city AS g_city, min(ord) AS ord, arg_min(latitude, ord) AS lat, arg_min(longitude, ord) AS lon
  FROM city_gazetteer GROUP BY city)
SELECT f.id, f.address_city AS city, gaz.lat AS latitude, gaz.lon AS longitude
FROM facility_raw f JOIN gaz ON lower(f.address_city) = gaz.g_city WHERE f.address_city <> ''
