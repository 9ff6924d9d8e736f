-- Geocoder query text per site.
SELECT id, concat_ws(', ', nullif(address, ''), nullif(address_city, ''), 'Spain') AS query FROM facility_raw
