-- Text and point each marker shows.
SELECT CAST(id AS VARCHAR) AS id, coalesce(name, 'N/A') AS name, coalesce(address_city, 'N/A') AS city, coalesce(address, 'N/A') AS address, CASE WHEN isnan(address_latitude) THEN NULL ELSE address_latitude END AS latitude, CASE WHEN isnan(address_longitude) THEN NULL ELSE address_longitude END AS longitude FROM facility_raw
