-- Queries of uncorrected sites that no saved response answered.
WITH w AS (SELECT concat_ws(', ', nullif(address, ''), nullif(address_city, ''), 'Spain') AS query FROM facility_raw WHERE NOT coalesce(lower(name) IN (SELECT lower(Nombre_Original) FROM coord_override WHERE Nombre_Original IS NOT NULL), false)),
ans AS (SELECT DISTINCT query FROM (SELECT query, http_status, try_cast(body AS JSON) AS j FROM geocode_response)
        WHERE http_status = 200 AND ((json_type(j) = 'OBJECT' AND json_extract_string(j, '$.status') IN ('OK', 'ZERO_RESULTS'))
                                     OR json_type(j) = 'ARRAY'))
SELECT query, count(*)::BIGINT AS sites FROM w WHERE query NOT IN (SELECT query FROM ans) GROUP BY query
