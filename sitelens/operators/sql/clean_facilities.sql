-- Standardised, repaired, overridden sites with a point inside the map box.
WITH repaired AS (SELECT id,
       CASE WHEN name IS NULL OR NOT regexp_matches(name, '[\x{00C3}\x{00E2}\x{00C2}\x{00D1}\x{00F1}]') THEN name ELSE coalesce(CASE WHEN regexp_matches(name, '^[\x{0000}-\x{00FF}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(name, ''), lambda ch: printf('%02X', unicode(ch))), '')))) END, CASE WHEN regexp_matches(name, '^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}\x{20AC}\x{201A}\x{0192}\x{201E}\x{2026}\x{2020}\x{2021}\x{02C6}\x{2030}\x{0160}\x{2039}\x{0152}\x{017D}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2013}\x{2014}\x{02DC}\x{2122}\x{0161}\x{203A}\x{0153}\x{017E}\x{0178}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(name, ''), lambda ch: CASE ch WHEN '€' THEN '80' WHEN '‚' THEN '82' WHEN 'ƒ' THEN '83' WHEN '„' THEN '84' WHEN '…' THEN '85' WHEN '†' THEN '86' WHEN '‡' THEN '87' WHEN 'ˆ' THEN '88' WHEN '‰' THEN '89' WHEN 'Š' THEN '8A' WHEN '‹' THEN '8B' WHEN 'Œ' THEN '8C' WHEN 'Ž' THEN '8E' WHEN '‘' THEN '91' WHEN '’' THEN '92' WHEN '“' THEN '93' WHEN '”' THEN '94' WHEN '•' THEN '95' WHEN '–' THEN '96' WHEN '—' THEN '97' WHEN '˜' THEN '98' WHEN '™' THEN '99' WHEN 'š' THEN '9A' WHEN '›' THEN '9B' WHEN 'œ' THEN '9C' WHEN 'ž' THEN '9E' WHEN 'Ÿ' THEN '9F' ELSE printf('%02X', unicode(ch)) END), '')))) END, name) END AS name,
       CASE WHEN facility_type IS NULL OR NOT regexp_matches(facility_type, '[\x{00C3}\x{00E2}\x{00C2}\x{00D1}\x{00F1}]') THEN facility_type ELSE coalesce(CASE WHEN regexp_matches(facility_type, '^[\x{0000}-\x{00FF}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(facility_type, ''), lambda ch: printf('%02X', unicode(ch))), '')))) END, CASE WHEN regexp_matches(facility_type, '^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}\x{20AC}\x{201A}\x{0192}\x{201E}\x{2026}\x{2020}\x{2021}\x{02C6}\x{2030}\x{0160}\x{2039}\x{0152}\x{017D}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2013}\x{2014}\x{02DC}\x{2122}\x{0161}\x{203A}\x{0153}\x{017E}\x{0178}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(facility_type, ''), lambda ch: CASE ch WHEN '€' THEN '80' WHEN '‚' THEN '82' WHEN 'ƒ' THEN '83' WHEN '„' THEN '84' WHEN '…' THEN '85' WHEN '†' THEN '86' WHEN '‡' THEN '87' WHEN 'ˆ' THEN '88' WHEN '‰' THEN '89' WHEN 'Š' THEN '8A' WHEN '‹' THEN '8B' WHEN 'Œ' THEN '8C' WHEN 'Ž' THEN '8E' WHEN '‘' THEN '91' WHEN '’' THEN '92' WHEN '“' THEN '93' WHEN '”' THEN '94' WHEN '•' THEN '95' WHEN '–' THEN '96' WHEN '—' THEN '97' WHEN '˜' THEN '98' WHEN '™' THEN '99' WHEN 'š' THEN '9A' WHEN '›' THEN '9B' WHEN 'œ' THEN '9C' WHEN 'ž' THEN '9E' WHEN 'Ÿ' THEN '9F' ELSE printf('%02X', unicode(ch)) END), '')))) END, facility_type) END AS facility_type,
       CASE WHEN other_facility_type_name IS NULL OR NOT regexp_matches(other_facility_type_name, '[\x{00C3}\x{00E2}\x{00C2}\x{00D1}\x{00F1}]') THEN other_facility_type_name ELSE coalesce(CASE WHEN regexp_matches(other_facility_type_name, '^[\x{0000}-\x{00FF}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(other_facility_type_name, ''), lambda ch: printf('%02X', unicode(ch))), '')))) END, CASE WHEN regexp_matches(other_facility_type_name, '^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}\x{20AC}\x{201A}\x{0192}\x{201E}\x{2026}\x{2020}\x{2021}\x{02C6}\x{2030}\x{0160}\x{2039}\x{0152}\x{017D}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2013}\x{2014}\x{02DC}\x{2122}\x{0161}\x{203A}\x{0153}\x{017E}\x{0178}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(other_facility_type_name, ''), lambda ch: CASE ch WHEN '€' THEN '80' WHEN '‚' THEN '82' WHEN 'ƒ' THEN '83' WHEN '„' THEN '84' WHEN '…' THEN '85' WHEN '†' THEN '86' WHEN '‡' THEN '87' WHEN 'ˆ' THEN '88' WHEN '‰' THEN '89' WHEN 'Š' THEN '8A' WHEN '‹' THEN '8B' WHEN 'Œ' THEN '8C' WHEN 'Ž' THEN '8E' WHEN '‘' THEN '91' WHEN '’' THEN '92' WHEN '“' THEN '93' WHEN '”' THEN '94' WHEN '•' THEN '95' WHEN '–' THEN '96' WHEN '—' THEN '97' WHEN '˜' THEN '98' WHEN '™' THEN '99' WHEN 'š' THEN '9A' WHEN '›' THEN '9B' WHEN 'œ' THEN '9C' WHEN 'ž' THEN '9E' WHEN 'Ÿ' THEN '9F' ELSE printf('%02X', unicode(ch)) END), '')))) END, other_facility_type_name) END AS other_facility_type_name,
       CASE WHEN verification_status IS NULL OR NOT regexp_matches(verification_status, '[\x{00C3}\x{00E2}\x{00C2}\x{00D1}\x{00F1}]') THEN verification_status ELSE coalesce(CASE WHEN regexp_matches(verification_status, '^[\x{0000}-\x{00FF}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(verification_status, ''), lambda ch: printf('%02X', unicode(ch))), '')))) END, CASE WHEN regexp_matches(verification_status, '^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}\x{20AC}\x{201A}\x{0192}\x{201E}\x{2026}\x{2020}\x{2021}\x{02C6}\x{2030}\x{0160}\x{2039}\x{0152}\x{017D}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2013}\x{2014}\x{02DC}\x{2122}\x{0161}\x{203A}\x{0153}\x{017E}\x{0178}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(verification_status, ''), lambda ch: CASE ch WHEN '€' THEN '80' WHEN '‚' THEN '82' WHEN 'ƒ' THEN '83' WHEN '„' THEN '84' WHEN '…' THEN '85' WHEN '†' THEN '86' WHEN '‡' THEN '87' WHEN 'ˆ' THEN '88' WHEN '‰' THEN '89' WHEN 'Š' THEN '8A' WHEN '‹' THEN '8B' WHEN 'Œ' THEN '8C' WHEN 'Ž' THEN '8E' WHEN '‘' THEN '91' WHEN '’' THEN '92' WHEN '“' THEN '93' WHEN '”' THEN '94' WHEN '•' THEN '95' WHEN '–' THEN '96' WHEN '—' THEN '97' WHEN '˜' THEN '98' WHEN '™' THEN '99' WHEN 'š' THEN '9A' WHEN '›' THEN '9B' WHEN 'œ' THEN '9C' WHEN 'ž' THEN '9E' WHEN 'Ÿ' THEN '9F' ELSE printf('%02X', unicode(ch)) END), '')))) END, verification_status) END AS verification_status,
       CASE WHEN address IS NULL OR NOT regexp_matches(address, '[\x{00C3}\x{00E2}\x{00C2}\x{00D1}\x{00F1}]') THEN address ELSE coalesce(CASE WHEN regexp_matches(address, '^[\x{0000}-\x{00FF}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(address, ''), lambda ch: printf('%02X', unicode(ch))), '')))) END, CASE WHEN regexp_matches(address, '^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}\x{20AC}\x{201A}\x{0192}\x{201E}\x{2026}\x{2020}\x{2021}\x{02C6}\x{2030}\x{0160}\x{2039}\x{0152}\x{017D}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2013}\x{2014}\x{02DC}\x{2122}\x{0161}\x{203A}\x{0153}\x{017E}\x{0178}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(address, ''), lambda ch: CASE ch WHEN '€' THEN '80' WHEN '‚' THEN '82' WHEN 'ƒ' THEN '83' WHEN '„' THEN '84' WHEN '…' THEN '85' WHEN '†' THEN '86' WHEN '‡' THEN '87' WHEN 'ˆ' THEN '88' WHEN '‰' THEN '89' WHEN 'Š' THEN '8A' WHEN '‹' THEN '8B' WHEN 'Œ' THEN '8C' WHEN 'Ž' THEN '8E' WHEN '‘' THEN '91' WHEN '’' THEN '92' WHEN '“' THEN '93' WHEN '”' THEN '94' WHEN '•' THEN '95' WHEN '–' THEN '96' WHEN '—' THEN '97' WHEN '˜' THEN '98' WHEN '™' THEN '99' WHEN 'š' THEN '9A' WHEN '›' THEN '9B' WHEN 'œ' THEN '9C' WHEN 'ž' THEN '9E' WHEN 'Ÿ' THEN '9F' ELSE printf('%02X', unicode(ch)) END), '')))) END, address) END AS address,
       CASE WHEN address_city IS NULL OR NOT regexp_matches(address_city, '[\x{00C3}\x{00E2}\x{00C2}\x{00D1}\x{00F1}]') THEN address_city ELSE coalesce(CASE WHEN regexp_matches(address_city, '^[\x{0000}-\x{00FF}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(address_city, ''), lambda ch: printf('%02X', unicode(ch))), '')))) END, CASE WHEN regexp_matches(address_city, '^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}\x{20AC}\x{201A}\x{0192}\x{201E}\x{2026}\x{2020}\x{2021}\x{02C6}\x{2030}\x{0160}\x{2039}\x{0152}\x{017D}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2013}\x{2014}\x{02DC}\x{2122}\x{0161}\x{203A}\x{0153}\x{017E}\x{0178}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(address_city, ''), lambda ch: CASE ch WHEN '€' THEN '80' WHEN '‚' THEN '82' WHEN 'ƒ' THEN '83' WHEN '„' THEN '84' WHEN '…' THEN '85' WHEN '†' THEN '86' WHEN '‡' THEN '87' WHEN 'ˆ' THEN '88' WHEN '‰' THEN '89' WHEN 'Š' THEN '8A' WHEN '‹' THEN '8B' WHEN 'Œ' THEN '8C' WHEN 'Ž' THEN '8E' WHEN '‘' THEN '91' WHEN '’' THEN '92' WHEN '“' THEN '93' WHEN '”' THEN '94' WHEN '•' THEN '95' WHEN '–' THEN '96' WHEN '—' THEN '97' WHEN '˜' THEN '98' WHEN '™' THEN '99' WHEN 'š' THEN '9A' WHEN '›' THEN '9B' WHEN 'œ' THEN '9C' WHEN 'ž' THEN '9E' WHEN 'Ÿ' THEN '9F' ELSE printf('%02X', unicode(ch)) END), '')))) END, address_city) END AS address_city,
       CASE WHEN address_country IS NULL OR NOT regexp_matches(address_country, '[\x{00C3}\x{00E2}\x{00C2}\x{00D1}\x{00F1}]') THEN address_country ELSE coalesce(CASE WHEN regexp_matches(address_country, '^[\x{0000}-\x{00FF}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(address_country, ''), lambda ch: printf('%02X', unicode(ch))), '')))) END, CASE WHEN regexp_matches(address_country, '^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}\x{20AC}\x{201A}\x{0192}\x{201E}\x{2026}\x{2020}\x{2021}\x{02C6}\x{2030}\x{0160}\x{2039}\x{0152}\x{017D}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2013}\x{2014}\x{02DC}\x{2122}\x{0161}\x{203A}\x{0153}\x{017E}\x{0178}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(address_country, ''), lambda ch: CASE ch WHEN '€' THEN '80' WHEN '‚' THEN '82' WHEN 'ƒ' THEN '83' WHEN '„' THEN '84' WHEN '…' THEN '85' WHEN '†' THEN '86' WHEN '‡' THEN '87' WHEN 'ˆ' THEN '88' WHEN '‰' THEN '89' WHEN 'Š' THEN '8A' WHEN '‹' THEN '8B' WHEN 'Œ' THEN '8C' WHEN 'Ž' THEN '8E' WHEN '‘' THEN '91' WHEN '’' THEN '92' WHEN '“' THEN '93' WHEN '”' THEN '94' WHEN '•' THEN '95' WHEN '–' THEN '96' WHEN '—' THEN '97' WHEN '˜' THEN '98' WHEN '™' THEN '99' WHEN 'š' THEN '9A' WHEN '›' THEN '9B' WHEN 'œ' THEN '9C' WHEN 'ž' THEN '9E' WHEN 'Ÿ' THEN '9F' ELSE printf('%02X', unicode(ch)) END), '')))) END, address_country) END AS address_country,
       address_latitude,
       address_longitude,
       CASE WHEN address_map_link IS NULL OR NOT regexp_matches(address_map_link, '[\x{00C3}\x{00E2}\x{00C2}\x{00D1}\x{00F1}]') THEN address_map_link ELSE coalesce(CASE WHEN regexp_matches(address_map_link, '^[\x{0000}-\x{00FF}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(address_map_link, ''), lambda ch: printf('%02X', unicode(ch))), '')))) END, CASE WHEN regexp_matches(address_map_link, '^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}\x{20AC}\x{201A}\x{0192}\x{201E}\x{2026}\x{2020}\x{2021}\x{02C6}\x{2030}\x{0160}\x{2039}\x{0152}\x{017D}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2013}\x{2014}\x{02DC}\x{2122}\x{0161}\x{203A}\x{0153}\x{017E}\x{0178}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(address_map_link, ''), lambda ch: CASE ch WHEN '€' THEN '80' WHEN '‚' THEN '82' WHEN 'ƒ' THEN '83' WHEN '„' THEN '84' WHEN '…' THEN '85' WHEN '†' THEN '86' WHEN '‡' THEN '87' WHEN 'ˆ' THEN '88' WHEN '‰' THEN '89' WHEN 'Š' THEN '8A' WHEN '‹' THEN '8B' WHEN 'Œ' THEN '8C' WHEN 'Ž' THEN '8E' WHEN '‘' THEN '91' WHEN '’' THEN '92' WHEN '“' THEN '93' WHEN '”' THEN '94' WHEN '•' THEN '95' WHEN '–' THEN '96' WHEN '—' THEN '97' WHEN '˜' THEN '98' WHEN '™' THEN '99' WHEN 'š' THEN '9A' WHEN '›' THEN '9B' WHEN 'œ' THEN '9C' WHEN 'ž' THEN '9E' WHEN 'Ÿ' THEN '9F' ELSE printf('%02X', unicode(ch)) END), '')))) END, address_map_link) END AS address_map_link,
       avg_review_rating,
       total_review,
       CASE WHEN logo_url IS NULL OR NOT regexp_matches(logo_url, '[\x{00C3}\x{00E2}\x{00C2}\x{00D1}\x{00F1}]') THEN logo_url ELSE coalesce(CASE WHEN regexp_matches(logo_url, '^[\x{0000}-\x{00FF}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(logo_url, ''), lambda ch: printf('%02X', unicode(ch))), '')))) END, CASE WHEN regexp_matches(logo_url, '^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}\x{20AC}\x{201A}\x{0192}\x{201E}\x{2026}\x{2020}\x{2021}\x{02C6}\x{2030}\x{0160}\x{2039}\x{0152}\x{017D}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2013}\x{2014}\x{02DC}\x{2122}\x{0161}\x{203A}\x{0153}\x{017E}\x{0178}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(logo_url, ''), lambda ch: CASE ch WHEN '€' THEN '80' WHEN '‚' THEN '82' WHEN 'ƒ' THEN '83' WHEN '„' THEN '84' WHEN '…' THEN '85' WHEN '†' THEN '86' WHEN '‡' THEN '87' WHEN 'ˆ' THEN '88' WHEN '‰' THEN '89' WHEN 'Š' THEN '8A' WHEN '‹' THEN '8B' WHEN 'Œ' THEN '8C' WHEN 'Ž' THEN '8E' WHEN '‘' THEN '91' WHEN '’' THEN '92' WHEN '“' THEN '93' WHEN '”' THEN '94' WHEN '•' THEN '95' WHEN '–' THEN '96' WHEN '—' THEN '97' WHEN '˜' THEN '98' WHEN '™' THEN '99' WHEN 'š' THEN '9A' WHEN '›' THEN '9B' WHEN 'œ' THEN '9C' WHEN 'ž' THEN '9E' WHEN 'Ÿ' THEN '9F' ELSE printf('%02X', unicode(ch)) END), '')))) END, logo_url) END AS logo_url,
       CASE WHEN specialization IS NULL OR NOT regexp_matches(specialization, '[\x{00C3}\x{00E2}\x{00C2}\x{00D1}\x{00F1}]') THEN specialization ELSE coalesce(CASE WHEN regexp_matches(specialization, '^[\x{0000}-\x{00FF}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(specialization, ''), lambda ch: printf('%02X', unicode(ch))), '')))) END, CASE WHEN regexp_matches(specialization, '^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}\x{20AC}\x{201A}\x{0192}\x{201E}\x{2026}\x{2020}\x{2021}\x{02C6}\x{2030}\x{0160}\x{2039}\x{0152}\x{017D}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2013}\x{2014}\x{02DC}\x{2122}\x{0161}\x{203A}\x{0153}\x{017E}\x{0178}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(specialization, ''), lambda ch: CASE ch WHEN '€' THEN '80' WHEN '‚' THEN '82' WHEN 'ƒ' THEN '83' WHEN '„' THEN '84' WHEN '…' THEN '85' WHEN '†' THEN '86' WHEN '‡' THEN '87' WHEN 'ˆ' THEN '88' WHEN '‰' THEN '89' WHEN 'Š' THEN '8A' WHEN '‹' THEN '8B' WHEN 'Œ' THEN '8C' WHEN 'Ž' THEN '8E' WHEN '‘' THEN '91' WHEN '’' THEN '92' WHEN '“' THEN '93' WHEN '”' THEN '94' WHEN '•' THEN '95' WHEN '–' THEN '96' WHEN '—' THEN '97' WHEN '˜' THEN '98' WHEN '™' THEN '99' WHEN 'š' THEN '9A' WHEN '›' THEN '9B' WHEN 'œ' THEN '9C' WHEN 'ž' THEN '9E' WHEN 'Ÿ' THEN '9F' ELSE printf('%02X', unicode(ch)) END), '')))) END, specialization) END AS specialization
FROM facility_raw),
line AS (
  SELECT o.Nombre_Original AS k, o.Latitud_Corregida AS clat, o.Longitud_Corregida AS clon
  FROM coord_override o
  JOIN (SELECT Nombre_Original, min(sheet_row) AS r FROM coord_override GROUP BY 1) m
    ON o.Nombre_Original = m.Nombre_Original AND o.sheet_row = m.r),
p AS (
  SELECT r.*,
         CASE WHEN line.k IS NOT NULL AND r.name <> '' THEN line.clat ELSE r.address_latitude END AS lat0,
         CASE WHEN line.k IS NOT NULL AND r.name <> '' THEN line.clon ELSE r.address_longitude END AS lon0
  FROM repaired r LEFT JOIN line ON r.name = line.k),
s AS (
  SELECT *, CASE WHEN isnan(lat0) THEN NULL ELSE lat0 END AS lat, CASE WHEN isnan(lon0) THEN NULL ELSE lon0 END AS lon
  FROM p),
st AS (
  SELECT *, CASE WHEN lat IS NULL OR lon IS NULL THEN 'none'
                 WHEN lat BETWEEN 35 AND 44 AND lon BETWEEN -10 AND 5 THEN 'kept' ELSE 'out' END AS status
  FROM s)
SELECT id AS facility_id, name AS facility_name, facility_type, other_facility_type_name, verification_status,
       address, address_city, address_country, lat AS latitude, lon AS longitude, address_map_link,
       avg_review_rating, total_review, logo_url, specialization
FROM st WHERE status = 'kept'
