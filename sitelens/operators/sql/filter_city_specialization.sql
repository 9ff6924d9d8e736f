-- Sites in Vallmora or Ortella with Urgencias or Geriatría.
SELECT id, address_city, list_filter(list_transform(string_split(coalesce(specialization, ''), ','), lambda x: regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), lambda x: x <> '') AS specializations FROM facility_raw
WHERE address_city IN ('Vallmora', 'Ortella') AND len(list_intersect(list_filter(list_transform(string_split(coalesce(specialization, ''), ','), lambda x: regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), lambda x: x <> ''), ['Urgencias', 'Geriatría'])) > 0
