-- Sites, distinct cities and distinct specialization items.
SELECT (SELECT count(*) FROM facility_raw)::BIGINT AS sites,
       (SELECT count(DISTINCT address_city) FROM facility_raw WHERE address_city <> '')::BIGINT AS cities,
       (SELECT count(DISTINCT s) FROM (SELECT unnest(list_filter(list_transform(string_split(coalesce(specialization, ''), ','), lambda x: regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), lambda x: x <> '')) AS s FROM facility_raw))::BIGINT AS specializations
