-- Each offer's skill list, cleaned, order and repeats kept.
SELECT id, list_filter(list_transform(string_split(coalesce(skill, ''), ','), lambda x: regexp_replace(x, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')), lambda x: x <> '') AS skills FROM offer_feed
