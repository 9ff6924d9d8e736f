-- Names that collide after folding case and white space.
SELECT folded_name, count(*)::BIGINT AS sites, count(DISTINCT name)::BIGINT AS spellings,
       list_sort(list(id)) AS ids
FROM (SELECT id, name,
             regexp_replace(regexp_replace(lower(name), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
                            '[ \t\n\x0B\f\r]+', ' ', 'g') AS folded_name
      FROM facility_raw WHERE name IS NOT NULL)
GROUP BY folded_name HAVING count(*) >= 2
