-- Offer descriptions with one layer of mojibake undone.
SELECT id, CASE WHEN job_description IS NULL OR NOT regexp_matches(job_description, '[\x{00C3}\x{00E2}\x{00C2}\x{00D1}\x{00F1}]') THEN job_description ELSE coalesce(CASE WHEN regexp_matches(job_description, '^[\x{0000}-\x{00FF}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(job_description, ''), lambda ch: printf('%02X', unicode(ch))), '')))) END, CASE WHEN regexp_matches(job_description, '^[\x{0000}-\x{007F}\x{00A0}-\x{00FF}\x{20AC}\x{201A}\x{0192}\x{201E}\x{2026}\x{2020}\x{2021}\x{02C6}\x{2030}\x{0160}\x{2039}\x{0152}\x{017D}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2013}\x{2014}\x{02DC}\x{2122}\x{0161}\x{203A}\x{0153}\x{017E}\x{0178}]*$') THEN try(decode(unhex(array_to_string(list_transform(string_split(job_description, ''), lambda ch: CASE ch WHEN '€' THEN '80' WHEN '‚' THEN '82' WHEN 'ƒ' THEN '83' WHEN '„' THEN '84' WHEN '…' THEN '85' WHEN '†' THEN '86' WHEN '‡' THEN '87' WHEN 'ˆ' THEN '88' WHEN '‰' THEN '89' WHEN 'Š' THEN '8A' WHEN '‹' THEN '8B' WHEN 'Œ' THEN '8C' WHEN 'Ž' THEN '8E' WHEN '‘' THEN '91' WHEN '’' THEN '92' WHEN '“' THEN '93' WHEN '”' THEN '94' WHEN '•' THEN '95' WHEN '–' THEN '96' WHEN '—' THEN '97' WHEN '˜' THEN '98' WHEN '™' THEN '99' WHEN 'š' THEN '9A' WHEN '›' THEN '9B' WHEN 'œ' THEN '9C' WHEN 'ž' THEN '9E' WHEN 'Ÿ' THEN '9F' ELSE printf('%02X', unicode(ch)) END), '')))) END, job_description) END AS repaired FROM offer_feed
