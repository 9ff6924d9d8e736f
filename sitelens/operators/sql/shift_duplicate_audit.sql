-- Shift ids landed more than once: copies, distinct whole-row variants, sorted statuses.
WITH d AS (
  SELECT id, count(*) AS n, list_sort(list_distinct(list(status))) AS st
  FROM shift_feed GROUP BY id HAVING count(*) > 1),
v AS (
  SELECT id, count(*) AS variants FROM (SELECT DISTINCT * FROM shift_feed) GROUP BY id)
SELECT d.id, d.n::BIGINT AS copies, v.variants::BIGINT AS variants, d.st AS statuses
FROM d JOIN v USING (id)
