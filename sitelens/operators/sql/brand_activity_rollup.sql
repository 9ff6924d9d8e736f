-- Sites and activity per brand logo.
WITH sc AS (
  SELECT key, count(*) AS total, count(*) FILTER (WHERE category = 'ENF') AS enf, count(*) FILTER (WHERE category = 'TCAE') AS tcae
  FROM (SELECT CASE WHEN facility_id IS NOT NULL AND regexp_replace(facility_id, '\.0$', '') <> '' THEN regexp_replace(facility_id, '\.0$', '') END AS key, category FROM shift_feed WHERE status = 'PUBLISHED' AND coalesce(external_visible, false) AND CASE WHEN regexp_matches(start_time_utc, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(start_time_utc, '(Z|[+-]\d{2}:\d{2})$') THEN start_time_utc ELSE start_time_utc || 'Z' END AS TIMESTAMPTZ) END > TIMESTAMPTZ '2025-07-01 00:00:00+00') WHERE key IS NOT NULL GROUP BY key),
oc AS (
  SELECT key, count(*) AS offers
  FROM (SELECT CASE WHEN facility_id IS NOT NULL AND regexp_replace(facility_id, '\.0$', '') <> '' THEN regexp_replace(facility_id, '\.0$', '') END AS key FROM offer_feed WHERE status = 'PUBLISHED') WHERE key IS NOT NULL GROUP BY key),
counts AS (
  SELECT f.*, coalesce(sc.total, 0)::BIGINT AS total, coalesce(sc.enf, 0)::BIGINT AS enf,
         coalesce(sc.tcae, 0)::BIGINT AS tcae, coalesce(oc.offers, 0)::BIGINT AS offers
  FROM facility_raw f
  LEFT JOIN sc ON sc.key = CAST(f.id AS VARCHAR)
  LEFT JOIN oc ON oc.key = CAST(f.id AS VARCHAR))
SELECT logo, count(*)::BIGINT AS sites, sum(total)::BIGINT AS total, sum(enf)::BIGINT AS enf,
       sum(tcae)::BIGINT AS tcae, sum(offers)::BIGINT AS offers
FROM (SELECT f.*, (SELECT coalesce(arg_min(b.logo, b.ord), 'logo.png') FROM brand_rule b WHERE contains(lower(f.name), b.keyword)) AS logo FROM counts f) GROUP BY logo
