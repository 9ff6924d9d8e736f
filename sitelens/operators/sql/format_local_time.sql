-- Each distinct shift start text shown in Madrid time with CET or CEST.
WITH d AS (SELECT DISTINCT start_time_utc AS raw FROM shift_feed),
p AS (SELECT raw, CASE WHEN regexp_matches(raw, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') THEN try_cast(CASE WHEN regexp_matches(raw, '(Z|[+-]\d{2}:\d{2})$') THEN raw ELSE raw || 'Z' END AS TIMESTAMPTZ) END AS ts FROM d),
l AS (SELECT raw, ts, timezone('Europe/Madrid', ts) AS loc, timezone('UTC', ts) AS utc FROM p)
SELECT raw, CASE WHEN raw IS NULL THEN 'N/A' WHEN ts IS NULL THEN raw
            ELSE strftime(loc, '%d %b %Y, %H:%M') || ' (' || CASE date_diff('minute', utc, loc) WHEN 60 THEN 'CET' WHEN 120 THEN 'CEST' END || ')' END AS display
FROM l
