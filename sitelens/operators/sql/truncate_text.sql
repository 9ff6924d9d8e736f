-- Offer descriptions cut to 100 characters with an ellipsis.
SELECT id, CASE WHEN job_description IS NULL THEN '' WHEN length(job_description) > 100 THEN substr(job_description, 1, 100) || '...' ELSE job_description END AS short FROM offer_feed
