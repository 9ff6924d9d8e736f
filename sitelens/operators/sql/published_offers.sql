-- Offers whose status is exactly PUBLISHED.
SELECT * FROM offer_feed WHERE status = 'PUBLISHED'
