-- Distinct ids on the served agency's roster.
SELECT DISTINCT id FROM vehicles WHERE id IS NOT NULL AND agency_tag = (SELECT tag FROM agencies WHERE id IS NOT NULL ORDER BY id LIMIT 1)
