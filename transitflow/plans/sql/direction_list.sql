-- Distinct direction tags of the served agency.
SELECT DISTINCT tag AS direction_tag FROM directions WHERE tag IS NOT NULL AND agency_tag = (SELECT tag FROM agencies WHERE id IS NOT NULL ORDER BY id LIMIT 1)
