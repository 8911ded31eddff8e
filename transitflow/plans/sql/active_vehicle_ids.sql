-- Roster ids seen since midnight six days before 2026-03-15.
SELECT DISTINCT id FROM vehicles
WHERE id IS NOT NULL AND agency_tag = (SELECT tag FROM agencies WHERE id IS NOT NULL ORDER BY id LIMIT 1) AND last_seen_active >= TIMESTAMP '2026-03-09 00:00:00'
