-- Readings of the lowest-id agency.
SELECT * FROM vehicle_locations WHERE agency_tag = (SELECT tag FROM agencies WHERE id IS NOT NULL ORDER BY id LIMIT 1)
