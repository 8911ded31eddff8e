-- Readings kept by a 10-day retention at 2026-03-15.
SELECT * FROM vehicle_locations WHERE read_time IS NULL OR read_time >= TIMESTAMP '2026-03-06 00:00:00'
