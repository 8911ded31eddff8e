-- Brute force: every ordered pair of distinct tags within 250 m (lowest coordinates per tag).
WITH p AS (
  SELECT tag, min(struct_pack(lat := lat, lon := lon)) AS c FROM stops
  WHERE agency_tag = (SELECT tag FROM agencies WHERE id IS NOT NULL ORDER BY id LIMIT 1) AND tag IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY tag),
q AS (SELECT tag, c.lat AS lat, c.lon AS lon FROM p),
d AS (SELECT a.tag AS stop1, a.lat AS lat1, a.lon AS lon1, b.tag AS stop2, b.lat AS lat2, b.lon AS lon2,
             CASE WHEN a.lat = b.lat AND a.lon = b.lon THEN 0.0 ELSE 6373.0 * (2 * atan2(sqrt(least(greatest(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2), 0), 1)), sqrt(1 - least(greatest(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2), 0), 1)))) * 1000 END AS distance_meters
      FROM q a JOIN q b ON a.tag <> b.tag)
SELECT stop1 || '_' || stop2 AS key, * FROM d WHERE distance_meters <= 250
