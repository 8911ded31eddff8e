-- One-pass repair of direction tags from equal neighbours.
SELECT key, id, read_time, direction_tag,
  CASE WHEN lag(read_time) OVER w IS NOT NULL AND lead(read_time) OVER w IS NOT NULL
            AND lag(direction_tag) OVER w IS NOT DISTINCT FROM lead(direction_tag) OVER w
       THEN lag(direction_tag) OVER w ELSE direction_tag END AS repaired_tag
FROM vehicle_locations WHERE id IS NOT NULL AND read_time IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY read_time, key)
