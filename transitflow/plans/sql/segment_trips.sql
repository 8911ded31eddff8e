-- Readings of trips ending on 2026-03-14 (3 h padding, 600 s gaps).
WITH days AS (SELECT TIMESTAMP '2026-03-14 00:00:00' AS l, TIMESTAMP '2026-03-15 00:00:00' AS r),
base AS (
  SELECT days.l, days.r, v.id, v.key, v.read_time, v.lat, v.lon, v.direction_tag
  FROM days JOIN vehicle_locations v
    ON v.id IS NOT NULL AND v.read_time >= days.l - INTERVAL 3 HOUR AND v.read_time < days.r + INTERVAL 3 HOUR),
rep AS (
  SELECT *, CASE WHEN lag(read_time) OVER w IS NOT NULL AND lead(read_time) OVER w IS NOT NULL
                  AND lag(direction_tag) OVER w IS NOT DISTINCT FROM lead(direction_tag) OVER w
             THEN lag(direction_tag) OVER w ELSE direction_tag END AS tag
  FROM base WINDOW w AS (PARTITION BY l, id ORDER BY read_time, key)),
st AS (
  SELECT *, CASE WHEN lag(read_time) OVER w IS NULL OR date_sub('second', lag(read_time) OVER w, read_time) >= 600
                 THEN 1 ELSE 0 END AS s
  FROM rep WHERE tag IS NOT NULL WINDOW w AS (PARTITION BY l, id, tag ORDER BY read_time, key)),
num AS (
  SELECT *, sum(s) OVER (PARTITION BY l, id ORDER BY read_time, key ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip
  FROM st),
b AS (
  SELECT *, min(read_time) OVER (PARTITION BY l, id, trip) AS trip_id, max(read_time) OVER (PARTITION BY l, id, trip) AS trip_end
  FROM num),
trips AS (
  SELECT DISTINCT id AS vehicle_id, tag AS direction_tag, lat, lon, read_time, trip_id
  FROM b WHERE trip_end >= l AND trip_end < r AND trip_end <> trip_id)
SELECT * FROM trips
