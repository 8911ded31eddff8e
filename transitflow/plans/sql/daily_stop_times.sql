-- Stop-time estimates of every service day's trips.
WITH days AS (SELECT CAST(d AS TIMESTAMP) AS l, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY AS r FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-15', INTERVAL 1 DAY) g(d)),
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
  SELECT DISTINCT id AS vehicle_id, tag AS direction_tag, lat, lon, read_time, trip_id, CAST(l AS DATE) AS service_date
  FROM b WHERE trip_end >= l AND trip_end < r AND trip_end <> trip_id),
g AS (
  SELECT vehicle_id, direction_tag, trip_id, service_date, count(*) AS n, min(read_time) AS t0, bool_and(lat IS NOT NULL AND lon IS NOT NULL) AS ok
  FROM trips GROUP BY vehicle_id, direction_tag, trip_id, service_date),
sd AS (SELECT direction_tag FROM stops GROUP BY direction_tag HAVING bool_and(lat IS NOT NULL AND lon IS NOT NULL)),
c AS (
  SELECT g.vehicle_id, g.direction_tag, g.trip_id, g.service_date, g.t0, s.tag AS stop_tag, s.stop_along_direction AS stop_order,
         s.lat AS slat, s.lon AS slon, abs(t.lat - s.lat) + abs(t.lon - s.lon) AS d,
         date_sub('microsecond', g.t0, t.read_time) / 1e6 AS secs
  FROM g JOIN sd ON sd.direction_tag = g.direction_tag
  JOIN stops s ON s.direction_tag = g.direction_tag
  JOIN trips t ON t.vehicle_id = g.vehicle_id AND t.direction_tag = g.direction_tag AND t.trip_id = g.trip_id AND t.service_date = g.service_date
  WHERE g.n >= 3 AND g.ok),
rk AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, direction_tag, trip_id, service_date, stop_tag, stop_order ORDER BY d, secs) AS k FROM c),
e AS (
  SELECT vehicle_id, direction_tag, trip_id, service_date, t0, stop_tag, stop_order, slat, slon,
         CASE WHEN count(*) FILTER (WHERE d = 0) > 0 THEN avg(secs) FILTER (WHERE d = 0)
              ELSE sum(secs * (1.0 / d)) / sum(1.0 / d) END AS est
  FROM rk WHERE k <= 3 GROUP BY ALL),
stop_times AS (
  SELECT vehicle_id, direction_tag, trip_id, stop_tag, stop_order, slat AS lat, slon AS lon,
         t0 + to_seconds(CAST(floor(est + 0.5) AS BIGINT)) AS read_time, service_date
  FROM e)
SELECT * FROM stop_times
