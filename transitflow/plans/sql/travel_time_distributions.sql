-- Observed travel times between consecutive stops and over whole directions, counted by hour and 30 seconds.
WITH st AS (
{daily_stop_times}
),
seg AS (
  SELECT 'segment' AS level, a.direction_tag, a.stop_order AS from_order, a.stop_tag AS from_stop, b.stop_tag AS to_stop, a.read_time AS t1, b.read_time AS t2
  FROM st a JOIN st b ON a.vehicle_id = b.vehicle_id AND a.direction_tag = b.direction_tag AND a.trip_id = b.trip_id AND b.stop_order = a.stop_order + 1),
ends AS (SELECT vehicle_id, direction_tag, trip_id, min(stop_order) AS lo, max(stop_order) AS hi FROM st GROUP BY ALL),
whole AS (
  SELECT 'direction' AS level, a.direction_tag, a.stop_order AS from_order, a.stop_tag AS from_stop, b.stop_tag AS to_stop, a.read_time AS t1, b.read_time AS t2
  FROM ends e JOIN st a ON a.vehicle_id = e.vehicle_id AND a.direction_tag = e.direction_tag AND a.trip_id = e.trip_id AND a.stop_order = e.lo
  JOIN st b ON b.vehicle_id = e.vehicle_id AND b.direction_tag = e.direction_tag AND b.trip_id = e.trip_id AND b.stop_order = e.hi
  WHERE e.lo < e.hi)
SELECT level, direction_tag, CAST(from_order AS INTEGER) AS from_order, from_stop, to_stop, CAST(hour(t1) AS INTEGER) AS hour,
       CAST(floor(date_sub('second', t1, t2) / 30.0) * 30 AS BIGINT) AS bin_s, count(*) AS trips
FROM (SELECT * FROM seg UNION ALL SELECT * FROM whole) GROUP BY ALL
