-- Runs of three or more stops at which the same two vehicles passed directly after each other within two minutes.
WITH st AS (
{daily_stop_times}
),
p AS (
  SELECT direction_tag, service_date, stop_order, vehicle_id AS v2, trip_id AS t2, lag(vehicle_id) OVER w AS v1, lag(trip_id) OVER w AS t1,
         date_sub('second', lag(read_time) OVER w, read_time) AS h
  FROM st WHERE stop_tag IS NOT NULL AND stop_order IS NOT NULL
  WINDOW w AS (PARTITION BY direction_tag, stop_tag, service_date ORDER BY read_time, vehicle_id, trip_id)),
met AS (
  SELECT direction_tag, service_date, stop_order, least(v1, v2) AS vehicle_1, greatest(v1, v2) AS vehicle_2,
         CASE WHEN v1 < v2 THEN t1 ELSE t2 END AS trip_1, CASE WHEN v1 < v2 THEN t2 ELSE t1 END AS trip_2, min(h) AS h
  FROM p WHERE v1 IS NOT NULL AND v1 <> v2 AND h <= 120 GROUP BY ALL),
runs AS (
  SELECT *, stop_order - row_number() OVER (PARTITION BY direction_tag, service_date, vehicle_1, trip_1, vehicle_2, trip_2 ORDER BY stop_order) AS run FROM met)
SELECT direction_tag, service_date, vehicle_1, trip_1, vehicle_2, trip_2, CAST(min(stop_order) AS INTEGER) AS first_order,
       CAST(max(stop_order) AS INTEGER) AS last_order, CAST(min(h) AS BIGINT) AS min_headway_s
FROM runs GROUP BY direction_tag, service_date, vehicle_1, trip_1, vehicle_2, trip_2, run HAVING count(*) >= 3
