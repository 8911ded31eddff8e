-- Stretches between stops whose median time in one hour was at least twice, and 60 s above, the usual median of that hour.
WITH st AS (
{daily_stop_times}
),
seg AS (
  SELECT a.direction_tag, a.stop_order AS from_order, a.stop_tag AS from_stop, b.stop_tag AS to_stop, a.service_date, hour(a.read_time) AS hour,
         date_sub('second', a.read_time, b.read_time) AS travel_s
  FROM st a JOIN st b ON a.vehicle_id = b.vehicle_id AND a.direction_tag = b.direction_tag AND a.trip_id = b.trip_id AND b.stop_order = a.stop_order + 1
  WHERE date_sub('second', a.read_time, b.read_time) > 0),
usual AS (SELECT direction_tag, from_order, hour, median(travel_s) AS usual_s FROM seg GROUP BY ALL),
day AS (
  SELECT direction_tag, from_order, service_date, hour, min(from_stop) AS from_stop, min(to_stop) AS to_stop, count(*) AS trips, median(travel_s) AS median_s
  FROM seg GROUP BY direction_tag, from_order, service_date, hour)
SELECT d.direction_tag, CAST(d.from_order AS INTEGER) AS from_order, d.from_stop, d.to_stop, d.service_date, CAST(d.hour AS INTEGER) AS hour, d.trips, d.median_s, u.usual_s
FROM day d JOIN usual u ON u.direction_tag = d.direction_tag AND u.from_order = d.from_order AND u.hour = d.hour
WHERE d.median_s >= 2 * u.usual_s AND d.median_s >= u.usual_s + 60
