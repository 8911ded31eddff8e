-- Per route over readings dated on or after 2026-03-08: vehicles, readings, directions (null is one).
WITH r AS (
  SELECT DISTINCT vl.route_tag, rt.title AS route_title, vl.direction_tag, vl.id, vl.read_time
  FROM routes rt JOIN vehicle_locations vl ON vl.route_tag = rt.tag
  WHERE CAST(vl.read_time AS DATE) >= DATE '2026-03-08')
SELECT route_tag, route_title, CAST(count(DISTINCT id) AS BIGINT) AS vehicles_seen,
       CAST(count(*) AS BIGINT) AS reads_taken,
       CAST(count(DISTINCT direction_tag) + max(CASE WHEN direction_tag IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS active_directions
FROM r GROUP BY route_tag, route_title
