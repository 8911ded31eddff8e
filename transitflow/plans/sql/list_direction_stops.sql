-- Stops of direction 9_0_9 by left joins on route and direction.
SELECT r.tag AS route_tag, r.title AS route_title, d.tag AS direction_tag, d.title AS direction_title, d.name AS heading,
       s.tag AS stop_tag, s.lat AS stop_lat, s.lon AS stop_lon, s.title AS stop_title, s.stop_along_direction AS stop_order
FROM routes r LEFT JOIN directions d ON d.route_tag = r.tag
LEFT JOIN stops s ON s.route_tag = r.tag AND s.direction_tag = d.tag
WHERE d.tag = '9_0_9'
