-- Stops of direction 9_0_9 with route and direction details, inner joins.
SELECT r.title AS route, r.tag AS route_tag, d.title AS direction, d.tag AS direction_tag, d.name AS heading,
       s.title AS stop, s.tag AS stop_tag, s.lat AS stop_lat, s.lon AS stop_long, s.stop_along_direction AS stop_number
FROM routes r JOIN directions d ON d.route_tag = r.tag JOIN stops s ON s.direction_tag = d.tag
WHERE r.agency_tag = (SELECT tag FROM agencies WHERE id IS NOT NULL ORDER BY id LIMIT 1) AND d.tag = '9_0_9'
