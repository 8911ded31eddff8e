-- Route 9 per direction and weekday since 2026-03-08.
SELECT r.tag AS route_tag, d.tag AS direction_tag, d.title AS direction_title, d.name AS heading,
       CAST(dayofweek(vl.read_time) AS VARCHAR) AS weekday, strftime(vl.read_time, '%a') AS day,
       CAST(count(DISTINCT vl.id) AS BIGINT) AS vehicles_seen, CAST(count(*) AS BIGINT) AS reads_taken,
       strftime(min(vl.read_time), '%H:%M:%S') AS min_read_time, strftime(max(vl.read_time), '%H:%M:%S') AS max_read_time
FROM routes r JOIN directions d ON d.route_tag = r.tag JOIN vehicle_locations vl ON vl.direction_tag = d.tag
WHERE r.tag = '9' AND CAST(vl.read_time AS DATE) >= DATE '2026-03-08'
GROUP BY ALL
