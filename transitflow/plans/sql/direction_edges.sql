-- Ride edges between consecutive stops of known directions.
WITH s AS (SELECT * FROM stops WHERE agency_tag = (SELECT tag FROM agencies WHERE id IS NOT NULL ORDER BY id LIMIT 1) AND direction_tag IN (SELECT tag FROM directions))
SELECT DISTINCT a.tag || '_' || b.tag || '_' || a.direction_tag AS key, a.tag AS stop_tag1, b.tag AS stop_tag2,
       replace(replace(replace(a.tag, '_IB', ''), '_OB', ''), '_ar', '') AS node1,
       replace(replace(replace(b.tag, '_IB', ''), '_OB', ''), '_ar', '') AS node2,
       a.direction_tag, CAST(NULL AS BOOLEAN) AS is_connection
FROM s a JOIN s b ON a.direction_tag = b.direction_tag AND b.stop_along_direction = a.stop_along_direction + 1
WHERE a.tag IS NOT NULL AND b.tag IS NOT NULL
