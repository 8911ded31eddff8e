-- Hourly vehicles and readings on 2026-03-14 with a running total.
SELECT DATE '2026-03-14' AS date, CAST(h AS INTEGER) AS hour, CAST(count(DISTINCT id) AS BIGINT) AS vehicles_seen,
       CAST(count(*) AS BIGINT) AS reads_taken, CAST(sum(count(*)) OVER (ORDER BY h) AS BIGINT) AS cumul_reads
FROM (SELECT hour(read_time) AS h, id FROM vehicle_locations WHERE CAST(read_time AS DATE) = DATE '2026-03-14')
GROUP BY h
