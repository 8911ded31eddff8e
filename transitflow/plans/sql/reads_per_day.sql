-- Daily vehicles and readings since 2026-02-15 with a running total.
SELECT d AS date, strftime(d, '%a') AS weekday, CAST(count(DISTINCT id) AS BIGINT) AS vehicles_seen,
       CAST(count(*) AS BIGINT) AS reads_taken, CAST(sum(count(*)) OVER (ORDER BY d) AS BIGINT) AS cumul_reads
FROM (SELECT CAST(read_time AS DATE) AS d, id FROM vehicle_locations
      WHERE CAST(read_time AS DATE) >= DATE '2026-02-15')
GROUP BY d
