-- Per vehicle and day: readings, gaps of 600 s or more, longest gap.
WITH r AS (
  SELECT id, CAST(read_time AS DATE) AS d,
         date_sub('second', lag(read_time) OVER (PARTITION BY id, CAST(read_time AS DATE) ORDER BY read_time, key),
                  read_time) AS gap
  FROM vehicle_locations WHERE id IS NOT NULL AND read_time IS NOT NULL)
SELECT id, d AS date, CAST(count(*) AS BIGINT) AS readings, CAST(count(*) FILTER (WHERE gap >= 600) AS BIGINT) AS long_gaps,
       CAST(max(gap) AS BIGINT) AS max_gap_s
FROM r GROUP BY id, d
