-- Total rows and null counts per checked column.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE route_tag IS NULL) AS BIGINT) AS route_tag_NA,
  CAST(count(*) FILTER (WHERE predictable IS NULL) AS BIGINT) AS predictable_NA,
  CAST(count(*) FILTER (WHERE heading IS NULL) AS BIGINT) AS heading_NA,
  CAST(count(*) FILTER (WHERE speed_kmhr IS NULL) AS BIGINT) AS speed_kmhr_NA,
  CAST(count(*) FILTER (WHERE lat IS NULL) AS BIGINT) AS lat_NA,
  CAST(count(*) FILTER (WHERE lon IS NULL) AS BIGINT) AS lon_NA,
  CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS id_NA,
  CAST(count(*) FILTER (WHERE agency_tag IS NULL) AS BIGINT) AS agency_tag_NA,
  CAST(count(*) FILTER (WHERE read_time IS NULL) AS BIGINT) AS read_time_NA
FROM vehicle_locations
