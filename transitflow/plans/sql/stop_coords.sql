-- Distinct stop coordinates numbered by latitude, longitude and tag.
SELECT tag, lat, lon,
       CAST(row_number() OVER (ORDER BY lat NULLS LAST, lon NULLS LAST, tag NULLS LAST) AS BIGINT) AS position
FROM (SELECT DISTINCT tag, lat, lon FROM stops WHERE agency_tag = (SELECT tag FROM agencies WHERE id IS NOT NULL ORDER BY id LIMIT 1))
