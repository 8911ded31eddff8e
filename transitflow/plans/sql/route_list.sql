-- Route tags numbered in numeric order when all are integers, else in text order.
WITH t AS (SELECT DISTINCT tag FROM routes WHERE tag IS NOT NULL AND agency_tag = (SELECT tag FROM agencies WHERE id IS NOT NULL ORDER BY id LIMIT 1)),
f AS (SELECT coalesce(bool_and(regexp_full_match(tag, '-?[0-9]+')), true) AS numeric FROM t)
SELECT tag AS route_tag,
       CAST(row_number() OVER (ORDER BY CASE WHEN f.numeric THEN CAST(tag AS HUGEINT) END NULLS LAST, tag) AS INTEGER)
         AS position
FROM t CROSS JOIN f
