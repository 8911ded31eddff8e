-- Distinct vehicle ids on the roster, all agencies.
SELECT CAST(count(DISTINCT id) AS BIGINT) AS fleet_size FROM vehicles
