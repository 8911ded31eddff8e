-- Missing-value markers turned into nulls.
SELECT CASE WHEN route_tag IN ('None', 'nan') THEN NULL ELSE route_tag END AS route_tag, predictable, heading, speed_kmhr,
       CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat, CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
       CASE WHEN id IN ('None', 'nan') THEN NULL ELSE id END AS id,
       CASE WHEN direction_tag IN ('None', 'nan') THEN NULL ELSE direction_tag END AS direction_tag,
       CASE WHEN agency_tag IN ('None', 'nan') THEN NULL ELSE agency_tag END AS agency_tag, read_time,
       CASE WHEN key IN ('None', 'nan') THEN NULL ELSE key END AS key
FROM vehicle_locations
