-- Archived vehicleLocations responses of both landing tables.
SELECT response_id, endpoint, agency_tag, route_tag, vehicle_id, fetched_at, body FROM location_feed
WHERE endpoint = 'vehicleLocations'
UNION ALL
SELECT response_id, endpoint, agency_tag, route_tag, CAST(NULL AS VARCHAR), fetched_at, body FROM network_feed
WHERE endpoint = 'vehicleLocations'
