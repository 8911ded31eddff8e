"""Declared schemas of the warehouse tables, the landing feeds and derived outputs.

Nothing is ever inferred: scans and JSON parsing use these types, so a malformed file
fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, B, T = StringType(), DoubleType(), IntegerType(), LongType(), BooleanType(), TimestampNTZType()

AGENCIES = _schema(("id", I), ("tag", S))
ROUTES = _schema(
    ("tag", S), ("title", S), ("latmin", D), ("latmax", D), ("lonmin", D), ("lonmax", D), ("agency_tag", S)
)
DIRECTIONS = _schema(("tag", S), ("title", S), ("name", S), ("route_tag", S), ("branch", S), ("agency_tag", S))
STOPS = _schema(
    ("tag", S), ("title", S), ("lat", D), ("lon", D), ("route_tag", S), ("direction_tag", S),
    ("stop_along_direction", I), ("key", S), ("agency_tag", S),
)
SCHEDULES = _schema(
    ("schedule_class", S), ("service_class", S), ("route_tag", S), ("route_title", S), ("direction_name", S),
    ("block_id", S), ("stop_tag", S), ("epoch_time", I), ("ETA", S), ("agency_tag", S), ("key", S),
    ("last_extracted", T),
)
VEHICLES = _schema(("id", S), ("last_seen_active", T), ("agency_tag", S))
VEHICLE_LOCATIONS = _schema(
    ("route_tag", S), ("predictable", B), ("heading", I), ("speed_kmhr", I), ("lat", D), ("lon", D), ("id", S),
    ("direction_tag", S), ("agency_tag", S), ("read_time", T), ("key", S),
)
CONNECTIONS = _schema(
    ("key", S), ("stop1", S), ("lat1", D), ("lon1", D), ("stop2", S), ("lat2", D), ("lon2", D),
    ("distance_meters", D),
)
TRANSIT_GRAPH = _schema(
    ("key", S), ("stop_tag1", S), ("stop_tag2", S), ("node1", S), ("node2", S), ("direction_tag", S),
    ("is_connection", B),
)

# Landing tables: one row per archived feed response, body kept as raw JSON text.
NETWORK_FEED = _schema(
    ("response_id", L), ("endpoint", S), ("agency_tag", S), ("route_tag", S), ("fetched_at", T), ("body", S)
)
LOCATION_FEED = _schema(
    ("response_id", L), ("endpoint", S), ("agency_tag", S), ("route_tag", S), ("vehicle_id", S),
    ("fetched_at", T), ("body", S),
)

TABLES: dict[str, StructType] = {
    "agencies": AGENCIES,
    "routes": ROUTES,
    "directions": DIRECTIONS,
    "stops": STOPS,
    "schedules": SCHEDULES,
    "vehicles": VEHICLES,
    "vehicles_validation": VEHICLES,
    "vehicle_locations": VEHICLE_LOCATIONS,
    "vehicle_locations_validation": VEHICLE_LOCATIONS,
    "connections": CONNECTIONS,
    "transit_graph": TRANSIT_GRAPH,
    "network_feed": NETWORK_FEED,
    "location_feed": LOCATION_FEED,
}

# Primary key of each keyed table.
KEYS: dict[str, str] = {
    "agencies": "id",
    "routes": "tag",
    "directions": "tag",
    "stops": "key",
    "schedules": "key",
    "vehicles": "id",
    "vehicles_validation": "id",
    "vehicle_locations": "key",
    "vehicle_locations_validation": "key",
    "connections": "key",
    "transit_graph": "key",
}

TRIPS = _schema(
    ("vehicle_id", S), ("direction_tag", S), ("lat", D), ("lon", D), ("read_time", T), ("trip_id", T)
)
STOP_TIMES = _schema(
    ("vehicle_id", S), ("direction_tag", S), ("trip_id", T), ("stop_tag", S), ("stop_order", I), ("lat", D),
    ("lon", D), ("read_time", T),
)
