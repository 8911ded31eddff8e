"""Network views, stop connections and the transit graph.

Dimension tables (routes, directions, stops) are bounded by the size of the network,
not by time; joins among them are left to Catalyst, which broadcasts them by their
measured size. The one join that is not an equi-join -- stop pairs within walking
distance -- is turned into one: points are binned into a grid of cubes that are at least
the walking distance wide, each stop is matched against the block of 27 cubes around
it, and the exact haversine distance filters the candidates. Every pair meets once, so
no de-duplication is needed, and nothing plans as a nested loop.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.functions.geo import EARTH_RADIUS_KM, haversine_m
from transitflow.functions.tags import stop_node
from transitflow.operators.parsing import latest_per_key

# Metres per degree of latitude on the sphere of the distance formula.
METRES_PER_DEGREE = 2 * math.pi * EARTH_RADIUS_KM * 1000.0 / 360.0


def stops_along_direction(routes: DataFrame, directions: DataFrame, stops: DataFrame, agency_tag: str,
                          direction_tag: str) -> DataFrame:
    """Stops of one direction with route and direction details (inner joins), in stop order."""
    r = routes.filter(F.col("agency_tag") == F.lit(agency_tag)).select(
        F.col("tag").alias("route_tag"), F.col("title").alias("route")
    )
    d = directions.filter(F.col("tag") == F.lit(direction_tag)).select(
        F.col("tag").alias("direction_tag"), F.col("title").alias("direction"), F.col("name").alias("heading"),
        F.col("route_tag").alias("_route"),
    )
    s = stops.filter(F.col("direction_tag") == F.lit(direction_tag)).select(
        F.col("direction_tag").alias("_dir"), F.col("title").alias("stop"), F.col("tag").alias("stop_tag"),
        F.col("lat").alias("stop_lat"), F.col("lon").alias("stop_long"),
        F.col("stop_along_direction").alias("stop_number"),
    )
    rd = r.join(d, r["route_tag"] == d["_route"])
    out = rd.join(s, rd["direction_tag"] == s["_dir"])
    return out.select(
        "route", "route_tag", "direction", "direction_tag", "heading", "stop", "stop_tag", "stop_lat", "stop_long",
        "stop_number",
    ).orderBy("stop_number")


def list_direction_stops(routes: DataFrame, directions: DataFrame, stops: DataFrame, direction_tag: str) -> DataFrame:
    """Stops of one direction by left joins on route and direction; a stopless direction keeps one row."""
    r = routes.select(F.col("tag").alias("route_tag"), F.col("title").alias("route_title"))
    d = directions.filter(F.col("tag") == F.lit(direction_tag)).select(
        F.col("tag").alias("direction_tag"), F.col("title").alias("direction_title"), F.col("name").alias("heading"),
        F.col("route_tag").alias("_route"),
    )
    s = stops.filter(F.col("direction_tag") == F.lit(direction_tag)).select(
        F.col("route_tag").alias("_s_route"), F.col("direction_tag").alias("_s_dir"),
        F.col("tag").alias("stop_tag"), F.col("lat").alias("stop_lat"), F.col("lon").alias("stop_lon"),
        F.col("title").alias("stop_title"), F.col("stop_along_direction").alias("stop_order"),
    )
    rd = r.join(d, r["route_tag"] == d["_route"], "inner")
    out = rd.join(s, (s["_s_route"] == rd["route_tag"]) & (s["_s_dir"] == rd["direction_tag"]), "left")
    return out.select(
        "route_tag", "route_title", "direction_tag", "direction_title", "heading", "stop_tag", "stop_lat", "stop_lon",
        "stop_title", "stop_order",
    ).orderBy("stop_order")


def all_stops(directions: DataFrame, stops: DataFrame) -> DataFrame:
    """Every direction with its stops and positions; a stopless direction keeps one row."""
    d = directions.select(F.col("tag").alias("direction_tag"))
    s = stops.select(
        F.col("direction_tag").alias("_dir"), F.col("tag").alias("stop_tag"), "lat", "lon",
        F.col("stop_along_direction").alias("stop_order"),
    )
    out = d.join(s, d["direction_tag"] == s["_dir"], "left")
    return out.select("direction_tag", "stop_tag", "lat", "lon", "stop_order").orderBy("direction_tag", "stop_order")


def _consecutive(stops: DataFrame) -> DataFrame:
    """Pairs of stop rows at positions n and n + 1 of the same direction (every combination)."""
    a = stops.select(
        "direction_tag", F.col("tag").alias("stop_tag1"), F.col("stop_along_direction").alias("stop_order"),
        F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
    )
    b = stops.select(
        "direction_tag", F.col("tag").alias("stop_tag2"), (F.col("stop_along_direction") - 1).alias("stop_order"),
        F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
    )
    return a.join(b, ["direction_tag", "stop_order"])


def stop_pair_distances(stops: DataFrame, agency_tag: str) -> DataFrame:
    """Haversine metres between consecutive stops of every direction; no pair crosses a numbering gap."""
    own = stops.filter((F.col("agency_tag") == F.lit(agency_tag)) & F.col("direction_tag").isNotNull())
    pairs = _consecutive(own)
    return pairs.select(
        "direction_tag", "stop_tag1", "stop_tag2", F.col("stop_order").cast("int"),
        haversine_m(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("distance_meters"),
    )


def pair_distances(pairs: DataFrame, lat1: str = "lat1", lon1: str = "lon1", lat2: str = "lat2",
                   lon2: str = "lon2", name: str = "distance_meters") -> DataFrame:
    """Add the haversine distance in metres between two points of each row (0 for equal points)."""
    return pairs.withColumn(name, haversine_m(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2)))


def _cell(lat: Column, lon: Column, max_meters: float) -> list[Column]:
    """The cube (x, y, z) around a point of the globe, in a grid of cubes just wider than ``max_meters``.

    Two points at most ``max_meters`` apart lie in the same cube or in neighbouring ones, also
    near the poles and across the date line.
    """
    size = max(max_meters * 1.01, 10.0)
    radius = EARTH_RADIUS_KM * 1000.0
    phi, theta = F.radians(lat), F.radians(lon)
    axes = {"x": F.cos(phi) * F.cos(theta), "y": F.cos(phi) * F.sin(theta), "z": F.sin(phi)}
    return [F.floor(at * F.lit(radius / size)).cast("long").alias(name) for name, at in axes.items()]


def stop_connections(stops: DataFrame, agency_tag: str, max_meters: float) -> DataFrame:
    """Every ordered pair of different stop tags at most ``max_meters`` apart, in both orders.

    A tag with several coordinates uses its lowest (lat, lon). Tags compare exactly, so
    '1000' and '1000_ar' are different tags and connect.
    """
    own = stops.filter(
        (F.col("agency_tag") == F.lit(agency_tag)) & F.col("tag").isNotNull() & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    )
    points = own.groupBy("tag").agg(F.min(F.struct("lat", "lon")).alias("p")).select(
        "tag", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon")
    )
    cells = points.select("tag", "lat", "lon", *_cell(F.col("lat"), F.col("lon"), max_meters))
    steps = F.array(*[F.struct(*[F.lit(d).alias(f"d{axis}") for axis, d in zip("xyz", move)]) for move in product((-1, 0, 1), repeat=3)])
    probe = cells.withColumn("o", F.explode(steps)).select(
        F.col("tag").alias("stop1"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"),
        *[(F.col(axis) + F.col(f"o.d{axis}")).alias(axis) for axis in "xyz"],
    )
    build = cells.select(F.col("tag").alias("stop2"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "x", "y", "z")
    pairs = probe.join(build, ["x", "y", "z"]).filter(F.col("stop1") != F.col("stop2"))
    measured = pairs.withColumn(
        "distance_meters", haversine_m(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    ).filter(F.col("distance_meters") <= F.lit(float(max_meters)))
    return measured.select(
        F.concat(F.col("stop1"), F.lit("_"), F.col("stop2")).alias("key"),
        "stop1", "lat1", "lon1", "stop2", "lat2", "lon2", "distance_meters",
    )


def direction_edges(stops: DataFrame, directions: DataFrame, agency_tag: str) -> DataFrame:
    """Ride edges: each stop to the next stop of the same direction, one row per key."""
    own = stops.filter(F.col("agency_tag") == F.lit(agency_tag))
    known = directions.filter(F.col("tag").isNotNull()).select(F.col("tag").alias("direction_tag")).distinct()
    own = own.join(known, "direction_tag", "left_semi")
    pairs = _consecutive(own)
    edges = pairs.select(
        F.concat(F.col("stop_tag1"), F.lit("_"), F.col("stop_tag2"), F.lit("_"), F.col("direction_tag")).alias("key"),
        "stop_tag1", "stop_tag2",
        stop_node(F.col("stop_tag1")).alias("node1"), stop_node(F.col("stop_tag2")).alias("node2"),
        "direction_tag", F.lit(None).cast("boolean").alias("is_connection"),
    )
    # A stop without a tag cannot name an edge, and the key is the table's primary key.
    return edges.filter(F.col("key").isNotNull()).dropDuplicates(["key"])


def walking_edges(connections: DataFrame) -> DataFrame:
    return connections.select(
        "key", F.col("stop1").alias("stop_tag1"), F.col("stop2").alias("stop_tag2"),
        stop_node(F.col("stop1")).alias("node1"), stop_node(F.col("stop2")).alias("node2"),
        F.lit(None).cast("string").alias("direction_tag"), F.lit(True).alias("is_connection"),
    )


def transit_graph(stops: DataFrame, directions: DataFrame, connections: DataFrame, agency_tag: str) -> DataFrame:
    """Ride edges plus one walking edge per connection; one row per key (a ride edge wins a clash)."""
    ride = direction_edges(stops, directions, agency_tag).withColumn("_walk", F.lit(0))
    walk = walking_edges(connections).withColumn("_walk", F.lit(1))
    both = ride.unionByName(walk).withColumn("_rank", -F.col("_walk"))
    cols = ["key", "stop_tag1", "stop_tag2", "node1", "node2", "direction_tag", "is_connection"]
    return latest_per_key(both, "key", ["_rank", "stop_tag1", "stop_tag2"], cols)
