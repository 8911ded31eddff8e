"""Table-building jobs: what the scheduled pipeline runs.

Each job is a pure function from the stored table(s) and the archived feed to the new
table. Responses apply in (fetched_at, response_id) order with the last applied winning,
which is the same as keeping, per key, the row of the greatest (fetched_at,
response_id, position) -- one partial aggregation instead of a sequential replay. Reruns
over the same archive therefore give the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.operators.lookups import active_vehicle_ids
from transitflow.operators.parsing import (
    DIRECTION_COLUMNS,
    READING_COLUMNS,
    ROUTE_COLUMNS,
    SCHEDULE_COLUMNS,
    STOP_COLUMNS,
    dedupe_readings,
    parse_directions,
    parse_route_bounds,
    parse_route_list,
    parse_schedules,
    parse_stops,
    readings_from_reports,
    unplaced_configurations,
    vehicle_reports,
)
from transitflow.operators.store import apply_retention, dedupe_by_key, reading_day, update_existing, upsert, write_intervals, write_table

BOUND_COLUMNS = ["title", "latmin", "latmax", "lonmin", "lonmax"]


def update_route_bounds(routes: DataFrame, feed: DataFrame, agency_tag: str, columns: list[str] = BOUND_COLUMNS) -> DataFrame:
    """Overwrite titles and bounding boxes of known routes from their latest configuration; never insert."""
    bounds = parse_route_bounds(feed, agency_tag)
    return update_existing(dedupe_by_key(routes, "tag"), bounds, "tag", columns, ["fetched_at", "response_id"])


def refresh_routes(routes: DataFrame, feed: DataFrame, agency_tag: str) -> DataFrame:
    """Upsert the route lists (null bounds), then update titles and bounds from configurations."""
    listed = parse_route_list(feed, agency_tag)
    target = upsert(dedupe_by_key(routes, "tag"), listed, "tag", ["fetched_at", "response_id", "pos"])
    return update_route_bounds(target.select(*ROUTE_COLUMNS), feed, agency_tag, [*BOUND_COLUMNS, "agency_tag"])


def refresh_directions(directions: DataFrame, feed: DataFrame, agency_tag: str) -> DataFrame:
    parsed = parse_directions(feed, agency_tag)
    return upsert(dedupe_by_key(directions, "tag"), parsed, "tag", ["fetched_at", "response_id", "dpos"]).select(
        *DIRECTION_COLUMNS
    )


def refresh_stops(stops: DataFrame, feed: DataFrame, agency_tag: str) -> tuple[DataFrame, DataFrame]:
    """Upsert parsed stop rows by key; a tag placed twice keeps its later position.

    Also returns the configurations that place none of their listed stops, which the
    caller reports (the feed promises every configuration places at least one).
    """
    parsed = parse_stops(feed, agency_tag)
    out = upsert(dedupe_by_key(stops, "key"), parsed, "key", ["fetched_at", "response_id", "stop_along_direction"])
    return out.select(*STOP_COLUMNS), unplaced_configurations(feed, agency_tag)


def refresh_schedules(schedules: DataFrame, feed: DataFrame, routes: DataFrame, agency_tag: str) -> DataFrame:
    """Upsert timetable rows of the agency's known routes, stamped with their fetch time.

    Keys are positional, so rows beyond a shorter later timetable remain.
    """
    known = routes.filter(F.col("agency_tag") == F.lit(agency_tag)).select(F.col("tag").alias("route_tag")).distinct()
    parsed = parse_schedules(feed, agency_tag).join(known, "route_tag", "left_semi")
    return upsert(schedules, parsed, "key", ["last_extracted", "response_id"]).select(*SCHEDULE_COLUMNS)


def snapshot_active_vehicles(vehicles: DataFrame, feed: DataFrame, routes: DataFrame, agency_tag: str) -> DataFrame:
    """Upsert the roster from per-route vehicle lists of the agency's routes.

    Per vehicle the object of the latest poll wins (then larger response_id, later
    position), even when it reports an older time.
    """
    route_tags = routes.filter(F.col("agency_tag") == F.lit(agency_tag)).select(F.col("tag").alias("route_tag")).distinct()
    polls = feed.join(route_tags, "route_tag", "left_semi")
    readings = readings_from_reports(vehicle_reports(polls, agency_tag, ("vehicleLocations",)), agency_tag)
    seen = readings.select(
        "id", F.col("read_time").alias("last_seen_active"), "agency_tag", "fetched_at", "response_id", "pos"
    )
    return upsert(dedupe_by_key(vehicles, "id"), seen, "id", ["fetched_at", "response_id", "pos"]).select(
        "id", "last_seen_active", "agency_tag"
    )


def roster_readings(feed: DataFrame, roster_ids: DataFrame, agency_tag: str,
                    endpoints=("vehicleLocation",)) -> DataFrame:
    """Parsed readings of the roster's vehicles, still carrying fetch order columns."""
    readings = readings_from_reports(vehicle_reports(feed, agency_tag, endpoints), agency_tag)
    return readings.join(roster_ids.select("id").distinct(), "id", "left_semi")


def ingest_locations(target: DataFrame, feed: DataFrame, roster_ids: DataFrame, agency_tag: str,
                     endpoints=("vehicleLocation",)) -> DataFrame:
    """Upsert the roster's readings into ``target`` by key; the latest poll of a key wins.

    A key holds its reading's minute, so a batch can only change the days its keys
    name (``store.reading_day``). Only those days of the target take part in the key de-duplication and
    anti-join (a semi-join on the day, which prunes ``read_date`` partitions of a
    partitioned table); every other day passes through untouched, without a shuffle.
    """
    batch = dedupe_readings(roster_readings(feed, roster_ids, agency_tag, endpoints))
    days = batch.select(reading_day().alias("_day")).distinct()
    # One row per calendar day present in the batch: a small, bounded broadcast.
    days = F.broadcast(days)
    dated = target.withColumn("_day", reading_day())
    hot = dated.join(days, "_day", "left_semi").drop("_day")
    cold = dated.join(days, "_day", "left_anti").drop("_day")
    merged = upsert(dedupe_by_key(hot, "key"), batch, "key").select(*READING_COLUMNS)
    return merged.unionByName(cold.select(*READING_COLUMNS))


def ingest_vehicle_locations(locations: DataFrame, feed: DataFrame, vehicles: DataFrame, agency_tag: str,
                             as_of: dt.date, active_days: int = 10) -> DataFrame:
    roster = active_vehicle_ids(vehicles, agency_tag, as_of, active_days)
    return ingest_locations(locations, feed, roster, agency_tag)


def expire_old_locations(locations: DataFrame, as_of: dt.date, keep_num_days: int = 10) -> DataFrame:
    return apply_retention(locations, as_of, keep_num_days)


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def write_daily_trips(locations: DataFrame, path: str, first_day: dt.date, last_day: dt.date,
                      offset_hours: float = 3) -> DataFrame:
    """Segment the service days ``first_day``..``last_day`` and replace just their partitions at ``path``.

    ``locations`` must not be read from ``path``.

    Each day is its own padded interval, so rerunning one day (for example after late
    readings arrived) rewrites only that ``service_date`` partition.
    """
    from transitflow.operators.trips import trips_by_day

    out = trips_by_day(locations, first_day, last_day, offset_hours)
    write_intervals(out, path, "service_date", _days(first_day, last_day))
    return out


def write_daily_stop_times(locations: DataFrame, stops: DataFrame, path: str, first_day: dt.date, last_day: dt.date,
                           offset_hours: float = 3) -> DataFrame:
    """Stop-time estimates of the trips of ``first_day``..``last_day``, replacing just those days' partitions."""
    from transitflow.operators.arrivals import predict_stop_times
    from transitflow.operators.trips import trips_by_day

    out = predict_stop_times(trips_by_day(locations, first_day, last_day, offset_hours), stops, extra_keys=["service_date"])
    write_intervals(out, path, "service_date", _days(first_day, last_day))
    return out


def write_travel_times(stop_times: DataFrame, path: str, days: list[dt.date]) -> DataFrame:
    """Add the travel-time distributions of service days ``days`` to the table at ``path``; other days' files stay untouched.

    ``stop_times`` may hold more days. A day that is already there is replaced, so days can be
    added in any order, or twice. Returns the distribution over all days of the table.
    """
    from transitflow.operators.travel_times import all_days, daily_distributions

    out = daily_distributions(stop_times.filter(F.col("service_date").isin(days)))
    write_intervals(out, path, "service_date", days)
    return all_days(stop_times.sparkSession.read.schema(out.schema).parquet(path))


def refresh_network(tables: dict[str, DataFrame], feed: DataFrame, agency_tag: str) -> dict[str, DataFrame]:
    """All network tables refreshed from one archive of network responses.

    ``tables`` holds the stored ``routes``, ``directions``, ``stops`` and ``schedules``.
    Route lists are upserted, route configurations update titles and bounds and upsert
    directions and stops, and timetables of the (refreshed) known routes are upserted.
    Nothing is deleted. The caller writes each returned table.
    """
    routes = refresh_routes(tables["routes"], feed, agency_tag)
    stops, _ = refresh_stops(tables["stops"], feed, agency_tag)
    return {
        "routes": routes,
        "directions": refresh_directions(tables["directions"], feed, agency_tag),
        "stops": stops,
        "schedules": refresh_schedules(tables["schedules"], feed, routes, agency_tag),
    }


def rebuild_network(tables: dict[str, DataFrame], feed: DataFrame, agency_tag: str, folder: str, walk_metres: float) -> dict[str, DataFrame]:
    """Refresh the network tables, then rebuild connections and the transit graph from them; all are written under ``folder``.

    ``folder`` must not be where ``tables`` are read from. Returns the tables as written.
    """
    from transitflow.operators import network

    spark = feed.sparkSession

    def stored(name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{folder}/{name}", reads_target=False)
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    routes = stored("routes", refresh_routes(tables["routes"], feed, agency_tag))
    out = {
        "routes": routes,
        "directions": stored("directions", refresh_directions(tables["directions"], feed, agency_tag)),
        "stops": stored("stops", refresh_stops(tables["stops"], feed, agency_tag)[0]),
        "schedules": stored("schedules", refresh_schedules(tables["schedules"], feed, routes, agency_tag)),
    }
    out["connections"] = stored("connections", network.stop_connections(out["stops"], agency_tag, walk_metres))
    out["transit_graph"] = stored("transit_graph", network.transit_graph(out["stops"], out["directions"], out["connections"], agency_tag))
    return out
