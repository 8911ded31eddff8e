"""Ready-made queries over one folder of tables, with the pipeline's standard arguments.

Each function takes a session and the folder holding the tables (``<name>.parquet``)
and returns a DataFrame. Jobs that maintain a table write it under a fresh run folder
of the warehouse (see ``transitflow.session``) and return the table as written, so the
source folder is never modified.

Standard arguments: the served agency is the lowest-id row of ``agencies``; reports
use the as-of date 2026-03-15, a 10-day retention and activity window, route
``9``, direction ``9_0_9``, a 250 m walking distance, and service days 2026-03-01 to
2026-03-15.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow import schemas
from transitflow.functions.tags import stop_node
from transitflow.operators import (arrivals, forecast, lookups, network, parsing, reports, store, travel_times,
                                   trips)
from transitflow.plans import jobs, nightly
from transitflow.session import checkpoint_dir, new_run_dir
from transitflow.sources.feed import landing_feed, landing_glob, read_feed
from transitflow.sources.tables import load_table, table_path

log = logging.getLogger(__name__)

AS_OF = dt.date(2026, 3, 15)
REPORT_DAY = dt.date(2026, 3, 14)
RETENTION_DAYS = 10
ACTIVE_DAYS = 7
ROUTE_TAG = "9"
DIRECTION_TAG = "9_0_9"
WALK_METRES = 250.0
FIRST_SERVICE_DAY = dt.date(2026, 3, 1)
LAST_SERVICE_DAY = dt.date(2026, 3, 15)
FIRST_FORECAST_DAY = dt.date(2026, 3, 12)
TRIP_LEFT = dt.datetime(2026, 3, 14)
TRIP_RIGHT = dt.datetime(2026, 3, 15)
OFFSET_HOURS = 3


def _wall_clock(spark: SparkSession) -> None:
    """Run time arithmetic in UTC.

    Times are naive wall-clock values; Spark's second-level differences and additions
    pass through the session time zone, which in a zone with daylight saving would add
    or drop an hour across the switch. UTC has none.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    _wall_clock(spark)
    return load_table(spark, root, name)


def agency(spark: SparkSession, root: str) -> str:
    """Tag of the served agency: the lowest-id row of ``agencies``."""
    return lookups.first_agency_tag(_t(spark, root, "agencies"))


def _save(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's table under a fresh run folder and return it as stored, with the job's column types."""
    path = os.path.join(new_run_dir(spark, name), name)
    store.write_table(df, path, partition_by, reads_target=False)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# --- sources and parsers --------------------------------------------------------------

def read_feed_query(spark, root):
    """Archived per-route vehicle-list responses from both landing tables, bodies untouched."""
    return read_feed(spark, root, "vehicleLocations")


def parse_vehicle_locations_query(spark, root):
    """Typed readings of every location poll of the served agency, one per vehicle object, repeats kept."""
    return parsing.parse_vehicle_locations(landing_feed(spark, root, "location_feed"), agency(spark, root))


def dedupe_readings_query(spark, root):
    """One reading per vehicle and minute over all location polls: the latest poll wins."""
    a = agency(spark, root)
    reports_ = parsing.vehicle_reports(landing_feed(spark, root, "location_feed"), a)
    return parsing.dedupe_readings(parsing.readings_from_reports(reports_, a))


def parse_route_list_query(spark, root):
    """Route rows (null bounds) of the route-list responses."""
    return parsing.parse_route_list(landing_feed(spark, root, "network_feed"), agency(spark, root)).drop("pos")


def parse_route_bounds_query(spark, root):
    """One route row per configuration response: title and bounding box."""
    return parsing.parse_route_bounds(landing_feed(spark, root, "network_feed"), agency(spark, root))


def parse_directions_query(spark, root):
    """Direction rows of the configuration responses."""
    return parsing.parse_directions(landing_feed(spark, root, "network_feed"), agency(spark, root)).drop("dpos")


def parse_stops_query(spark, root):
    """Stop rows of the configuration responses, one per stop per direction, numbered along it."""
    return parsing.parse_stops(landing_feed(spark, root, "network_feed"), agency(spark, root))


def parse_schedules_query(spark, root):
    """Timetable rows of the schedule responses, keyed by route, class and position in the response."""
    return parsing.parse_schedules(landing_feed(spark, root, "network_feed"), agency(spark, root))


def quarantine_bad_responses_query(spark, root):
    """Archived responses that cannot be used (unreadable, error, empty), written to their own table."""
    feed = read_feed(spark, root)
    return _save(spark, parsing.quarantine(feed), "quarantined_responses")


def normalize_nulls_query(spark, root):
    """Stored readings with earlier imports' 'None' / 'nan' markers and NaN turned into nulls."""
    from transitflow.operators.cleaning import normalize_nulls

    return normalize_nulls(_t(spark, root, "vehicle_locations"))


# --- table-building jobs ------------------------------------------------------------------

def refresh_routes_query(spark, root):
    """The routes table after applying the archived route lists and configurations."""
    out = jobs.refresh_routes(_t(spark, root, "routes"), landing_feed(spark, root, "network_feed"), agency(spark, root))
    return _save(spark, out, "routes")


def update_route_bounds_query(spark, root):
    """The routes table with titles and boxes of known routes updated from configurations."""
    out = jobs.update_route_bounds(_t(spark, root, "routes"), landing_feed(spark, root, "network_feed"),
                                   agency(spark, root))
    return _save(spark, out, "routes")


def refresh_directions_query(spark, root):
    """The directions table after upserting the configurations' directions."""
    out = jobs.refresh_directions(_t(spark, root, "directions"), landing_feed(spark, root, "network_feed"),
                                  agency(spark, root))
    return _save(spark, out, "directions")


def refresh_stops_query(spark, root):
    """The stops table after upserting the configurations' stops (warns about configurations placing none)."""
    out, unplaced = jobs.refresh_stops(_t(spark, root, "stops"), landing_feed(spark, root, "network_feed"),
                                       agency(spark, root))
    bad = unplaced.count()
    if bad:
        log.warning("%d route configurations place none of their listed stops", bad)
    return _save(spark, out, "stops")


def refresh_schedules_query(spark, root):
    """A timetable table built from the schedules of known routes."""
    empty = spark.createDataFrame([], schemas.SCHEDULES)
    out = jobs.refresh_schedules(empty, landing_feed(spark, root, "network_feed"), _t(spark, root, "routes"),
                                 agency(spark, root))
    return _save(spark, out, "schedules")


def snapshot_active_vehicles_query(spark, root):
    """The vehicle roster updated from per-route vehicle lists."""
    out = jobs.snapshot_active_vehicles(_t(spark, root, "vehicles"), landing_feed(spark, root, "location_feed"),
                                        _t(spark, root, "routes"), agency(spark, root))
    return _save(spark, out, "vehicles")


def ingest_vehicle_locations_frame(spark, root):
    return jobs.ingest_vehicle_locations(
        _t(spark, root, "vehicle_locations"), landing_feed(spark, root, "location_feed"), _t(spark, root, "vehicles"),
        agency(spark, root), AS_OF, RETENTION_DAYS,
    )


def ingest_validation_locations_frame(spark, root):
    empty = spark.createDataFrame([], schemas.VEHICLE_LOCATIONS)
    cohort = lookups.known_vehicle_ids(_t(spark, root, "vehicles_validation"))
    return jobs.ingest_locations(empty, landing_feed(spark, root, "location_feed"), cohort, agency(spark, root))


def ingest_vehicle_locations_query(spark, root):
    """Stored readings after upserting the single-vehicle polls of vehicles active in the last 10 days."""
    out = store.with_read_date(ingest_vehicle_locations_frame(spark, root))
    return _save(spark, out, "vehicle_locations", ["read_date"]).drop("read_date")


def ingest_validation_locations_query(spark, root):
    """The validation cohort's readings, collected into their own table."""
    out = store.with_read_date(ingest_validation_locations_frame(spark, root))
    return _save(spark, out, "vehicle_locations_validation", ["read_date"]).drop("read_date")


def expire_old_locations_query(spark, root):
    """Stored readings after the 10-day retention at the as-of date."""
    kept = jobs.expire_old_locations(_t(spark, root, "vehicle_locations"), AS_OF, RETENTION_DAYS)
    return _save(spark, store.with_read_date(kept), "vehicle_locations", ["read_date"]).drop("read_date")


def build_connections_query(spark, root):
    """The connections table: ordered stop pairs within 250 m walking distance."""
    out = network.stop_connections(_t(spark, root, "stops"), agency(spark, root), WALK_METRES)
    return _save(spark, out, "connections")


def _graph(spark, root) -> DataFrame:
    a = agency(spark, root)
    stops = _t(spark, root, "stops")
    conns = network.stop_connections(stops, a, WALK_METRES)
    return network.transit_graph(stops, _t(spark, root, "directions"), conns, a)


def build_transit_graph_query(spark, root):
    """The transit-graph table: ride edges plus walking edges."""
    return _save(spark, _graph(spark, root), "transit_graph")


# --- lookups --------------------------------------------------------------------------------

def route_list_query(spark, root):
    """The served agency's route tags in display order."""
    return lookups.route_list(_t(spark, root, "routes"), agency(spark, root))


def stop_coords_query(spark, root):
    """Distinct stop coordinates numbered by latitude, longitude and tag."""
    return lookups.stop_coords(_t(spark, root, "stops"), agency(spark, root))


def direction_list_query(spark, root):
    """Distinct direction tags of the served agency."""
    return lookups.direction_list(_t(spark, root, "directions"), agency(spark, root))


def scope_to_agency_query(spark, root):
    """Readings of the served (lowest-id) agency."""
    return lookups.scope_to_agency(_t(spark, root, "vehicle_locations"), _t(spark, root, "agencies"))


def known_vehicle_ids_query(spark, root):
    """Distinct ids on the served agency's roster."""
    return lookups.known_vehicle_ids(_t(spark, root, "vehicles"), agency(spark, root))


def active_vehicle_ids_query(spark, root):
    """Roster ids seen within the week before the as-of date."""
    return lookups.active_vehicle_ids(_t(spark, root, "vehicles"), agency(spark, root), AS_OF, ACTIVE_DAYS)


def validation_vehicle_ids_query(spark, root):
    """Distinct ids of the validation cohort."""
    return lookups.known_vehicle_ids(_t(spark, root, "vehicles_validation"))


def stop_nodes_query(spark, root):
    """Each stop tag with its physical node."""
    return lookups.stop_nodes(_t(spark, root, "stops"))


def fleet_size_query(spark, root):
    """Number of distinct vehicles on the roster."""
    return lookups.fleet_size(_t(spark, root, "vehicles"))


# --- network views --------------------------------------------------------------------------

def stops_along_direction_query(spark, root):
    """Stops of direction 9_0_9 with route and direction details."""
    return network.stops_along_direction(_t(spark, root, "routes"), _t(spark, root, "directions"),
                                         _t(spark, root, "stops"), agency(spark, root), DIRECTION_TAG)


def list_direction_stops_query(spark, root):
    """Stops of direction 9_0_9 by left joins (a stopless direction keeps one row)."""
    return network.list_direction_stops(_t(spark, root, "routes"), _t(spark, root, "directions"),
                                        _t(spark, root, "stops"), DIRECTION_TAG)


def all_stops_query(spark, root):
    """Every direction with its stops, as loaded for stop-time estimates."""
    return network.all_stops(_t(spark, root, "directions"), _t(spark, root, "stops"))


def stop_pair_distances_query(spark, root):
    """Metres between consecutive stops of every direction."""
    return network.stop_pair_distances(_t(spark, root, "stops"), agency(spark, root))


def direction_edges_query(spark, root):
    """Ride edges between consecutive stops of each direction."""
    return network.direction_edges(_t(spark, root, "stops"), _t(spark, root, "directions"), agency(spark, root))


def transfer_clusters_query(spark, root):
    """Undirected components of the transit graph, computed run by run (see ``routing.transfer_clusters``);
    ``graph.connected_components`` is the general form over any edge table."""
    from transitflow.operators import routing

    a = agency(spark, root)
    stops = _t(spark, root, "stops")
    conns = network.stop_connections(stops, a, WALK_METRES)
    return routing.transfer_clusters(stops, _t(spark, root, "directions"), conns, a)


def reachable_nodes_query(spark, root):
    """Fewest graph edges from the first stop of direction 9_0_9 to every reachable node.

    Uses the network's structure (ride edges join consecutive stops of a direction), so
    the search rides whole directions per round; ``graph.reachable_nodes`` is the
    general breadth-first search over any edge table.
    """
    from transitflow.operators import routing

    a = agency(spark, root)
    stops = _t(spark, root, "stops")
    start = stops.filter((F.col("direction_tag") == DIRECTION_TAG) & (F.col("stop_along_direction") == 1)).select(
        stop_node(F.col("tag")).alias("node")
    )
    conns = network.stop_connections(stops, a, WALK_METRES)
    return routing.fewest_hops(stops, _t(spark, root, "directions"), conns, a, start)


# --- reports ---------------------------------------------------------------------------------

def busiest_routes_query(spark, root):
    """Routes ranked by readings over the last week."""
    return reports.busiest_routes(_t(spark, root, "routes"), _t(spark, root, "vehicle_locations"), AS_OF)


def direction_activity_by_weekday_query(spark, root):
    """Route 9's activity per direction and weekday over the last week."""
    return reports.direction_activity_by_weekday(
        _t(spark, root, "routes"), _t(spark, root, "directions"), _t(spark, root, "vehicle_locations"), ROUTE_TAG,
        AS_OF, 1,
    )


def reads_per_day_query(spark, root):
    """Daily vehicles and readings over the last month, with a running total."""
    return reports.reads_per_day(_t(spark, root, "vehicle_locations"), AS_OF)


def reads_per_hour_query(spark, root):
    """Hourly vehicles and readings on 2026-03-14, with a running total."""
    return reports.reads_per_hour(_t(spark, root, "vehicle_locations"), REPORT_DAY)


def missing_data_profile_query(spark, root):
    """Null counts per checked column of the stored readings."""
    return reports.missing_data_profile(_t(spark, root, "vehicle_locations"))


def warehouse_size_query(spark, root):
    """Stored megabytes of the folder's reading and network tables."""
    name = os.path.basename(os.path.normpath(root))
    tables = ["vehicle_locations", "routes", "directions", "stops", "vehicles"]
    return reports.warehouse_size(spark, {name: [table_path(root, t) for t in tables]})


def reading_gaps_query(spark, root):
    """Per vehicle and day: readings, gaps of 10 minutes or more, longest gap."""
    return reports.reading_gaps(_t(spark, root, "vehicle_locations"))


def duplicate_poll_share_query(spark, root):
    """Per fetch day: single-vehicle polls, readings parsed and distinct reading keys."""
    return reports.duplicate_poll_share(landing_feed(spark, root, "location_feed"), agency(spark, root))


def approx_vehicles_per_route_day_query(spark, root):
    """Per route and day: exact readings and a sketch estimate of distinct vehicles."""
    return reports.approx_vehicles_per_route_day(_t(spark, root, "vehicle_locations"))


def approx_speed_quantiles_query(spark, root):
    """Per route and hour of day: approximate median and 90th percentile speed."""
    return reports.approx_speed_quantiles(_t(spark, root, "vehicle_locations"))


# --- trips and stop times ------------------------------------------------------------------

def repair_direction_tags_query(spark, root):
    """Each reading with its direction tag repaired from its neighbours."""
    return trips.repair_direction_tags(_t(spark, root, "vehicle_locations"))


def segment_trips_query(spark, root):
    """Readings of the trips ending on 2026-03-14."""
    return trips.segment_trips(_t(spark, root, "vehicle_locations"), TRIP_LEFT, TRIP_RIGHT, OFFSET_HOURS)


def trips_incremental_query(spark, root):
    """Trips of every service day 2026-03-01..15, stored one partition per day."""
    path = os.path.join(new_run_dir(spark, "trips"), "trips")
    out = jobs.write_daily_trips(_t(spark, root, "vehicle_locations"), path, FIRST_SERVICE_DAY, LAST_SERVICE_DAY,
                                 OFFSET_HOURS)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


def trip_summary_query(spark, root):
    """Per stored trip: end, readings, directions covered, duration."""
    return trips.trip_summary(trips_incremental_query(spark, root))


def vehicle_service_hours_query(spark, root):
    """Per vehicle and service day: trips, seconds in trips, first start and last end."""
    return trips.vehicle_service_hours(trips.trip_summary(trips_incremental_query(spark, root)))


def trips_per_route_day_query(spark, root):
    """Trip legs and vehicles per route and service day."""
    return trips.trips_per_route_day(trips_incremental_query(spark, root), _t(spark, root, "directions"))


def predict_stop_times_query(spark, root):
    """Stop passing estimates of the trips ending on 2026-03-14."""
    t = trips.segment_trips(_t(spark, root, "vehicle_locations"), TRIP_LEFT, TRIP_RIGHT, OFFSET_HOURS)
    return arrivals.predict_stop_times(t, _t(spark, root, "stops"))


def all_days_stop_times(spark, root):
    """Stop passing estimates of every service day 2026-03-01..15, computed without storing them."""
    readings = _t(spark, root, "vehicle_locations")
    days = trips.trips_by_day(readings, FIRST_SERVICE_DAY, LAST_SERVICE_DAY, OFFSET_HOURS)
    return arrivals.predict_stop_times(days, _t(spark, root, "stops"), extra_keys=["service_date"])


def daily_stop_times_query(spark, root):
    """Stop passing estimates of every service day, stored one partition per day."""
    path = os.path.join(new_run_dir(spark, "stop_times"), "stop_times")
    out = jobs.write_daily_stop_times(_t(spark, root, "vehicle_locations"), _t(spark, root, "stops"), path,
                                      FIRST_SERVICE_DAY, LAST_SERVICE_DAY, OFFSET_HOURS)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)


# Reports on trips and stop times read the tables the daily jobs store, as a scheduled
# pipeline would, instead of recomputing the segmentation for every report.

def segment_travel_times_query(spark, root):
    """Seconds between consecutive stop estimates of every stored trip."""
    return arrivals.segment_travel_times(daily_stop_times_query(spark, root))


def stop_headways_query(spark, root):
    """Seconds between successive estimated passes at each stop, direction and day."""
    return arrivals.stop_headways(daily_stop_times_query(spark, root))


def approx_travel_time_quantiles_query(spark, root):
    """Approximate median and 90th percentile travel seconds per stop pair."""
    return arrivals.travel_time_quantiles(arrivals.segment_travel_times(daily_stop_times_query(spark, root)))


def travel_time_distributions_query(spark, root):
    """Observed travel times by hour in steps of 30 s, between stops and over whole directions, stored by service day."""
    path = os.path.join(new_run_dir(spark, "travel_times"), "travel_times")
    days = [FIRST_SERVICE_DAY + dt.timedelta(days=k) for k in range((LAST_SERVICE_DAY - FIRST_SERVICE_DAY).days + 1)]
    return jobs.write_travel_times(daily_stop_times_query(spark, root), path, days)


def network_slowdowns_query(spark, root):
    """Stretches between stops that took far longer than usual in one hour of a day."""
    return travel_times.network_slowdowns(daily_stop_times_query(spark, root))


def travel_time_densities_query(spark, root):
    """Smooth curves of the travel times over each whole direction, by hour of the day."""
    return travel_times.travel_time_densities(travel_times.direction_times(daily_stop_times_query(spark, root)))


def increasing_stop_times_query(spark, root):
    """Stop-time estimates changed as little as possible so that they never decrease along a trip."""
    return travel_times.increasing_stop_times(daily_stop_times_query(spark, root))


def vehicle_bunching_query(spark, root):
    """Where two vehicles of a direction followed each other closely over three or more stops."""
    return travel_times.vehicle_bunching(daily_stop_times_query(spark, root))


def forecast_travel_times_query(spark, root):
    """Forecast seconds to the next stop for trips from 2026-03-12 on, learned from the days before."""
    return forecast.forecast_travel_times(travel_times.stretch_times(daily_stop_times_query(spark, root)), FIRST_FORECAST_DAY)


# --- validation --------------------------------------------------------------------------------

def validation_agreement_query(spark, root):
    """Per validation vehicle: its readings, how many the main table has, how many match."""
    from transitflow.operators.quality import validation_agreement

    return validation_agreement(ingest_validation_locations_frame(spark, root), ingest_vehicle_locations_frame(spark, root))


# --- streaming ------------------------------------------------------------------------------

def stream_ingest_vehicle_locations_query(spark, root):
    """Streamed ingest of single-vehicle polls into the stored readings (runs to the end of the landed files)."""
    from transitflow.streaming import jobs as sj

    run = new_run_dir(spark, "stream_ingest_vehicle_locations")
    target = os.path.join(run, "vehicle_locations")
    a = agency(spark, root)
    sj.seed_readings(spark, _t(spark, root, "vehicle_locations"), target)
    roster = lookups.active_vehicle_ids(_t(spark, root, "vehicles"), a, AS_OF, RETENTION_DAYS)
    query = sj.stream_ingest_vehicle_locations(spark, landing_glob(root, "location_feed"), roster, a, target,
                                               os.path.join(run, "_stream"))
    query.awaitTermination()
    return spark.read.parquet(target).select(*parsing.READING_COLUMNS)


def stream_active_vehicles_query(spark, root):
    """Streamed roster updates from per-route vehicle lists."""
    from transitflow.streaming import jobs as sj
    from transitflow.streaming.tables import read_or_empty

    run = new_run_dir(spark, "stream_active_vehicles")
    target = os.path.join(run, "vehicles")
    a = agency(spark, root)
    sj.seed_roster(spark, _t(spark, root, "vehicles"), target)
    query = sj.stream_active_vehicles(spark, landing_glob(root, "location_feed"), _t(spark, root, "routes"), a, target,
                                      os.path.join(run, "_stream"))
    query.awaitTermination()
    return read_or_empty(spark, target, sj.ROSTER_STATE).select("id", "last_seen_active", "agency_tag")


def stream_reads_per_hour_query(spark, root):
    """Streamed hourly vehicles and readings, repeat polls counted once."""
    from transitflow.streaming import jobs as sj

    run = new_run_dir(spark, "stream_reads_per_hour")
    results = os.path.join(run, "reads_per_hour")
    query = sj.stream_reads_per_hour(spark, landing_glob(root, "location_feed"), agency(spark, root),
                                     os.path.join(run, "hour_keys"), results, os.path.join(run, "_stream"))
    query.awaitTermination()
    return spark.read.schema(sj.HOUR_COUNTS).parquet(results).select("hour_start", "vehicles_seen", "reads_taken")


def stream_trip_segmentation_query(spark, root):
    """Streamed readings cut into trips hour by hour once each hour's padding has passed."""
    from transitflow.streaming import jobs as sj

    run = new_run_dir(spark, "stream_trip_segmentation")
    emitter = sj.TripEmitter(spark, run, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 15, 23), OFFSET_HOURS)
    query = sj.stream_trip_segmentation(spark, landing_glob(root, "vehicle_locations"), emitter,
                                        os.path.join(run, "_stream"))
    query.awaitTermination()
    emitter.flush()
    return spark.read.schema(sj.HOURLY_TRIPS).parquet(emitter.trips).select(*sj.HOURLY_TRIPS.fieldNames())


# --- user aggregation, anomalies, timetable -------------------------------------------------

def grouped_apply_query(spark, root):
    """A pandas profile per vehicle and day, run over whole groups and written to a sink."""
    import sys

    from pyspark import cloudpickle

    from transitflow.operators.grouped import VEHICLE_DAY_PROFILE, grouped_apply, vehicle_day_profile

    # Send the example aggregation to the Python workers by value, so they need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[vehicle_day_profile.__module__])
    rows = _t(spark, root, "vehicle_locations").select("id", "key", "read_time", "lat", "lon", "speed_kmhr", F.to_date("read_time").alias("date"))
    sink = os.path.join(new_run_dir(spark, "grouped_apply"), "vehicle_day_profile")
    return grouped_apply(rows, ["id", "date"], vehicle_day_profile, VEHICLE_DAY_PROFILE, sink, order_by=["read_time", "key"])


def reading_anomalies_query(spark, root):
    """Readings with impossible jumps, implausible speeds or positions far from their route."""
    from transitflow.operators.quality import reading_anomalies

    return reading_anomalies(_t(spark, root, "vehicle_locations"), _t(spark, root, "stops"))


def schedule_adherence_query(spark, root):
    """Every stored stop estimate against the nearest published time: deviation and status."""
    a = agency(spark, root)
    known = _t(spark, root, "routes").filter(F.col("agency_tag") == a).select(F.col("tag").alias("route_tag"))
    published = parsing.parse_schedules(landing_feed(spark, root, "network_feed"), a).join(known, "route_tag", "left_semi")
    timetable = arrivals.current_timetables(published, ["last_extracted", "response_id"])
    return arrivals.schedule_adherence(daily_stop_times_query(spark, root), timetable, _t(spark, root, "directions"))


def on_time_performance_query(spark, root):
    """Per route and service day: estimated stop passes against the timetable, early / on time / late."""
    return arrivals.on_time_performance(schedule_adherence_query(spark, root))


# --- whole runs ------------------------------------------------------------------------------

def rebuild_network_query(spark, root):
    """The transit graph after rebuilding every network table from archived responses."""
    tables = {name: _t(spark, root, name) for name in ("routes", "directions", "stops")}
    tables["schedules"] = spark.createDataFrame([], schemas.SCHEDULES)
    run = new_run_dir(spark, "network")
    return jobs.rebuild_network(tables, landing_feed(spark, root, "network_feed"), agency(spark, root), run, WALK_METRES)["transit_graph"]


def nightly_update_query(spark, root):
    """Travel-time distributions after taking in the archived polls and redoing the days they touch."""
    run = nightly.Warehouse(spark, new_run_dir(spark, "nightly"), _t(spark, root, "stops"), FIRST_SERVICE_DAY, LAST_SERVICE_DAY)
    run.start(_t(spark, root, "vehicle_locations"))
    a = agency(spark, root)
    roster = lookups.active_vehicle_ids(_t(spark, root, "vehicles"), a, AS_OF, RETENTION_DAYS)
    run.update(jobs.roster_readings(landing_feed(spark, root, "location_feed"), roster, a), AS_OF, RETENTION_DAYS)
    return run.distributions()
