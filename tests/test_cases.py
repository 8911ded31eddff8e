"""Hand-worked cases for the trip rules, stop-time estimates, keyed store and feed payloads."""

import contextlib
import datetime as dt
import io
import json

import pytest
from pyspark.sql import functions as F

from transitflow import schemas
from transitflow.operators import arrivals, lookups, network, parsing, store, trips

T0 = dt.datetime(2024, 1, 30, 10, 0)
LEFT, RIGHT = dt.datetime(2024, 1, 30, 10), dt.datetime(2024, 1, 30, 11)


def readings(spark, tags, times=None, vid="v1"):
    times = times or [T0 + dt.timedelta(minutes=i) for i in range(len(tags))]
    rows = [
        (None, None, None, None, 43.65 + i * 1e-4, -79.4, vid, tag, "a", t, f"{vid}_{t:%Y-%m-%d %H:%M}")
        for i, (tag, t) in enumerate(zip(tags, times))
    ]
    return spark.createDataFrame(rows, schemas.VEHICLE_LOCATIONS)


def trips_of(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["trip_id"], []).append(r["direction_tag"])
    return {k.strftime("%H:%M:%S"): len(v) for k, v in out.items()}


def segment(spark, tags, times=None):
    return trips.segment_trips(readings(spark, tags, times), LEFT, RIGHT, 3)


def at(h, m, s=0):
    return dt.datetime(2024, 1, 30, h, m, s)


@pytest.mark.parametrize("tags,repaired", [
    (["A", "A", "B", "A", "A"], ["A"] * 5),
    (["A", "A", None, "A", "A"], ["A"] * 5),
    (["A", "A", None, None, "A", None, None], ["A", "A", None, None, None, None, None]),
    (["A", None, None, "A", "A"], ["A", None, None, "A", "A"]),
    (["A", "B", "A", "B"], ["A", "A", "B", "B"]),
])
def test_repair_cases(spark, tags, repaired):
    out = trips.repair_direction_tags(readings(spark, tags)).orderBy("read_time").collect()
    assert [r["repaired_tag"] for r in out] == repaired


def test_t1_flip(spark):
    assert trips_of(segment(spark, ["A", "A", "B", "A", "A"])) == {"10:00:00": 5}


def test_t3_erased_island(spark):
    assert trips_of(segment(spark, ["A", "A", None, None, "A", None, None])) == {"10:00:00": 2}


def test_t4_first_never_repaired(spark):
    assert trips_of(segment(spark, ["A", None, None, "A", "A"])) == {"10:00:00": 3}


def test_t5_gap_of_600_splits(spark):
    times = [at(10, 0, 0), at(10, 9, 59), at(10, 19, 59), at(10, 20, 59)]
    assert trips_of(segment(spark, ["A"] * 4, times)) == {"10:00:00": 2, "10:19:59": 2}


def test_t6_quick_return_stays_in_trip(spark):
    assert trips_of(segment(spark, ["A", "A", "B", "B", "A", "A"])) == {"10:00:00": 2, "10:02:00": 4}


def test_t7_one_pass(spark):
    assert trips_of(segment(spark, ["A", "B", "A", "B"])) == {"10:00:00": 2, "10:02:00": 2}


def test_t8_single_reading(spark):
    assert trips_of(segment(spark, ["A"])) == {}


def test_t9_the_end_decides(spark):
    times = [at(9, 55), at(10, 3), at(10, 55), at(11, 0)]
    assert trips_of(segment(spark, ["A"] * 4, times)) == {"09:55:00": 2}


def test_split_intervals_equal_one_pass(spark):
    tags = (["A"] * 30 + [None] + ["B"] * 30) * 4
    times = [dt.datetime(2024, 1, 30, 6) + dt.timedelta(minutes=3 * i) for i in range(len(tags))]
    df = readings(spark, tags, times)
    days = trips.segment_trips_by_interval(df, dt.datetime(2024, 1, 30, 6), dt.datetime(2024, 1, 30, 17),
                                           dt.timedelta(hours=1), 3)
    separate = None
    for h in range(6, 18):
        left = dt.datetime(2024, 1, 30, h)
        part = trips.segment_trips(df, left, left + dt.timedelta(hours=1), 3).withColumn("interval_start", F.lit(left))
        separate = part if separate is None else separate.unionByName(part)
    cols = days.columns
    assert sorted(map(tuple, days.select(cols).collect())) == sorted(map(tuple, separate.select(cols).collect()))


def stop_time_case(spark, stop_lons, n=4):
    lons = [-79.000, -79.001, -79.003, -79.010][:n]
    rows = [("v1", "D", 43.6, lon, T0 + dt.timedelta(seconds=60 * i), T0) for i, lon in enumerate(lons)]
    t = spark.createDataFrame(rows, schemas.TRIPS)
    stops = spark.createDataFrame(
        [(f"s{i}", None, 43.6, lon, "r", "D", i + 1, f"s{i}_D", "a") for i, lon in enumerate(stop_lons)], schemas.STOPS
    )
    return {r["stop_tag"]: (r["read_time"] - T0).total_seconds()
            for r in arrivals.predict_stop_times(t, stops).collect()}


def test_k1_to_k3(spark):
    got = stop_time_case(spark, [-79.002, -79.001, -79.020])
    assert got == {"s0": 72, "s1": 60, "s2": 133}


def test_k4_short_trip(spark):
    assert stop_time_case(spark, [-79.002], n=2) == {}


def test_k5_stopless_direction(spark):
    rows = [("v1", "D", 43.6, -79.0 - i * 1e-3, T0 + dt.timedelta(minutes=i), T0) for i in range(4)]
    t = spark.createDataFrame(rows, schemas.TRIPS)
    stops = spark.createDataFrame([("s", None, 43.6, -79.0, "r", "OTHER", 1, "s_OTHER", "a")], schemas.STOPS)
    assert arrivals.predict_stop_times(t, stops).count() == 0


def test_upsert_and_update(spark):
    target = spark.createDataFrame([("k", 1, 2)], "key string, a int, b int")
    batch = spark.createDataFrame([("k", None, 3), ("new", 5, 6)], "key string, b int, c int")
    up = {r["key"]: tuple(r) for r in store.upsert(target, batch.select("key", "b"), "key").collect()}
    assert up == {"k": ("k", 1, None), "new": ("new", None, 5)}
    only = {r["key"]: tuple(r) for r in store.update_existing(target, batch, "key", ["b"]).collect()}
    assert only == {"k": ("k", 1, None)}


def test_retention_cut(spark):
    rows = [(dt.datetime(2024, 1, 21),), (dt.datetime(2024, 1, 20, 23, 59, 59),), (None,)]
    df = spark.createDataFrame(rows, "read_time timestamp_ntz")
    kept = [r[0] for r in store.apply_retention(df, dt.date(2024, 1, 30), 10).collect()]
    assert sorted(kept, key=lambda x: (x is None, x)) == [dt.datetime(2024, 1, 21), None]


FETCHED = dt.datetime(2024, 1, 30, 10, 1, 5)


def feed_rows(spark, bodies, endpoint="vehicleLocation", fetched=FETCHED):
    rows = [(i, endpoint, "a", None, "v1", fetched, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.LOCATION_FEED)


def vehicle(**overrides):
    v = {"id": "v1", "routeTag": "7", "dirTag": "7_0_7", "predictable": "true", "heading": "0", "speedKmHr": "22",
         "lat": "43.6505", "lon": "-79.4", "secsSinceReport": "20"}
    v.update(overrides)
    return {k: x for k, x in v.items() if x is not None}


def parse(spark, bodies, endpoint="vehicleLocation"):
    return parsing.parse_vehicle_locations(feed_rows(spark, bodies, endpoint), "a").collect()


def test_payload_basic(spark):
    (r,) = parse(spark, [json.dumps({"vehicle": vehicle()})])
    assert r["read_time"] == dt.datetime(2024, 1, 30, 10, 0, 45) and r["key"] == "v1_2024-01-30 10:00"
    assert (r["lat"], r["speed_kmhr"], r["predictable"]) == (43.6505, 22, True)


def test_payload_age_limits(spark):
    bodies = [json.dumps({"vehicle": vehicle(secsSinceReport="1799")}),
              json.dumps({"vehicle": vehicle(secsSinceReport="1800")}),
              json.dumps({"vehicle": [vehicle(secsSinceReport="1800")]})]
    assert len(parse(spark, bodies[:1])) == 1
    assert len(parse(spark, bodies[1:2])) == 0
    assert len(parse(spark, bodies[2:], "vehicleLocations")) == 1


def test_payload_odd_values(spark):
    # Made-up payloads: bare numbers, a text "false", a non-numeric speed and a missing direction.
    bodies = [json.dumps({"vehicle": {"id": 7, "lat": 43.6, "lon": -79.4, "secsSinceReport": 5, "predictable": "FALSE",
                                      "speedKmHr": "x"}})]
    (r,) = parse(spark, bodies)
    assert (r["id"], r["lat"], r["predictable"], r["speed_kmhr"], r["direction_tag"]) == ("7", 43.6, False, None, None)


def test_payload_unusable(spark):
    # Made-up broken bodies: no vehicle, truncated JSON, an error body, an empty object and null.
    bodies = ['{"lastTime": {"time": "1"}}', '{"vehicle": {"id": "v1", "secsSinceRep', '{"Error": {"content": "x"}}',
              "{}", None, json.dumps({"vehicle": vehicle(id=None)}), json.dumps({"vehicle": vehicle(secsSinceReport="x")})]
    assert parse(spark, bodies) == []
    reasons = [r["reason"] for r in parsing.quarantine(feed_rows(spark, bodies)).orderBy("response_id").collect()]
    assert reasons == ["empty", "unreadable", "error", "empty", "unreadable"]


def test_repeat_poll_collapses(spark):
    body1 = json.dumps({"vehicle": vehicle(secsSinceReport="20")})
    body2 = json.dumps({"vehicle": vehicle(secsSinceReport="80", speedKmHr="9")})
    f = feed_rows(spark, [body1]).unionByName(feed_rows(spark, [body2], fetched=FETCHED + dt.timedelta(minutes=1))
                                              .withColumn("response_id", F.lit(9).cast("long")))
    reps = parsing.readings_from_reports(parsing.vehicle_reports(f, "a"), "a")
    (r,) = parsing.dedupe_readings(reps).collect()
    assert r["speed_kmhr"] == 9


ROUTE_CONFIG = {"route": {"title": "7-Mill", "latMin": "43.650", "latMax": "43.653", "lonMin": "-79.4", "lonMax": "-79.4",
  "stop": [{"tag": "10", "title": "Mill", "lat": "43.650", "lon": "-79.4"},
           {"tag": "11", "title": "Oak", "lat": "43.651", "lon": "-79.4"},
           {"tag": "12", "title": "Quay", "lat": "43.653", "lon": "-79.4"},
           {"tag": "12_ar", "title": "Quay", "lat": "43.653", "lon": "-79.4"}],
  "direction": [
    {"tag": "7_0_7", "title": "To Quay", "name": "North", "branch": "7",
     "stop": [{"tag": "10"}, {"tag": "11"}, {"tag": "12_ar"}]},
    {"tag": "7_1_7", "title": "To Mill", "name": "South", "stop": [{"tag": "12"}, {"tag": "11"}, {"tag": "10"}]}]}}


def network_feed(spark, endpoint, body, route="7"):
    return spark.createDataFrame([(1, endpoint, "a", route, FETCHED, json.dumps(body))], schemas.NETWORK_FEED)


def test_route_config_network(spark):
    feed = network_feed(spark, "routeConfig", ROUTE_CONFIG)
    dirs = parsing.parse_directions(feed, "a").collect()
    assert sorted((d["tag"], d["branch"]) for d in dirs) == [("7_0_7", "7"), ("7_1_7", None)]
    stops = parsing.parse_stops(feed, "a").drop("response_id", "fetched_at")
    assert stops.count() == 6
    directions = parsing.parse_directions(feed, "a").select(*parsing.DIRECTION_COLUMNS)
    conns = network.stop_connections(stops, "a", 150)
    got = {r["key"]: round(r["distance_meters"], 3) for r in conns.collect()}
    assert got == {"10_11": 111.230, "11_10": 111.230, "12_12_ar": 0.0, "12_ar_12": 0.0}
    graph = network.transit_graph(stops, directions, conns, "a").collect()
    assert len(graph) == 8
    assert sum(1 for g in graph if g["node1"] == g["node2"]) == 2


def test_connections_near_a_pole_and_across_the_date_line(spark):
    places = [("p1", 89.9995, 10.0), ("p2", 89.9995, -170.0), ("d1", 10.0, 179.9995), ("d2", 10.0, -179.9995), ("far", 10.0, 0.0)]
    stops = spark.createDataFrame([("a", *p) for p in places], "agency_tag string, tag string, lat double, lon double")
    found = network.stop_connections(stops, "a", 250)
    assert sorted(r["key"] for r in found.collect()) == ["d1_d2", "d2_d1", "p1_p2", "p2_p1"]


def test_schedule_index_runs_across_schedules(spark):
    body = {"route": [
        {"scheduleClass": "S1", "serviceClass": "wkd", "title": "7-Mill", "direction": "North",
         "tr": [{"blockID": "b1", "stop": [{"tag": "10", "epochTime": "21600000", "content": "06:00:00"},
                                           {"tag": "11", "epochTime": "-1", "content": "--"}]}]},
        {"scheduleClass": "S1", "serviceClass": "sat", "title": "7-Mill", "direction": "North",
         "tr": {"blockID": "b2", "stop": {"tag": "10", "epochTime": 25200000, "content": "07:00:00"}}}]}
    out = parsing.parse_schedules(network_feed(spark, "schedule", body), "a").orderBy("key").collect()
    assert [r["key"] for r in out] == ["7_S1_00000000", "7_S1_00000001", "7_S1_00000002"]
    assert out[2]["epoch_time"] == 25200000


def test_route_list_order(spark):
    body = {"route": [{"tag": "40", "title": "40-Harbour"}, {"tag": "7", "title": "7-Mill"}]}
    routes = parsing.parse_route_list(network_feed(spark, "routeList", body, None), "a")
    order = [r["route_tag"] for r in lookups.route_list(routes, "a").orderBy("position").collect()]
    assert order == ["7", "40"]
    mixed = routes.unionByName(routes.limit(1).withColumn("tag", F.lit("40N")))
    order = [r["route_tag"] for r in lookups.route_list(mixed, "a").orderBy("position").collect()]
    assert order == ["40", "40N", "7"]


def test_repair_across_midnight(spark):
    times = [dt.datetime(2024, 1, 30, 23, 58), dt.datetime(2024, 1, 30, 23, 59), dt.datetime(2024, 1, 31, 0, 1),
             dt.datetime(2024, 1, 31, 0, 2)]
    out = trips.repair_direction_tags(readings(spark, ["A", "B", "A", None], times)).orderBy("read_time").collect()
    assert [r["repaired_tag"] for r in out] == ["A", "A", "A", None]


def test_rerunning_one_day_replaces_only_that_day(spark, tmp_path):
    from transitflow.plans import jobs

    tags = ["A"] * 20
    day1 = [dt.datetime(2024, 1, 30, 8) + dt.timedelta(minutes=i) for i in range(20)]
    day2 = [dt.datetime(2024, 1, 31, 8) + dt.timedelta(minutes=i) for i in range(20)]
    both = readings(spark, tags + tags, day1 + day2)
    path = str(tmp_path / "trips")
    jobs.write_daily_trips(both, path, dt.date(2024, 1, 30), dt.date(2024, 1, 31))
    assert spark.read.parquet(path).count() == 40
    # Rerun day two alone from readings that lost half of it.
    jobs.write_daily_trips(readings(spark, tags[:10], day2[:10]), path, dt.date(2024, 1, 31), dt.date(2024, 1, 31))
    counts = {r["service_date"]: r["count"] for r in spark.read.parquet(path).groupBy("service_date").count().collect()}
    assert counts == {dt.date(2024, 1, 30): 20, dt.date(2024, 1, 31): 10}


def test_stale_filter_and_network_refresh(spark):
    from transitflow.plans import jobs

    bodies = [json.dumps({"vehicle": vehicle(secsSinceReport="1800")}),
              json.dumps({"vehicle": [vehicle(secsSinceReport="1800")]})]
    reports = parsing.vehicle_reports(feed_rows(spark, bodies[:1]).unionByName(feed_rows(spark, bodies[1:], "vehicleLocations")), "a")
    assert parsing.drop_stale_reports(reports).count() == 1
    feed = network_feed(spark, "routeConfig", ROUTE_CONFIG)
    empty = {n: spark.createDataFrame([], getattr(schemas, n.upper())) for n in ["routes", "directions", "stops", "schedules"]}
    out = jobs.refresh_network(empty, feed, "a")
    assert out["routes"].count() == 0 and out["directions"].count() == 2 and out["stops"].count() == 6
    pairs = spark.createDataFrame([(43.650, -79.4, 43.651, -79.4)], "lat1 double, lon1 double, lat2 double, lon2 double")
    assert round(network.pair_distances(pairs).first()["distance_meters"], 3) == 111.230


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_global_position_numbers_a_total_order(spark, ranges):
    from transitflow.operators.ordering import global_position

    # Many ties on the leading column, broken by the second; some nulls, sorted last.
    rows = [(i % 7 if i % 11 else None, f"t{i:03d}") for i in range(150)]
    df = spark.createDataFrame(rows, "a int, b string")
    got = global_position(df, [F.col("a").asc_nulls_last(), F.col("b").asc()], num_ranges=ranges).collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert sorted((r["position"], r["a"], r["b"]) for r in got) == [(i + 1, a, b) for i, (a, b) in enumerate(expected)]


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue()


def many_readings(spark):
    """Made-up readings: 40 vehicles, one reading every 5 minutes over two days, changing direction every 50 minutes."""
    return spark.range(40 * 576).selectExpr(
        "cast(id % 40 as string) id", "cast(id as string) key", "timestampadd(minute, 5 * (id div 40), timestamp_ntz'2024-01-30 00:00:00') read_time",
        "43.0D + id / 1e5 lat", "-79.0D lon", "concat('d', (id div 400) % 2) direction_tag")


def test_more_readings_make_more_tasks_of_trips(spark, monkeypatch):
    day = dt.date(2024, 1, 30)
    whole = trips.trips_by_day(many_readings(spark), day, day + dt.timedelta(days=1))
    want = sorted(map(tuple, whole.collect()))
    monkeypatch.setattr(trips, "TASK_READINGS", 1000)
    cut = trips.trips_by_day(many_readings(spark), day, day + dt.timedelta(days=1))
    assert want and sorted(map(tuple, cut.collect())) == want
    assert cut.select(F.spark_partition_id()).distinct().count() > 2 * spark.sparkContext.defaultParallelism


def test_hourly_trips_shuffle_readings_by_the_day(spark):
    first = dt.datetime(2024, 1, 30)
    hourly = trips.segment_trips_by_interval(many_readings(spark), first, first + dt.timedelta(hours=30), dt.timedelta(hours=1))
    assert plan_of(hourly).count("Exchange") == 1 and "Exchange hashpartitioning(_day" in plan_of(hourly)
    got = {tuple(r) for r in hourly.collect()}
    for hour in (0, 3, 23, 24, 30):
        left = first + dt.timedelta(hours=hour)
        alone = trips.segment_trips(many_readings(spark), left, left + dt.timedelta(hours=1))
        assert {tuple(r) for r in alone.collect()} == {r[:-1] for r in got if r[-1] == left}
