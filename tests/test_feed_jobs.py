"""Feed parsers and table jobs agree with a row-by-row Python replay of the same rules."""

import os

import pytest

from tests import feed_model as m
from tests.compare import normalise
from transitflow.plans import queries as q

FOLDERS = ["sf0.01", "odd"]


def root_of(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def same(df, expected_dicts, cols):
    got = normalise([tuple(r[c] for c in cols) for r in df.collect()])
    exp = normalise([tuple(d[c] for c in cols) for d in expected_dicts])
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_vehicle_locations(spark, folder):
    root = root_of(folder)
    same(q.parse_vehicle_locations_query(spark, root), m.readings(root), m.READING + ["response_id", "fetched_at"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedupe_readings(spark, folder):
    root = root_of(folder)
    same(q.dedupe_readings_query(spark, root), m.dedupe(m.readings(root)).values(), m.READING)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_vehicle_locations(spark, folder):
    root = root_of(folder)
    same(q.ingest_vehicle_locations_query(spark, root), m.ingest_main(root).values(), m.READING)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_validation_locations(spark, folder):
    root = root_of(folder)
    same(q.ingest_validation_locations_query(spark, root), m.ingest_validation(root).values(), m.READING)


@pytest.mark.parametrize("folder", FOLDERS)
def test_snapshot_active_vehicles(spark, folder):
    root = root_of(folder)
    cols = ["id", "last_seen_active", "agency_tag"]
    same(q.snapshot_active_vehicles_query(spark, root), [dict(zip(cols, r)) for r in m.snapshot(root)], cols)


ROUTE_COLS = ["tag", "title", "latmin", "latmax", "lonmin", "lonmax", "agency_tag"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_routes(spark, folder):
    root = root_of(folder)
    same(q.refresh_routes_query(spark, root), m.refresh_routes(root), ROUTE_COLS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_update_route_bounds(spark, folder):
    root = root_of(folder)
    same(q.update_route_bounds_query(spark, root), m.refresh_routes(root, insert_lists=False), ROUTE_COLS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_directions(spark, folder):
    root = root_of(folder)
    cols = ["tag", "title", "name", "route_tag", "branch", "agency_tag"]
    same(q.refresh_directions_query(spark, root), m.refresh_directions(root), cols)


STOP_COLS = ["tag", "title", "lat", "lon", "route_tag", "direction_tag", "stop_along_direction", "key", "agency_tag"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_stops(spark, folder):
    root = root_of(folder)
    same(q.parse_stops_query(spark, root), m.config_stops(root), STOP_COLS + ["response_id", "fetched_at"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_stops(spark, folder):
    root = root_of(folder)
    same(q.refresh_stops_query(spark, root), m.refresh_stops(root), STOP_COLS)


SCHED_COLS = ["schedule_class", "service_class", "route_tag", "route_title", "direction_name", "block_id", "stop_tag",
              "epoch_time", "ETA", "agency_tag", "key", "last_extracted"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_schedules(spark, folder):
    root = root_of(folder)
    same(q.parse_schedules_query(spark, root), m.schedules(root, known_only=False), SCHED_COLS + ["response_id"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_schedules(spark, folder):
    root = root_of(folder)
    replayed = m.replay({}, m.schedules(root), "key", lambda r: (r["last_extracted"], r["response_id"]))
    same(q.refresh_schedules_query(spark, root), replayed.values(), SCHED_COLS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine(spark, folder):
    root = root_of(folder)
    cols = ["response_id", "endpoint", "fetched_at", "reason"]
    same(q.quarantine_bad_responses_query(spark, root), [dict(zip(cols, r)) for r in m.quarantine(root)], cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_poll_share(spark, folder):
    root = root_of(folder)
    a = m.agency(root)
    polls = {}
    for r in m.rows(root, "location_feed"):
        if r["endpoint"] == "vehicleLocation" and r["agency_tag"] == a:
            polls.setdefault(r["fetched_at"].date(), 0)
            polls[r["fetched_at"].date()] += 1
    reads, keys = {}, {}
    for r in m.readings(root, ("vehicleLocation",)):
        d = r["fetched_at"].date()
        reads[d] = reads.get(d, 0) + 1
        keys.setdefault(d, set()).add(r["key"])
    exp = [{"date": d, "polls": n, "readings": reads.get(d, 0), "distinct_keys": len(keys.get(d, ()))}
           for d, n in polls.items()]
    same(q.duplicate_poll_share_query(spark, root), exp, ["date", "polls", "readings", "distinct_keys"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_validation_agreement(spark, folder):
    root = root_of(folder)
    v, main = m.ingest_validation(root), m.ingest_main(root)
    cmp = ["route_tag", "direction_tag", "lat", "lon", "speed_kmhr", "heading", "predictable", "read_time"]
    per = {}
    for key, r in v.items():
        e = per.setdefault(r["id"], {"id": r["id"], "validation_reads": 0, "in_main": 0, "identical": 0})
        e["validation_reads"] += 1
        if key in main:
            e["in_main"] += 1
            e["identical"] += all(r[c] == main[key][c] for c in cmp)
    same(q.validation_agreement_query(spark, root), per.values(), ["id", "validation_reads", "in_main", "identical"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_parse_route_list_bounds_and_directions(spark, folder):
    root = root_of(folder)
    a = m.agency(root)
    listed, bounds, dirs = [], [], []
    for r, d in m.network(root, "routeList"):
        for e in m.many(d.get("route"))[0]:
            if m.leaf(e.get("tag")) is not None:
                listed.append({"tag": m.leaf(e.get("tag")), "title": m.leaf(e.get("title")), "response_id": r["response_id"]})
    for r, d in m.network(root, "routeConfig"):
        cfg = d.get("route")
        if isinstance(cfg, dict):
            bounds.append({"tag": r["route_tag"], "title": m.leaf(cfg.get("title")),
                           "latmin": m.to_double(m.leaf(cfg.get("latMin"))), "response_id": r["response_id"]})
            for e in m.many(cfg.get("direction"))[0]:
                if m.leaf(e.get("tag")) is not None:
                    dirs.append({"tag": m.leaf(e.get("tag")), "name": m.leaf(e.get("name")),
                                 "branch": m.leaf(e.get("branch")), "route_tag": r["route_tag"],
                                 "response_id": r["response_id"]})
    same(q.parse_route_list_query(spark, root), listed, ["tag", "title", "response_id"])
    same(q.parse_route_bounds_query(spark, root), bounds, ["tag", "title", "latmin", "response_id"])
    same(q.parse_directions_query(spark, root), dirs, ["tag", "name", "branch", "route_tag", "response_id"])
    assert {r["agency_tag"] for r in q.parse_directions_query(spark, root).collect()} <= {a}
