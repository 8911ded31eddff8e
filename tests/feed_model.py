"""A plain-Python statement of the feed rules, row by row, used to check the Spark jobs.

It reads the landing tables with DuckDB and applies the documented rules one response
at a time, in archive order, exactly as a sequential replay would.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import duckdb

READING = ["route_tag", "predictable", "heading", "speed_kmhr", "lat", "lon", "id", "direction_tag", "agency_tag",
           "read_time", "key"]


def rows(root, table, where="TRUE"):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{os.path.join(root, table + '.parquet')}') WHERE {where}")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def agency(root):
    return sorted((r for r in rows(root, "agencies") if r["id"] is not None), key=lambda r: r["id"])[0]["tag"]


def load(body):
    if body is None:
        return None
    try:
        d = json.loads(body)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def leaf(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return v if isinstance(v, str) else repr(v)


def to_int(s):
    if s is None or not re.fullmatch(r"\s*[+-]?\d+\s*", s):
        return None
    v = int(s)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def to_double(s):
    try:
        return float(s) if s is not None else None
    except ValueError:
        return None


def to_bool(s):
    low = s.lower() if s is not None else None
    return True if low == "true" else False if low == "false" else None


def many(v):
    """(objects, lone) of a field holding one object or a list of them."""
    if isinstance(v, dict):
        return [v], True
    if isinstance(v, list):
        return [x for x in v if isinstance(x, dict)], False
    return [], False


def readings(root, endpoints=("vehicleLocation", "vehicleLocations"), route_filter=None):
    a = agency(root)
    out = []
    for r in rows(root, "location_feed"):
        if r["endpoint"] not in endpoints or r["agency_tag"] != a:
            continue
        if route_filter is not None and r["route_tag"] not in route_filter:
            continue
        d = load(r["body"])
        if d is None or d.get("vehicle") is None:
            continue
        objs, lone = many(d["vehicle"])
        for pos, o in enumerate(objs):
            vid, age = leaf(o.get("id")), to_int(leaf(o.get("secsSinceReport")))
            if vid is None or age is None or (lone and age >= 1800):
                continue
            t = r["fetched_at"] - dt.timedelta(seconds=age)
            out.append({
                "route_tag": leaf(o.get("routeTag")), "predictable": to_bool(leaf(o.get("predictable"))),
                "heading": to_int(leaf(o.get("heading"))), "speed_kmhr": to_int(leaf(o.get("speedKmHr"))),
                "lat": to_double(leaf(o.get("lat"))), "lon": to_double(leaf(o.get("lon"))), "id": vid,
                "direction_tag": leaf(o.get("dirTag")), "agency_tag": a, "read_time": t,
                "key": f"{vid}_{t:%Y-%m-%d %H:%M}", "response_id": r["response_id"], "fetched_at": r["fetched_at"],
                "_order": (r["fetched_at"], r["response_id"], pos),
            })
    return out


def replay(target: dict, batch, key, order):
    """Apply batch rows in order; each overwrites or inserts its key."""
    for b in sorted(batch, key=order):
        target[b[key]] = b
    return target


def dedupe(rs):
    return replay({}, rs, "key", lambda r: r["_order"])


def ingest(root, roster, target_rows):
    target = {r["key"]: r for r in target_rows}
    batch = [r for r in readings(root, ("vehicleLocation",)) if r["id"] in roster]
    return replay(target, batch, "key", lambda r: r["_order"])


def main_roster(root, since=dt.datetime(2026, 3, 6)):
    a = agency(root)
    return {r["id"] for r in rows(root, "vehicles")
            if r["agency_tag"] == a and r["last_seen_active"] is not None and r["last_seen_active"] >= since}


def ingest_main(root):
    return ingest(root, main_roster(root), rows(root, "vehicle_locations"))


def ingest_validation(root):
    cohort = {r["id"] for r in rows(root, "vehicles_validation") if r["id"] is not None}
    return ingest(root, cohort, [])


def snapshot(root):
    a = agency(root)
    tags = {r["tag"] for r in rows(root, "routes") if r["agency_tag"] == a}
    roster = {r["id"]: (r["id"], r["last_seen_active"], r["agency_tag"]) for r in rows(root, "vehicles")}
    rs = sorted(readings(root, ("vehicleLocations",), tags), key=lambda r: r["_order"])
    for r in rs:
        roster[r["id"]] = (r["id"], r["read_time"], a)
    return list(roster.values())


def network(root, endpoint):
    a = agency(root)
    out = []
    for r in rows(root, "network_feed"):
        if r["endpoint"] == endpoint and r["agency_tag"] == a:
            d = load(r["body"])
            if d is not None:
                out.append((r, d))
    return sorted(out, key=lambda x: (x[0]["fetched_at"], x[0]["response_id"]))


def refresh_routes(root, insert_lists=True):
    a = agency(root)
    routes = {r["tag"]: dict(r) for r in rows(root, "routes")}
    if insert_lists:
        for r, d in network(root, "routeList"):
            for e in many(d.get("route"))[0]:
                tag = leaf(e.get("tag"))
                if tag is not None:
                    routes[tag] = {"tag": tag, "title": leaf(e.get("title")), "latmin": None, "latmax": None,
                                   "lonmin": None, "lonmax": None, "agency_tag": a}
    for r, d in network(root, "routeConfig"):
        cfg = d.get("route")
        if isinstance(cfg, dict) and r["route_tag"] in routes:
            routes[r["route_tag"]].update(
                title=leaf(cfg.get("title")), latmin=to_double(leaf(cfg.get("latMin"))),
                latmax=to_double(leaf(cfg.get("latMax"))), lonmin=to_double(leaf(cfg.get("lonMin"))),
                lonmax=to_double(leaf(cfg.get("lonMax"))), agency_tag=a)
    return list(routes.values())


def refresh_directions(root):
    a = agency(root)
    dirs = {r["tag"]: dict(r) for r in rows(root, "directions")}
    for r, d in network(root, "routeConfig"):
        cfg = d.get("route")
        if not isinstance(cfg, dict):
            continue
        for e in many(cfg.get("direction"))[0]:
            tag = leaf(e.get("tag"))
            if tag is not None:
                dirs[tag] = {"tag": tag, "title": leaf(e.get("title")), "name": leaf(e.get("name")),
                             "route_tag": r["route_tag"], "branch": leaf(e.get("branch")), "agency_tag": a}
    return list(dirs.values())


def config_stops(root):
    a = agency(root)
    out = []
    for r, d in network(root, "routeConfig"):
        cfg = d.get("route")
        if not isinstance(cfg, dict):
            continue
        listed = {}
        for s in many(cfg.get("stop"))[0]:
            tag = leaf(s.get("tag"))
            if tag is not None and tag not in listed:
                listed[tag] = s
        for e in many(cfg.get("direction"))[0]:
            dtag = leaf(e.get("tag"))
            if dtag is None:
                continue
            for i, s in enumerate(many(e.get("stop"))[0], start=1):
                tag = leaf(s.get("tag"))
                if tag in listed:
                    m = listed[tag]
                    out.append({"tag": tag, "title": leaf(m.get("title")), "lat": to_double(leaf(m.get("lat"))),
                                "lon": to_double(leaf(m.get("lon"))), "route_tag": r["route_tag"],
                                "direction_tag": dtag, "stop_along_direction": i, "key": f"{tag}_{dtag}",
                                "agency_tag": a, "response_id": r["response_id"], "fetched_at": r["fetched_at"]})
    return out


def refresh_stops(root):
    stops = {r["key"]: dict(r) for r in rows(root, "stops")}
    for s in config_stops(root):
        stops[s["key"]] = {k: v for k, v in s.items() if k not in ("response_id", "fetched_at")}
    return list(stops.values())


def schedules(root, known_only=True):
    a = agency(root)
    known = {r["tag"] for r in rows(root, "routes") if r["agency_tag"] == a}
    out = []
    for r, d in network(root, "schedule"):
        if known_only and r["route_tag"] not in known:
            continue
        idx = 0
        for sc in many(d.get("route"))[0]:
            for b in many(sc.get("tr"))[0]:
                for s in many(b.get("stop"))[0]:
                    cls = leaf(sc.get("scheduleClass"))
                    key = None if cls is None or r["route_tag"] is None else f"{r['route_tag']}_{cls}_{idx:08d}"
                    out.append({"schedule_class": cls, "service_class": leaf(sc.get("serviceClass")),
                                "route_tag": r["route_tag"], "route_title": leaf(sc.get("title")),
                                "direction_name": leaf(sc.get("direction")), "block_id": leaf(b.get("blockID")),
                                "stop_tag": leaf(s.get("tag")), "epoch_time": to_int(leaf(s.get("epochTime"))),
                                "ETA": leaf(s.get("content")), "agency_tag": a, "key": key,
                                "last_extracted": r["fetched_at"], "response_id": r["response_id"]})
                    idx += 1
    return out


REQUIRED = {"vehicleLocation": "vehicle", "routeList": "route", "routeConfig": "route", "schedule": "route",
            "agencyList": "agency"}


def quarantine(root):
    out = []
    for table in ("location_feed", "network_feed"):
        for r in rows(root, table):
            d = load(r["body"])
            if d is None:
                reason = "unreadable"
            elif "Error" in d:
                reason = "error"
            elif r["endpoint"] in REQUIRED and REQUIRED[r["endpoint"]] not in d:
                reason = "empty"
            else:
                continue
            out.append((r["response_id"], r["endpoint"], r["fetched_at"], reason))
    return out
