"""The nightly run and the network rebuild, run once and again."""

import datetime as dt
import os

from transitflow.operators import lookups, travel_times
from transitflow.plans import jobs, nightly
from transitflow.plans import queries as q
from transitflow.sources.feed import landing_feed
from transitflow.sources.tables import load_table

FIRST, LAST = dt.date(2026, 3, 1), dt.date(2026, 3, 15)


def files(path):
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(path) for n in names if "=" in d}


def test_nightly_run_writes_only_changed_days(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stops = load_table(spark, root, "stops")
    house = nightly.Warehouse(spark, str(tmp_path), stops, FIRST, LAST)
    house.start(load_table(spark, root, "vehicle_locations"))
    before = {name: files(f"{tmp_path}/{name}") for name in ("vehicle_locations", "stop_times", "travel_times")}
    roster = lookups.active_vehicle_ids(load_table(spark, root, "vehicles"), "lakeshore", LAST, 10)
    batch = jobs.roster_readings(landing_feed(spark, root, "location_feed"), roster, "lakeshore")
    days = house.update(batch, LAST, 10)
    assert days and min(days) > dt.date(2026, 3, 6)
    after = {name: files(f"{tmp_path}/{name}") for name in before}
    for name in ("stop_times", "travel_times"):
        same = {f for f in before[name] if not any(f"service_date={d}" in f for d in days)}
        assert same and all(after[name].get(f) == before[name][f] for f in same)
    kept = {f for f in before["vehicle_locations"] if "2026-03-06" <= f.split("read_date=")[-1][:10] < str(min(days))}
    assert kept and all(after["vehicle_locations"].get(f) == before["vehicle_locations"][f] for f in kept)

    # The same as working everything out from the readings after the upsert and before the expiry.
    readings = q.ingest_vehicle_locations_frame(spark, root)
    jobs.write_daily_stop_times(readings, stops, f"{tmp_path}/whole", FIRST, LAST)
    rows = lambda df: sorted(map(str, df.select(*travel_times.DISTRIBUTION, "trips").collect()))
    done = rows(house.distributions())
    assert done == rows(travel_times.all_days(travel_times.daily_distributions(spark.read.parquet(f"{tmp_path}/whole"))))
    left = sorted(map(str, house.readings().drop("read_date").collect()))
    assert left == sorted(map(str, jobs.expire_old_locations(readings, LAST, 10).distinct().collect()))

    assert house.update(batch, LAST, 10) == []
    assert {name: files(f"{tmp_path}/{name}") for name in before} == after and rows(house.distributions()) == done


def test_network_rebuild_is_repeatable(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feed = landing_feed(spark, root, "network_feed")
    tables = {name: load_table(spark, root, name) for name in ("routes", "directions", "stops")}
    tables["schedules"] = spark.createDataFrame([], q.schemas.SCHEDULES)
    once = jobs.rebuild_network(tables, feed, "lakeshore", f"{tmp_path}/1", 250)
    again = jobs.rebuild_network({n: once[n] for n in tables}, feed.orderBy("body"), "lakeshore", f"{tmp_path}/2", 250)
    for name, df in once.items():
        assert df.count() and sorted(map(str, df.collect())) == sorted(map(str, again[name].collect())), name
    known = {r.tag for r in once["routes"].filter("agency_tag = 'lakeshore'").collect()}
    new = known - {r.tag for r in tables["routes"].collect()}
    assert new and {r.route_tag for r in once["schedules"].collect()} & new
    assert once["transit_graph"].count() == once["transit_graph"].select("key").distinct().count()
