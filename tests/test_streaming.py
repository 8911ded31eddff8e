"""Streaming jobs end where their batch counterparts end, whatever the batch split and across restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import feed_model as m
from tests.compare import normalise
from transitflow.operators import lookups, trips
from transitflow.plans import queries as q
from transitflow.sources.tables import load_table
from transitflow.streaming import jobs as sj


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def land_in_parts(spark, df, folder, parts):
    """Add the archive to a landing folder as several files, in an order unrelated to fetch time."""
    pieces = df.withColumn("_part", F.abs(F.xxhash64("response_id")) % parts)
    pieces.repartition(parts, "_part").drop("_part").write.mode("append").parquet(folder)


def rows_of(df, cols):
    return normalise([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def test_stream_ingest_equals_batch_across_restart(spark, root):
    scratch = tempfile.mkdtemp(prefix="stream-ingest-")
    landing = os.path.join(scratch, "landing")
    feed = load_table(spark, root, "location_feed")
    land_in_parts(spark, feed.filter(F.xxhash64("response_id") % 2 == 0), landing, 3)
    a = q.agency(spark, root)
    target, ck = os.path.join(scratch, "vl"), os.path.join(scratch, "ck")
    sj.seed_readings(spark, load_table(spark, root, "vehicle_locations"), target)
    roster = lookups.active_vehicle_ids(load_table(spark, root, "vehicles"), a, q.AS_OF, q.RETENTION_DAYS)
    sj.stream_ingest_vehicle_locations(spark, landing, roster, a, target, ck, max_files_per_trigger=1).awaitTermination()
    # Stop, more files land (the rest of the archive), restart from the same checkpoint.
    land_in_parts(spark, feed.filter(F.xxhash64("response_id") % 2 != 0), landing, 2)
    sj.stream_ingest_vehicle_locations(spark, landing, roster, a, target, ck, max_files_per_trigger=2).awaitTermination()
    got = spark.read.parquet(target)
    cols = m.READING
    assert rows_of(got, cols) == normalise([tuple(r[c] for c in cols) for r in m.ingest_main(root).values()])


def test_stream_ingest_replayed_batch_changes_nothing(spark, root):
    scratch = tempfile.mkdtemp(prefix="stream-replay-")
    landing = os.path.join(scratch, "landing")
    land_in_parts(spark, load_table(spark, root, "location_feed"), landing, 2)
    a = q.agency(spark, root)
    target = os.path.join(scratch, "vl")
    roster = lookups.active_vehicle_ids(load_table(spark, root, "vehicles"), a, q.AS_OF, q.RETENTION_DAYS)
    sj.stream_ingest_vehicle_locations(spark, landing, roster, a, target, os.path.join(scratch, "ck1")).awaitTermination()
    first = rows_of(spark.read.parquet(target), m.READING)
    # A fresh checkpoint replays every batch against the same table.
    sj.stream_ingest_vehicle_locations(spark, landing, roster, a, target, os.path.join(scratch, "ck2")).awaitTermination()
    assert rows_of(spark.read.parquet(target), m.READING) == first


def test_stream_active_vehicles_equals_snapshot(spark, root):
    got = q.stream_active_vehicles_query(spark, root)
    cols = ["id", "last_seen_active", "agency_tag"]
    assert rows_of(got, cols) == normalise(m.snapshot(root))


def test_stream_reads_per_hour_counts_each_key_once(spark, root):
    got = q.stream_reads_per_hour_query(spark, root)
    per = {}
    for r in m.dedupe(m.readings(root, ("vehicleLocation",))).values():
        h = r["read_time"].replace(minute=0, second=0, microsecond=0)
        e = per.setdefault(h, (set(), set()))
        e[0].add(r["id"])
        e[1].add(r["key"])
    exp = normalise([(h, len(ids), len(keys)) for h, (ids, keys) in per.items()])
    assert rows_of(got, ["hour_start", "vehicles_seen", "reads_taken"]) == exp


def test_stream_trip_segmentation_equals_hourly_runs(spark, root):
    got = q.stream_trip_segmentation_query(spark, root)
    locations = load_table(spark, root, "vehicle_locations")
    parts = []
    for day in range(1, 16):
        left = dt.datetime(2026, 3, day, 12)
        parts.append(trips.segment_trips(locations, left, left + dt.timedelta(hours=1), 3)
                     .withColumn("interval_start", F.lit(left)))
    cols = ["vehicle_id", "direction_tag", "lat", "lon", "read_time", "trip_id", "interval_start"]
    noon = got.filter(F.hour("interval_start") == 12)
    expected = parts[0]
    for p in parts[1:]:
        expected = expected.unionByName(p)
    assert rows_of(noon, cols) == rows_of(expected, cols)
    batch = trips.segment_trips_by_interval(locations, dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 15, 23),
                                            dt.timedelta(hours=1), 3, label="interval_start")
    assert rows_of(got, cols) == rows_of(batch, cols)


def test_stream_ingest_on_odd_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = q.stream_ingest_vehicle_locations_query(spark, root)
    cols = m.READING
    assert rows_of(got, cols) == normalise([tuple(r[c] for c in cols) for r in m.ingest_main(root).values()])
