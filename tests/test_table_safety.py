"""Tables survive stops, reruns, bad input and any kind of path."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from transitflow import schemas
from transitflow.operators import arrivals, ordering, parsing
from transitflow.operators.store import file_names, reading_day, write_intervals
from transitflow.plans import jobs
from transitflow.streaming import tables
from transitflow.streaming.tables import merge_latest, read_or_empty

STATE = StructType([StructField("id", StringType()), StructField("n", LongType()), StructField("day", StringType())])


def test_merges_keep_stored_rows_on_a_path_with_a_scheme(spark, tmp_path):
    for partition in (None, "day"):
        path = f"file://{tmp_path}/merged-{partition}"
        for rows in ([("a", 1, "x"), ("b", 1, "y")], [("b", 2, "y")], [("c", 3, "z")]):
            merge_latest(spark, path, spark.createDataFrame(rows, STATE), "id", ["n"], STATE, partition)
        got = sorted(tuple(r) for r in read_or_empty(spark, path, STATE).select("id", "n", "day").collect())
        assert got == [("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z")]


def test_a_write_that_stopped_half_way_loses_nothing(spark, tmp_path):
    path = f"{tmp_path}/roster"
    merge_latest(spark, path, spark.createDataFrame([("a", 1, "x")], STATE), "id", ["n"], STATE)
    (tmp_path / "roster" / "version=2").mkdir()  # begun, never finished
    assert read_or_empty(spark, path, STATE).count() == 1
    merge_latest(spark, path, spark.createDataFrame([("b", 1, "x")], STATE), "id", ["n"], STATE)
    assert read_or_empty(spark, path, STATE).count() == 2


def test_a_stop_while_partitions_are_replaced_loses_no_row(spark, tmp_path, monkeypatch):
    path, rows = str(tmp_path / "readings"), lambda *r: spark.createDataFrame(list(r), STATE)
    merge = lambda *r: merge_latest(spark, path, rows(*r), "id", ["n"], STATE, "day")
    merge(("a", 1, "x"), ("b", 1, "y"), ("c", 1, "x"))

    def stop(df, path, *args, **kwargs):  # Spark has deleted the old partition, the new one isn't there yet
        for file in (tmp_path / "readings" / "day=x").iterdir():
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(tables, "write_table", stop)
        with pytest.raises(InterruptedError):
            merge(("a", 2, "x"))
    assert read_or_empty(spark, path, STATE).count() == 1
    for again in range(2):
        merge(("a", 2, "x"))
        assert sorted(tuple(r) for r in read_or_empty(spark, path, STATE).select("id", "n", "day").collect()) == [("a", 2, "x"), ("b", 1, "y"), ("c", 1, "x")]
    merge(("a", 3, "x"))
    assert read_or_empty(spark, path, STATE).filter("n = 3").count() == 1
    assert len(file_names(spark, f"{path}/_pending")) == 1  # the stopped one; finished merges clean up


def test_only_the_latest_timetable_of_a_route_counts(spark):
    rows = spark.createDataFrame([("1", 1, 1, "old"), ("1", 2, 2, "new"), ("1", 2, 2, "new"), ("2", 1, 1, "only"), (None, 1, 1, "none")],
                                 "route_tag string, last_extracted int, response_id int, stop_tag string")
    got = arrivals.current_timetables(rows, ["last_extracted", "response_id"]).collect()
    assert sorted(r["stop_tag"] for r in got) == ["new", "new", "none", "only"]


def test_a_rerun_clears_intervals_that_became_empty(spark, tmp_path):
    path, rows = f"{tmp_path}/by day", lambda *days: spark.createDataFrame([(1, d) for d in days], "n int, day date")
    one, two, three = (dt.date(2026, 3, d) for d in (1, 2, 3))
    write_intervals(rows(one, two, three), path, "day", [one, two, three])
    untouched = file_names(spark, f"{path}/day={three}")
    write_intervals(rows(two), path, "day", [one, two])
    assert sorted(r.day for r in spark.read.parquet(path).collect()) == [two, three]
    assert file_names(spark, f"{path}/day={three}") == untouched


def test_route_bounds_leave_the_agency(spark):
    route = spark.createDataFrame([("7", "old", None, None, None, None, "other")], schemas.ROUTES)
    body = '{"route":{"tag":"7","title":"new","latMin":"1","latMax":2,"lonMin":"3","lonMax":"4"}}'
    feed = spark.createDataFrame([(1, "routeConfig", "main", "7", dt.datetime(2026, 3, 1), body)],
                                 "response_id long, endpoint string, agency_tag string, route_tag string, fetched_at timestamp_ntz, body string")
    (r,) = jobs.update_route_bounds(route, feed, "main").collect()
    assert (r["title"], r["latmin"], r["lonmax"], r["agency_tag"]) == ("new", 1.0, 4.0, "other")
    junk = feed.withColumn("body", F.concat("body", F.lit(" junk")))
    assert jobs.update_route_bounds(route, junk, "main").first()["title"] == "old"
    assert [r["reason"] for r in parsing.quarantine(feed.union(junk)).collect()] == ["unreadable"]


def test_impossible_dates_in_keys_fall_back_to_the_time(spark):
    rows = spark.createDataFrame([("v_2026-02-30 10:00", dt.datetime(2026, 3, 2)), ("v_2026-03-01 10:00", None)], "key string, read_time timestamp_ntz")
    assert [r[0] for r in rows.select(reading_day()).collect()] == [dt.date(2026, 3, 2), dt.date(2026, 3, 1)]


def test_positions_are_gapless_with_other_columns(spark):
    rows = spark.range(3_000_000).select((F.col("id") * 7919 % 3_000_017).alias("k"), F.rand(1).alias("other"))
    out = ordering.global_position(rows, [F.col("k")]).agg(F.count_distinct("position").alias("n"), F.min("position"), F.max("position")).first()
    assert tuple(out) == (3_000_000, 1, 3_000_000)


def _passes(spark, times):
    rows = [("v", "d", times[0], "s", 1, 44.0, -79.0, t, dt.date(2026, 3, 3)) for t in times]
    est = spark.createDataFrame(rows, "vehicle_id string, direction_tag string, trip_id timestamp_ntz, stop_tag string, stop_order int, "
                                      "lat double, lon double, read_time timestamp_ntz, service_date date")
    return est, spark.createDataFrame([("d", "t", "North", "r", None, "a")], schemas.DIRECTIONS)


def test_passes_meet_the_timetable_around_midnight_or_stay_unmatched(spark):
    est, dirs = _passes(spark, [dt.datetime(2026, 3, 3, 23, 58), dt.datetime(2026, 3, 4, 0, 3), dt.datetime(2026, 3, 3, 15)])
    sched = spark.createDataFrame([("c", "wkd", "r", "t", "North", "b", "s", ms, "", "a", str(ms), None) for ms in (60_000, 86_340_000)], schemas.SCHEDULES)
    got = {r["estimated_time"]: (r["deviation_s"], r["status"]) for r in arrivals.schedule_adherence(est, sched, dirs).collect()}
    assert got == {dt.datetime(2026, 3, 3, 23, 58): (-60, "on_time"), dt.datetime(2026, 3, 4, 0, 3): (120, "on_time"), dt.datetime(2026, 3, 3, 15): (None, "unmatched")}


def test_many_passes_at_one_stop_take_linear_time(spark):
    est, dirs = _passes(spark, [dt.datetime(2026, 3, 3, 8)])
    many = est.crossJoin(spark.range(60_000)).withColumn("read_time", F.expr("timestampadd(SECOND, id % 40000, read_time)")).drop("id")
    sched = spark.createDataFrame([("c", "wkd", "r", "t", "North", "b", "s", 8 * 3600_000, "", "a", "k", None)], schemas.SCHEDULES)
    start = time.time()
    assert arrivals.schedule_adherence(many, sched, dirs).count() == 60_000
    assert time.time() - start < 30
