"""Physical plans have the shape the jobs are designed for."""

import datetime as dt
import os

import pytest

from transitflow import schemas
from transitflow.operators import arrivals, network, reports, travel_times, trips
from transitflow.plans import queries as q
from transitflow.sources.tables import load_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_connections_is_an_equi_join(spark, root):
    p = plan(network.stop_connections(load_table(spark, root, "stops"), "lakeshore", 250))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    assert "SortMergeJoin" in p or "BroadcastHashJoin" in p or "ShuffledHashJoin" in p


@pytest.mark.parametrize("name", [
    "busiest_routes", "segment_trips", "predict_stop_times", "reading_gaps", "approx_speed_quantiles",
    "parse_vehicle_locations", "parse_schedules", "route_list", "stop_coords", "schedule_adherence",
    "reading_anomalies",
])
def test_no_python_in_plans(spark, root, name):
    p = plan(getattr(q, f"{name}_query")(spark, root))
    assert not any(node in p for node in PYTHON_NODES)


def test_date_window_reaches_the_scan(spark, root):
    p = plan(reports.busiest_routes(load_table(spark, root, "routes"), load_table(spark, root, "vehicle_locations"),
                                    dt.date(2026, 3, 15)))
    assert "GreaterThanOrEqual(read_time" in p
    assert "ReadSchema: struct<route_tag:string,id:string,direction_tag:string,read_time:timestamp_ntz>" in p


def test_daily_stop_times_shuffle_readings_once(spark, root):
    t = trips.trips_by_day(load_table(spark, root, "vehicle_locations"), dt.date(2026, 3, 1), dt.date(2026, 3, 15))
    p = plan(arrivals.predict_stop_times(t, load_table(spark, root, "stops"), extra_keys=["service_date"]))
    shuffles = [line for line in p.splitlines() if "Exchange hashpartitioning" in line and "service_date" in line]
    assert len(shuffles) == 1, shuffles


def test_stored_estimates_are_not_sorted_where_they_are_scanned(spark, tmp_path):
    columns = "vehicle_id string, direction_tag string, trip_id timestamp_ntz, service_date date, stop_order int, stop_tag string, read_time timestamp_ntz"
    spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/stop_times")
    p = plan(travel_times.direction_times(spark.read.schema(columns).parquet(f"{tmp_path}/stop_times")))
    assert p.count("Exchange") == 1 and "Sort" not in p.split("Exchange")[1]


def test_trip_windows_share_one_shuffle(spark, root):
    p = plan(trips.segment_trips(load_table(spark, root, "vehicle_locations"), dt.datetime(2026, 3, 14),
                                 dt.datetime(2026, 3, 15), 3))
    assert sum("Exchange hashpartitioning" in line for line in p.splitlines()) == 1


def _adherence(stop_times):
    spark = stop_times.sparkSession
    return arrivals.schedule_adherence(stop_times, spark.createDataFrame([], schemas.SCHEDULES), spark.createDataFrame([], schemas.DIRECTIONS))


@pytest.mark.parametrize("report", [
    _adherence,
    lambda passes: arrivals.on_time_performance(_adherence(passes)),
    travel_times.stretch_times,
    travel_times.direction_times,
    travel_times.increasing_stop_times,
    travel_times.vehicle_bunching,
    travel_times.daily_distributions,
])
def test_tasks_of_reports_follow_the_number_of_passes(spark, monkeypatch, report):
    monkeypatch.setattr(arrivals, "TASK_PASSES", 10)
    passes = spark.range(1000).selectExpr(
        "'v' vehicle_id", "'d' direction_tag", "timestamp_ntz'2026-03-01 08:00:00' trip_id", "date'2026-03-01' service_date", "int(id) stop_order",
        "string(id) stop_tag", "timestampadd(second, id, timestamp_ntz'2026-03-01 08:00:00') read_time")
    assert ", 101)" in plan(report(passes))
