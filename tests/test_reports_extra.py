"""Approximate reports stay inside their error bounds; free-form reports follow their stated rules."""

import datetime as dt
import math
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from transitflow import schemas
from transitflow.operators import arrivals, grouped, quality, reports
from transitflow.plans import queries as q
from transitflow.sources.tables import jdbc_options, load_table, scan_table


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def vl(root):
    return os.path.join(root, "vehicle_locations.parquet")


def test_approx_vehicles_within_five_percent(spark, root):
    exact = duckdb.sql(
        f"SELECT route_tag, CAST(read_time AS DATE) d, count(*) n, count(DISTINCT id) v FROM '{vl(root)}' "
        "WHERE route_tag IS NOT NULL AND read_time IS NOT NULL GROUP BY ALL").fetchall()
    got = {(r[0], r[1]): (r[2], r[3]) for r in q.approx_vehicles_per_route_day_query(spark, root).collect()}
    assert len(got) == len(exact)
    for route, d, n, v in exact:
        reads, est = got[(route, d)]
        assert reads == n
        assert abs(est - v) <= round(0.05 * v) or est == v


def _rank_ok(values, got, q_):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q_ * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_speed_quantiles_within_rank_bound(spark, root):
    df = pd.read_parquet(vl(root))
    df = df.dropna(subset=["route_tag", "read_time", "speed_kmhr"])
    df["hour"] = df["read_time"].dt.hour
    groups = {k: g["speed_kmhr"].tolist() for k, g in df.groupby(["route_tag", "hour"])}
    out = q.approx_speed_quantiles_query(spark, root).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r["route_tag"], r["hour"])]
        assert r["readings"] == len(vals)
        assert _rank_ok(vals, r["p50_kmhr"], 0.5) and _rank_ok(vals, r["p90_kmhr"], 0.9)


def test_travel_time_quantiles_within_rank_bound(spark, root):
    travel = q.segment_travel_times_query(spark, root).toPandas()
    groups = {k: g["travel_s"].tolist() for k, g in travel.groupby(["direction_tag", "from_stop", "to_stop"])}
    out = arrivals.travel_time_quantiles(q.segment_travel_times_query(spark, root)).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r["direction_tag"], r["from_stop"], r["to_stop"])]
        assert r["trips"] == len(vals) and _rank_ok(vals, r["p50_s"], 0.5) and _rank_ok(vals, r["p90_s"], 0.9)


def _km(lat1, lon1, lat2, lon2):
    a, b, c, d = map(math.radians, (lat1, lon1, lat2, lon2))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6373.0 * math.asin(math.sqrt(h))


def test_grouped_apply_equals_pandas(spark, root):
    got = {(r["id"], r["date"]): r for r in q.grouped_apply_query(spark, root).collect()}
    df = pd.read_parquet(vl(root))
    # Every row reaches a group, also those without an id or a time.
    assert sum(r["readings"] for r in got.values()) == len(df)
    df = df.dropna(subset=["id", "read_time"])
    df["date"] = df["read_time"].dt.date
    assert sum(None not in key for key in got) == df.groupby(["id", "date"]).ngroups
    for (vid, d), g in df.groupby(["id", "date"]):
        r, at = got[(vid, d)], g.sort_values(["read_time", "key"])[["lat", "lon"]].to_numpy()
        assert r["readings"] == len(g) and r["span_s"] == (g["read_time"].max() - g["read_time"].min()).total_seconds()
        assert r["distance_km"] == pytest.approx(sum(_km(*a, *b) for a, b in zip(at, at[1:]) if not np.isnan([*a, *b]).any()))
        assert r["mean_speed_kmhr"] == pytest.approx(g["speed_kmhr"].mean(), nan_ok=True)


def test_groups_of_any_size_come_in_ordered_pieces(spark):
    def check(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, largest, last, ordered = 0, 0, -1, True
        for p in pieces:
            rows, largest = rows + len(p), max(largest, len(p))
            ordered, last = ordered and p["v"].is_monotonic_increasing and p["v"].iloc[0] >= last, p["v"].iloc[-1]
        yield pd.DataFrame({"rows": [rows], "largest": [largest], "ordered": [ordered]})

    df = spark.range(3_000_000).select(F.when(F.col("id") % 100 == 0, F.col("id") % 7).alias("k"), (F.col("id") * 7919 % 3_000_017).alias("v"))
    out = grouped.grouped_apply(df, ["k"], check, "rows long, largest long, ordered boolean", order_by=["v"]).collect()
    assert len(out) == 8 and max(r["rows"] for r in out) == 2_970_000
    assert all(r["ordered"] and r["largest"] <= 10_000 for r in out)


def test_grouped_apply_sink_function(spark):
    seen = []
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v long")
    out = grouped.grouped_apply(df, ["k"], lambda p: pd.DataFrame({"k": [p["k"].iloc[0]], "s": [p["v"].sum()]}),
                                "k string, s long", sink=lambda res: seen.append(sorted(map(tuple, res.collect()))))
    assert seen == [[("a", 3), ("b", 5)]]
    assert out.count() == 2


def test_reading_anomaly_flags(spark):
    t0 = dt.datetime(2026, 3, 2, 8)
    rows = [
        ("1", None, None, 10, 44.0, -79.0, "v", None, "a", t0, "v_1"),
        ("1", None, None, 200, 44.0005, -79.0, "v", None, "a", t0 + dt.timedelta(minutes=1), "v_2"),
        ("1", None, None, 10, 44.3, -79.0, "v", None, "a", t0 + dt.timedelta(minutes=2), "v_3"),
    ]
    locations = spark.createDataFrame(rows, schemas.VEHICLE_LOCATIONS)
    stops = spark.createDataFrame([("s", None, 44.0, -79.0, "1", "d", 1, "s_d", "a")], schemas.STOPS)
    out = {r["key"]: (r["jump"], r["bad_speed"], r["off_route"]) for r in quality.reading_anomalies(locations, stops).collect()}
    assert out == {"v_2": (False, True, False), "v_3": (True, False, True)}


def test_anomalies_across_midnight_and_without_id_or_time(spark):
    late = dt.datetime(2026, 3, 2, 23, 59, 30)
    rows = [
        ("1", None, None, 10, 44.0, -79.0, "v", None, "a", late, "v_1"),
        ("1", None, None, 10, 44.3, -79.0, "v", None, "a", late + dt.timedelta(minutes=1), "v_2"),
        ("1", None, None, 200, 44.0, -79.0, None, None, "a", late, "n_1"),
        ("1", None, None, -1, 44.0, -79.0, "v", None, "a", None, "v_"),
    ]
    stops = spark.createDataFrame([("s", None, 44.0, -79.0, "1", "d", 1, "s_d", "a")], schemas.STOPS)
    found = quality.reading_anomalies(spark.createDataFrame(rows, schemas.VEHICLE_LOCATIONS), stops).collect()
    assert {r["key"]: (r["jump"], r["bad_speed"], r["off_route"]) for r in found} == {
        "v_2": (True, False, True), "n_1": (False, True, False), "v_": (False, True, False)}


def test_schedule_adherence_picks_nearest_time(spark):
    day = dt.date(2026, 3, 3)  # a Tuesday: weekday service
    est = spark.createDataFrame(
        [("v", "d", dt.datetime(2026, 3, 3, 8), "s", 1, 44.0, -79.0, dt.datetime(2026, 3, 3, 8, 7), day)],
        "vehicle_id string, direction_tag string, trip_id timestamp_ntz, stop_tag string, stop_order int, "
        "lat double, lon double, read_time timestamp_ntz, service_date date",
    )
    sched = spark.createDataFrame(
        [("c", cls, "r", "t", "North", "b", "s", ms, "", "a", f"k{i}", None)
         for i, (cls, ms) in enumerate([("wkd", 8 * 3600_000), ("wkd", 8 * 3600_000 + 600_000), ("sat", 8 * 3600_000 + 420_000)])],
        schemas.SCHEDULES,
    )
    dirs = spark.createDataFrame([("d", "t", "North", "r", None, "a")], schemas.DIRECTIONS)
    (r,) = arrivals.schedule_adherence(est, sched, dirs).collect()
    assert r["scheduled_time"] == dt.datetime(2026, 3, 3, 8, 10) and r["deviation_s"] == -180 and r["status"] == "early"


def test_warehouse_size_counts_bytes(spark, root):
    (r,) = q.warehouse_size_query(spark, root).collect()
    names = ["vehicle_locations", "routes", "directions", "stops", "vehicles"]
    total = sum(os.path.getsize(os.path.join(root, f"{n}.parquet")) for n in names)
    assert r["files"] == len(names) and r["size_mb"] == round(total / 1024 / 1024, 1)


def test_scan_table_binds_parameters(spark, root):
    df = scan_table(spark, vl(root), "SELECT count(*) AS n FROM t WHERE route_tag = :route", {"route": "9"})
    expected = duckdb.sql(f"SELECT count(*) FROM '{vl(root)}' WHERE route_tag = '9'").fetchall()[0][0]
    assert df.collect()[0]["n"] == expected


def test_database_reads_name_the_table_and_all_bounds():
    jdbc = {"url": "jdbc:x", "partitionColumn": "n", "lowerBound": 1, "upperBound": 9, "numPartitions": 4}
    assert jdbc_options("readings", jdbc) == {
        "url": "jdbc:x", "partitionColumn": "n", "lowerBound": "1", "upperBound": "9", "numPartitions": "4", "fetchsize": "1000", "dbtable": "readings"}
    assert jdbc_options("readings", {"url": "jdbc:x", "fetchsize": 5})["fetchsize"] == "5"
    with pytest.raises(ValueError, match="upperBound"):
        jdbc_options("readings", {k: v for k, v in jdbc.items() if k != "upperBound"})


def test_missing_profile_of_empty_table(spark):
    (r,) = reports.missing_data_profile(spark.createDataFrame([], schemas.VEHICLE_LOCATIONS)).collect()
    assert set(r.asDict().values()) == {0}


def test_busiest_routes_orders_by_reads(spark, root):
    out = q.busiest_routes_query(spark, root).collect()
    reads = [r["reads_taken"] for r in out]
    assert reads == sorted(reads, reverse=True)
    assert load_table(spark, root, "routes").filter(F.col("tag").isNotNull()).count() >= len(out)


def test_on_time_performance_counts_statuses(spark, root):
    adherence = q.schedule_adherence_query(spark, root)
    rows = adherence.select("route_tag", "service_date", "status").collect()
    expected = {}
    for r in rows:
        e = expected.setdefault((r["route_tag"], r["service_date"]), {"early": 0, "on_time": 0, "late": 0, "unmatched": 0})
        e[r["status"]] += 1
    out = arrivals.on_time_performance(adherence).collect()
    assert len(out) == len(expected)
    for r in out:
        e = expected[(r["route_tag"], r["service_date"])]
        assert (r["early"], r["on_time"], r["late"], r["unmatched"]) == (e["early"], e["on_time"], e["late"], e["unmatched"])
        assert r["passes"] == sum(e.values())
        matched = r["passes"] - e["unmatched"]
        assert r["on_time_share"] == (pytest.approx(e["on_time"] / matched, abs=1e-4) if matched else None)
