"""Travel-time tables, curves, corrected times and forecasts against plain calculations."""

import contextlib
import datetime as dt
import io
import math
import os
import statistics
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from transitflow.operators import travel_times
from transitflow.plans import jobs
from transitflow.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stop_times(spark, request):
    return q.daily_stop_times_query(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param)).cache()


def test_days_add_up_in_any_order_and_other_files_stay(spark, stop_times, tmp_path):
    days = [dt.date(2026, 3, d) for d in (9, 3, 4)]
    path = f"{tmp_path}/t"
    files = lambda: {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for d, _, names in os.walk(path) for n in names if "service_date" in d}
    jobs.write_travel_times(stop_times, path, days[:1])
    before = files()
    jobs.write_travel_times(stop_times, path, days[1:])
    jobs.write_travel_times(stop_times, path, days[1:])
    assert before.items() <= files().items()
    once = jobs.write_travel_times(stop_times, f"{tmp_path}/once", sorted(days))
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(spark.read.parquet(path).groupBy(*travel_times.DISTRIBUTION).agg({"trips": "sum"}).withColumnRenamed("sum(trips)", "trips")) == rows(once)


def test_densities_equal_plain_sums(stop_times):
    groups = defaultdict(list)
    times = travel_times.direction_times(stop_times)
    for r in times.collect():
        if r.travel_s > 0:
            groups[r.direction_tag, r.hour].append(r.travel_s)
    got = defaultdict(dict)
    for r in travel_times.travel_time_densities(times).collect():
        got[r.direction_tag, r.hour][r.travel_s] = r
    assert got.keys() == groups.keys()
    for key, t in groups.items():
        width = max(30, 1.06 * (statistics.stdev(t) if len(t) > 1 else 0) * len(t) ** -0.2)
        grid = [60 * k for k in range(math.ceil((min(t) - 3 * width) / 60), math.floor((max(t) + 3 * width) / 60) + 1)]
        weights = [sum(math.exp(-(g - x) ** 2 / (2 * width ** 2)) for x in t) for g in grid]
        assert sorted(got[key]) == grid
        for g, w in zip(grid, weights):
            r = got[key][g]
            assert r.trips == len(t) and math.isclose(r.bandwidth_s, width) and math.isclose(r.share, w / sum(weights), abs_tol=1e-12)


@settings(deadline=None)
@given(st.lists(st.integers(-50, 50), max_size=12))
def test_rising_is_the_closest_fit(values):
    got = travel_times.rising(np.array(values))
    # The fit at i is the highest, over starts up to i, of the lowest mean of a stretch that ends at i or later.
    want = [max(min(sum(values[j:k]) / (k - j) for k in range(i + 1, len(values) + 1)) for j in range(i + 1)) for i in range(len(values))]
    assert np.allclose(got, want)


def test_every_estimate_is_fitted(stop_times):
    trips = defaultdict(list)
    for r in travel_times.increasing_stop_times(stop_times).collect():
        trips[r.vehicle_id, r.direction_tag, r.trip_id].append((r.stop_order, r.observed_s, r.fitted_s))
    assert sum(map(len, trips.values())) == stop_times.filter("stop_order is not null").count()
    for rows in trips.values():
        fitted = [f for _, _, f in sorted(rows)]
        assert all(a <= b + 1e-9 for a, b in zip(fitted, fitted[1:]))
        assert math.isclose(sum(fitted), sum(o for _, o, _ in rows), abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_are_no_worse_than_the_plain_mean(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [r for r in travel_times.stretch_times(q.daily_stop_times_query(spark, root)).collect() if r.travel_s > 0]
    old = [r for r in rows if r.service_date < dt.date(2026, 3, 12)]
    means = defaultdict(list)
    for r in old:
        means[r.direction_tag, r.from_order].append(r.travel_s)
    overall = statistics.mean(r.travel_s for r in old)
    got = q.forecast_travel_times_query(spark, root).collect()
    assert len(got) == len(rows) - len(old) and all(r.forecast_s >= 0 for r in got)
    error = lambda guess: math.sqrt(statistics.mean((guess(r) - r.travel_s) ** 2 for r in got))
    plain = error(lambda r: statistics.mean(means[r.direction_tag, r.from_order] or [overall]))
    assert error(lambda r: r.forecast_s) < 1.01 * plain


def test_stretches_join_all_stops_of_the_next_order_in_one_shuffle(spark):
    rows = [("v", "d", order, tag, minute) for order, tag, minute in [(1, "a", 0), (2, "b", 1), (2, "c", 2), (4, "e", 9), (None, "x", 3)]]
    stop_times = spark.createDataFrame(rows, "vehicle_id string, direction_tag string, stop_order int, stop_tag string, minute int").selectExpr(
        "*", "timestamp_ntz'2024-01-30 08:00:00' trip_id", "date'2024-01-30' service_date", "timestampadd(minute, minute, timestamp_ntz'2024-01-30 08:00:00') read_time")
    out = travel_times.stretch_times(stop_times)
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        out.explain()
    assert text.getvalue().count("Exchange") == 1
    assert sorted((r.from_stop, r.to_stop, r.from_order, r.travel_s) for r in out.collect()) == [("a", "b", 1, 60), ("a", "c", 1, 120)]
