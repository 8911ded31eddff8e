"""Estimating when each trip passed each stop of its direction, and what follows from it.

For a group (vehicle, direction, trip) and a stop, the estimate is the inverse-distance
weighted mean time of the 3 readings nearest to the stop by |dlat| + |dlon| in raw
degrees (ties to the earlier reading); if any of the three sits exactly on the stop,
the mean time of those. Times are seconds after the group's first reading, rounded half
up, so an estimate never leaves the trip's time range.

Instead of joining every reading to every stop and ranking (readings x stops rows),
each group's readings are collected into one array (bounded: one reading per vehicle
and minute), the direction's stops are joined to the group, and the 3 nearest are
picked inside the row with ``array_sort`` + ``slice``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 3
GROUP = ["vehicle_id", "direction_tag", "trip_id"]
# Estimated stop passes that one task of a report sorts.
TASK_PASSES = 500_000


def pass_tasks(stop_times: DataFrame) -> int:
    """Tasks for reports on ``stop_times``: their number follows the estimates, so one task's memory doesn't grow with them.

    The estimates are counted, which reads next to nothing of a stored table.
    """
    return max(stop_times.sparkSession.sparkContext.defaultParallelism, stop_times.count() // TASK_PASSES + 1)


def _nearest(readings: Column, lat: Column, lon: Column, k: int) -> Column:
    """The ``k`` readings nearest to (lat, lon) as (d, t) structs, nearest first, ties to the earlier time."""
    return F.slice(
        F.array_sort(
            F.transform(
                readings,
                lambda r: F.struct(
                    (F.abs(r.getField("lat") - lat) + F.abs(r.getField("lon") - lon)).alias("d"),
                    r.getField("t").alias("t"),
                ),
            )
        ),
        1,
        k,
    )


def _estimate(near: Column) -> Column:
    """Seconds offset from the nearest readings: mean of exact hits, else inverse-distance weighted mean."""
    exact = F.filter(near, lambda x: x.getField("d") == F.lit(0.0))
    hits = F.aggregate(
        exact, F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("t")),
        lambda acc, x: F.struct((acc.getField("n") + F.lit(1.0)).alias("n"), (acc.getField("t") + x.getField("t")).alias("t")),
    )
    sums = F.aggregate(
        near,
        F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wt")),
        lambda acc, x: F.struct(
            (acc.getField("w") + F.lit(1.0) / x.getField("d")).alias("w"),
            (acc.getField("wt") + x.getField("t") * (F.lit(1.0) / x.getField("d"))).alias("wt"),
        ),
    )
    return F.when(hits.getField("n") > 0, hits.getField("t") / hits.getField("n")).otherwise(
        sums.getField("wt") / sums.getField("w")
    )


def predict_stop_times(trips: DataFrame, stops: DataFrame, k: int = NEIGHBOURS, extra_keys: list[str] | None = None) -> DataFrame:
    """Estimated passing time of every stop of the direction, per (vehicle, direction, trip).

    Groups with fewer than ``k`` readings or a null coordinate are skipped, as are groups
    whose direction has no stops or a stop without coordinates.
    """
    keys = GROUP + list(extra_keys or [])
    groups = trips.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("read_time").alias("_t0"),
        F.bool_and(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("_ok"),
        F.collect_list(F.struct("lat", "lon", "read_time")).alias("_rs"),
    ).filter((F.col("_n") >= k) & F.col("_ok"))
    offsets = F.transform(
        F.col("_rs"),
        lambda r: F.struct(
            r.getField("lat").alias("lat"),
            r.getField("lon").alias("lon"),
            (F.timestamp_diff("MICROSECOND", F.col("_t0"), r.getField("read_time")) / F.lit(1e6)).alias("t"),
        ),
    )
    groups = groups.select(*keys, "_t0", offsets.alias("_rs"))

    s = stops.select(
        F.col("direction_tag").alias("_dir"), F.col("tag").alias("stop_tag"),
        F.col("stop_along_direction").alias("stop_order"), "lat", "lon",
    )
    complete = s.groupBy("_dir").agg(F.bool_and(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("_all"))
    s = s.join(complete.filter("_all").select("_dir"), "_dir", "left_semi")
    joined = groups.join(s, groups["direction_tag"] == s["_dir"])
    # The sorted neighbours are a column of their own, so the sort runs once per stop row.
    near = joined.withColumn("_near", _nearest(F.col("_rs"), F.col("lat"), F.col("lon"), k)).drop("_rs")
    secs = F.floor(_estimate(F.col("_near")) + F.lit(0.5)).cast("long")
    out = near.select(
        *GROUP, "stop_tag", F.col("stop_order").cast("int"), "lat", "lon",
        F.timestamp_add("SECOND", secs, F.col("_t0")).alias("read_time"),
        *[c for c in keys if c not in GROUP],
    )
    return out


def segment_travel_times(stop_times: DataFrame) -> DataFrame:
    """Seconds between the estimates at consecutive stop orders of each trip (may be 0 or negative).

    With ``service_date`` present it joins on it too (a trip belongs to one day): the
    estimates are then already partitioned by the join's leading keys, both sides share
    one shuffle of the readings, and the self-join adds no exchange.
    """
    keys = GROUP + (["service_date"] if "service_date" in stop_times.columns else [])
    a = stop_times.select(*keys, F.col("stop_tag").alias("from_stop"), F.col("stop_order").alias("from_order"),
                          F.col("read_time").alias("_t1"))
    b = stop_times.select(*keys, F.col("stop_tag").alias("to_stop"), (F.col("stop_order") - 1).alias("from_order"),
                          F.col("read_time").alias("_t2"))
    pairs = a.join(b, keys + ["from_order"])
    return pairs.select(
        *GROUP, "from_stop", "to_stop", F.col("from_order").cast("int"),
        F.timestamp_diff("SECOND", F.col("_t1"), F.col("_t2")).cast("long").alias("travel_s"),
    )


def stop_headways(stop_times: DataFrame) -> DataFrame:
    """Seconds since the previous estimated pass at the same stop, direction and service day."""
    w = Window.partitionBy("direction_tag", "stop_tag", "service_date").orderBy("read_time", "vehicle_id", "trip_id")
    prev = F.lag("read_time").over(w)
    return stop_times.select(
        "direction_tag", "stop_tag", "service_date", "vehicle_id", "trip_id", "read_time",
        F.timestamp_diff("SECOND", prev, F.col("read_time")).cast("long").alias("headway_s"),
    )


def travel_time_quantiles(travel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per stop pair of a direction: trips and approximate median / 90th percentile travel seconds."""
    out = travel.groupBy("direction_tag", "from_stop", "to_stop").agg(
        F.count(F.lit(1)).alias("trips"), F.percentile_approx("travel_s", [0.5, 0.9], accuracy).alias("_q")
    )
    return out.select(
        "direction_tag", "from_stop", "to_stop", "trips",
        F.col("_q")[0].cast("long").alias("p50_s"), F.col("_q")[1].cast("long").alias("p90_s"),
    )


# Service class of the published timetable for each day of the week (Spark's dayofweek: 1 = Sunday).
SERVICE_CLASS_BY_WEEKDAY = {1: "sun", 2: "wkd", 3: "wkd", 4: "wkd", 5: "wkd", 6: "wkd", 7: "sat"}
EARLY_S = -60
LATE_S = 300
# A pass further than this from any published time ran outside the timetable.
MATCH_S = 1800


def current_timetables(schedules: DataFrame, version: list[str]) -> DataFrame:
    """The rows of each route's latest timetable; ``version`` orders the timetables of a route.

    Timetable keys are positional, so rows of an earlier and longer one would otherwise stay in use.
    """
    latest = schedules.groupBy(F.col("route_tag").alias("_route")).agg(F.max(F.struct(*version)).alias("_latest"))
    same = schedules["route_tag"].eqNullSafe(latest["_route"]) & F.struct(*[schedules[c] for c in version]).eqNullSafe(latest["_latest"])
    return schedules.join(latest, same, "left_semi")


def schedule_adherence(stop_times: DataFrame, schedules: DataFrame, directions: DataFrame) -> DataFrame:
    """Each estimated stop pass against the nearest published time at that stop.

    Estimates take the route and heading of their direction; the timetable rows of that
    route, heading, stop and the calendar day's service class give the scheduled times
    (``epoch_time`` is milliseconds after midnight; ``-1`` means the stop is not timed).
    Times within ``MATCH_S`` of midnight are also offered to the neighbouring day. The nearest time is found as-of style: both sides are put in one
    time-ordered window per (route, heading, stop, day) and each estimate looks at the
    closest timetable row before and after it, so no estimate is paired with every
    scheduled time. ``deviation_s`` is positive when late; status is early (< -60 s),
    late (> 300 s) or on_time. A pass with no published time within ``MATCH_S`` stays,
    with status unmatched and no deviation.
    """
    dirs = directions.select(F.col("tag").alias("direction_tag"), "route_tag", F.col("name").alias("heading")).dropDuplicates(
        ["direction_tag"]
    )
    cls = F.lit(None).cast("string")
    for dow, name in SERVICE_CLASS_BY_WEEKDAY.items():
        cls = F.when(F.dayofweek("_day") == dow, F.lit(name)).otherwise(cls)
    est = stop_times.join(dirs, "direction_tag", "left").select(
        "route_tag", "heading", "stop_tag", "service_date", F.to_date("read_time").alias("_day"), "vehicle_id", "direction_tag",
        "trip_id", F.col("read_time").alias("t"), F.lit(False).alias("_sched"),
    )
    near_days = F.explode(F.array(*[F.date_add("_day", k) for k in (-1, 0, 1)])).alias("_day")
    days = est.select("_day").distinct().select(near_days).distinct().select("_day", cls.alias("service_class"))
    timed = schedules.filter(F.col("epoch_time") >= 0).select(
        "route_tag", F.col("direction_name").alias("heading"), "stop_tag", "service_class", "epoch_time"
    ).distinct()
    sched = timed.join(days, "service_class").select(
        "route_tag", "heading", "stop_tag", F.lit(None).cast("date").alias("service_date"), "_day",
        F.lit(None).cast("string").alias("vehicle_id"), F.lit(None).cast("string").alias("direction_tag"),
        F.lit(None).cast("timestamp_ntz").alias("trip_id"),
        F.timestamp_add("MILLISECOND", F.col("epoch_time"), F.to_timestamp_ntz(F.col("_day").cast("string"))).alias("t"),
        F.lit(True).alias("_sched"),
    )
    reach = F.array_distinct(F.array(*[F.to_date(F.timestamp_add("SECOND", F.lit(s), F.col("t"))) for s in (-MATCH_S, 0, MATCH_S)]))
    sched = sched.withColumn("_day", F.explode(reach)).distinct()
    part = ["route_tag", "heading", "stop_tag", "_day"]
    both = est.unionByName(sched).repartition(pass_tasks(stop_times), *part)
    # Both windows only grow as they move on, so their work is linear in the rows.
    before = Window.partitionBy(*part).orderBy(F.col("t"), F.col("_sched").desc()).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*part).orderBy(F.col("t").desc(), F.col("_sched").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sched_t = F.when(F.col("_sched"), F.col("t"))
    near = both.withColumn("_prev", F.last(sched_t, ignorenulls=True).over(before)).withColumn(
        "_next", F.last(sched_t, ignorenulls=True).over(after)
    ).filter(~F.col("_sched"))
    d_prev = F.timestamp_diff("SECOND", F.col("_prev"), F.col("t"))
    d_next = F.timestamp_diff("SECOND", F.col("_next"), F.col("t"))
    best = F.when(F.col("_prev").isNull(), F.col("_next")).when(F.col("_next").isNull(), F.col("_prev")).when(
        F.abs(d_prev) <= F.abs(d_next), F.col("_prev")
    ).otherwise(F.col("_next"))
    out = near.withColumn("scheduled_time", F.when(F.abs(F.timestamp_diff("SECOND", best, F.col("t"))) <= MATCH_S, best))
    dev = F.timestamp_diff("SECOND", F.col("scheduled_time"), F.col("t")).cast("long")
    status = F.when(dev.isNull(), "unmatched").when(dev < EARLY_S, "early").when(dev > LATE_S, "late").otherwise("on_time")
    return out.select(
        "route_tag", "direction_tag", "heading", "stop_tag", "service_date", "vehicle_id", "trip_id",
        F.col("t").alias("estimated_time"), "scheduled_time", dev.alias("deviation_s"), status.alias("status"),
    )


def on_time_performance(adherence: DataFrame) -> DataFrame:
    """Per route and service day: estimated stop passes compared with the timetable and the share on time.

    Counts early, on-time, late and unmatched passes (see ``schedule_adherence``), the
    share of matched passes on time and the median deviation (approximate, mergeable partial aggregates).
    """
    out = adherence.groupBy("route_tag", "service_date").agg(
        F.count(F.lit(1)).alias("passes"),
        F.count_if(F.col("status") == "early").alias("early"),
        F.count_if(F.col("status") == "on_time").alias("on_time"),
        F.count_if(F.col("status") == "late").alias("late"),
        F.count_if(F.col("status") == "unmatched").alias("unmatched"),
        F.percentile_approx("deviation_s", 0.5).alias("median_deviation_s"),
    )
    return out.select(
        "route_tag", "service_date", "passes", "early", "on_time", "late", "unmatched",
        F.round(F.try_divide(F.col("on_time"), F.col("passes") - F.col("unmatched")), 4).alias("on_time_share"),
        F.col("median_deviation_s").cast("long"),
    )
