"""Cutting vehicle readings into trips.

Rules, per vehicle in (read_time, key) order:

1. Repair direction tags in one pass: a reading with both a previous and a next reading
   whose tags agree (null equal to null) takes that tag; first and last readings keep
   theirs. Two missing neighbours therefore erase a good tag.
2. Drop readings whose repaired tag is missing.
3. A reading starts a trip when its vehicle has no earlier reading with the same tag, or
   the latest such reading is ``gap_s`` (600) seconds or more before it.
4. A reading belongs to the trip begun by its vehicle's latest start (of any tag), so a
   vehicle that returns to a direction within 600 s stays in its current trip.
5. A trip is named by its earliest time and kept in the interval ``[left, right)`` that
   holds its latest time, if that differs from its start.

Intervals are processed with padding ``offset`` on each side. Every window is
partitioned by (interval, vehicle), so the whole chain needs one shuffle; keys are
per vehicle and minute, so a window partition holds at most one reading per minute of
the padded interval and cannot grow with the fleet or the history. The number of tasks
follows the number of readings, so one task's memory doesn't grow with them either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.functions.times import ntz

TRIP_GAP_S = 600
DAY_S = 86400
# Readings, copies for padded intervals included, that one task cuts into trips.
TASK_READINGS = 500_000


def _repair(df: DataFrame, part: list[str]) -> DataFrame:
    w = Window.partitionBy(*part, "id").orderBy("read_time", "key")
    prev_tag, next_tag = F.lag("direction_tag").over(w), F.lead("direction_tag").over(w)
    has_prev = F.lag("read_time").over(w).isNotNull()
    has_next = F.lead("read_time").over(w).isNotNull()
    repaired = F.when(has_prev & has_next & prev_tag.eqNullSafe(next_tag), prev_tag).otherwise(F.col("direction_tag"))
    return df.withColumn("repaired_tag", repaired)


def repair_direction_tags(locations: DataFrame) -> DataFrame:
    """Each reading with its original and repaired direction tag (see rule 1), over a vehicle's whole history.

    A window over all of a vehicle's readings would grow with the history, so windows
    are per (vehicle, day) -- at most 1,440 keyed readings -- and the neighbours across
    midnight come from a summary with one row per vehicle and day (its first and last
    tag), windowed per vehicle.
    """
    rows = locations.filter(F.col("id").isNotNull() & F.col("read_time").isNotNull()).select(
        "key", "id", "read_time", "direction_tag", F.to_date("read_time").alias("_day")
    )
    w = Window.partitionBy("id", "_day").orderBy("read_time", "key")
    whole_day = Window.partitionBy("id", "_day")
    inner = rows.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(whole_day).alias("_cnt"),
        F.lag("direction_tag").over(w).alias("_prev"),
        F.lead("direction_tag").over(w).alias("_next"),
    )
    first = inner.filter(F.col("_rn") == 1).select("id", "_day", F.col("direction_tag").alias("_first"))
    last = inner.filter(F.col("_rn") == F.col("_cnt")).select("id", "_day", F.col("direction_tag").alias("_last"))
    days = first.join(last, ["id", "_day"])
    wd = Window.partitionBy("id").orderBy("_day")
    edges = days.select(
        "id", "_day",
        F.lag("_last").over(wd).alias("_prev_day_last"), F.lag("_day").over(wd).isNotNull().alias("_has_prev_day"),
        F.lead("_first").over(wd).alias("_next_day_first"), F.lead("_day").over(wd).isNotNull().alias("_has_next_day"),
    )
    joined = inner.join(edges, ["id", "_day"])
    at_start, at_end = F.col("_rn") == 1, F.col("_rn") == F.col("_cnt")
    prev_tag = F.when(at_start, F.col("_prev_day_last")).otherwise(F.col("_prev"))
    next_tag = F.when(at_end, F.col("_next_day_first")).otherwise(F.col("_next"))
    has_prev = F.when(at_start, F.col("_has_prev_day")).otherwise(F.lit(True))
    has_next = F.when(at_end, F.col("_has_next_day")).otherwise(F.lit(True))
    repaired = F.when(has_prev & has_next & prev_tag.eqNullSafe(next_tag), prev_tag).otherwise(F.col("direction_tag"))
    return joined.select("key", "id", "read_time", "direction_tag", repaired.alias("repaired_tag"))


def _segment(rows: DataFrame, part: list[str], gap_s: int) -> DataFrame:
    """Rules 1-5 within each ``part`` group; rows carry ``_left`` / ``_right`` bounds."""
    repaired = _repair(rows, part).filter(F.col("repaired_tag").isNotNull())
    w_tag = Window.partitionBy(*part, "id", "repaired_tag").orderBy("read_time", "key")
    prev_same = F.lag("read_time").over(w_tag)
    start = prev_same.isNull() | (F.timestamp_diff("SECOND", prev_same, F.col("read_time")) >= gap_s)
    flagged = repaired.withColumn("_start", start.cast("int"))
    w_id = Window.partitionBy(*part, "id").orderBy("read_time", "key").rowsBetween(Window.unboundedPreceding, 0)
    numbered = flagged.withColumn("_trip", F.sum("_start").over(w_id))
    w_trip = Window.partitionBy(*part, "id", "_trip")
    bounded = numbered.withColumn("trip_id", F.min("read_time").over(w_trip)).withColumn(
        "_end", F.max("read_time").over(w_trip)
    )
    kept = bounded.filter(
        (F.col("_end") >= F.col("_left")) & (F.col("_end") < F.col("_right")) & (F.col("_end") != F.col("trip_id"))
    )
    return kept.select(
        *part, F.col("id").alias("vehicle_id"), F.col("repaired_tag").alias("direction_tag"), "lat", "lon",
        "read_time", "trip_id",
    ).distinct()


def segment_trips(
    locations: DataFrame, left: dt.datetime, right: dt.datetime, offset_hours: float = 3, gap_s: int = TRIP_GAP_S
) -> DataFrame:
    """Readings of the trips ending in ``[left, right)``: vehicle_id, direction_tag, lat, lon, read_time, trip_id."""
    pad = dt.timedelta(hours=offset_hours)
    rows = locations.filter(
        F.col("id").isNotNull() & (F.col("read_time") >= ntz(left - pad)) & (F.col("read_time") < ntz(right + pad))
    ).select("id", "key", "read_time", "lat", "lon", "direction_tag")
    rows = rows.withColumn("_left", ntz(left)).withColumn("_right", ntz(right))
    return _segment(rows, [], gap_s)


def _interval_index(seconds: Column, length_s: int) -> Column:
    return F.floor(seconds / F.lit(float(length_s))).cast("long")


def _copied(rows: DataFrame, index: str, first: dt.datetime, count: int, length_s: int, pad_s: int) -> DataFrame:
    """Every reading once for each of ``count`` intervals whose padded range holds it, with the interval's ``index`` and bounds."""
    secs = F.timestamp_diff("SECOND", ntz(first), F.col("read_time"))
    lo = F.greatest(_interval_index(secs - pad_s, length_s) - 1, F.lit(0).cast("long"))
    hi = F.least(_interval_index(secs + pad_s, length_s) + 1, F.lit(count - 1).cast("long"))
    copies = rows.withColumn(index, F.explode(F.sequence(lo, hi)))
    start = F.timestamp_add("SECOND", F.col(index) * length_s, ntz(first))
    copies = copies.withColumn("_left", start).withColumn("_right", F.timestamp_add("SECOND", F.lit(length_s), start))
    return copies.filter(
        (F.col("read_time") >= F.timestamp_add("SECOND", F.lit(-pad_s), F.col("_left")))
        & (F.col("read_time") < F.timestamp_add("SECOND", F.lit(pad_s), F.col("_right")))
    )


def segment_trips_by_interval(
    locations: DataFrame,
    first: dt.datetime,
    last: dt.datetime,
    length: dt.timedelta,
    offset_hours: float = 3,
    gap_s: int = TRIP_GAP_S,
    label: str = "interval_start",
    label_of=None,
) -> DataFrame:
    """``segment_trips`` for every interval ``[first + k*length, first + (k+1)*length)`` up to ``last``, in one job.

    Equals the union of separate runs, one per interval, each with its own padding: a
    reading is copied into every interval whose padded range holds it (at most
    ``1 + ceil(2 * offset / length)`` copies), and all windows are partitioned by
    (interval, vehicle). Short intervals are shuffled by the day, and copied after the shuffle.
    The readings are counted first, to set the number of tasks. Adds column ``label`` with the interval start, or with
    ``label_of(start)`` (which must be distinct per interval, such as the date of daily
    intervals); the windows are partitioned by that column, so later groupings that
    include it and the vehicle need no further shuffle.
    """
    pad = dt.timedelta(hours=offset_hours)
    length_s = int(length.total_seconds())
    pad_s = int(pad.total_seconds())
    count = int((last - first).total_seconds() // length_s) + 1
    rows = locations.filter(
        F.col("id").isNotNull()
        & (F.col("read_time") >= ntz(first - pad))
        & (F.col("read_time") < ntz(first + count * length + pad))
    ).select("id", "key", "read_time", "lat", "lon", "direction_tag")
    copies = rows.count() * (length_s + 2 * pad_s) / length_s
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, int(copies // TASK_READINGS) + 1)
    start = label_of(F.col("_left")) if label_of else F.col("_left")
    together = DAY_S // length_s
    if together > 1:
        days = _copied(rows, "_day", first, -(-count // together), together * length_s, pad_s).repartition(tasks, "_day", "id")
        inside = _copied(days, "_k", first, count, length_s, pad_s).filter(F.floor(F.col("_k") / F.lit(together)) == F.col("_day"))
        out = _segment(inside.withColumn(label, start), ["_day", label], gap_s)
    else:
        inside = _copied(rows, "_k", first, count, length_s, pad_s)
        out = _segment(inside.withColumn(label, start).repartition(tasks, label, "id"), [label], gap_s)
    return out.select("vehicle_id", "direction_tag", "lat", "lon", "read_time", "trip_id", label)


def trips_by_day(locations: DataFrame, first_day: dt.date, last_day: dt.date, offset_hours: float = 3) -> DataFrame:
    """Trips of every service day from ``first_day`` to ``last_day``, with ``service_date``."""
    first = dt.datetime(first_day.year, first_day.month, first_day.day)
    last = dt.datetime(last_day.year, last_day.month, last_day.day)
    return segment_trips_by_interval(
        locations, first, last, dt.timedelta(days=1), offset_hours, label="service_date", label_of=F.to_date
    )


def trip_summary(trips: DataFrame) -> DataFrame:
    """Per trip: end time, readings, directions covered and duration in seconds."""
    out = trips.groupBy("vehicle_id", "trip_id", "service_date").agg(
        F.max("read_time").alias("trip_end"),
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("direction_tag").alias("directions"),
    )
    return out.select(
        "vehicle_id", "trip_id", "trip_end", "readings", "directions",
        F.timestamp_diff("SECOND", F.col("trip_id"), F.col("trip_end")).cast("long").alias("duration_s"),
        "service_date",
    )


def vehicle_service_hours(summary: DataFrame) -> DataFrame:
    """Per vehicle and service day: trips, seconds in trips, first start and last end."""
    out = summary.groupBy("vehicle_id", "service_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("duration_s").cast("long").alias("service_s"),
        F.min("trip_id").alias("first_start"),
        F.max("trip_end").alias("last_end"),
    )
    return out.select("vehicle_id", "service_date", "trips", "service_s", "first_start", "last_end")


def trips_per_route_day(trips: DataFrame, directions: DataFrame) -> DataFrame:
    """Trip legs (vehicle, direction, trip) and vehicles per route and service day."""
    legs = trips.select("vehicle_id", "direction_tag", "trip_id", "service_date").distinct()
    d = directions.select(F.col("tag").alias("direction_tag"), "route_tag").dropDuplicates(["direction_tag"])
    joined = legs.join(d, "direction_tag")
    return joined.groupBy("route_tag", "service_date").agg(
        F.count(F.lit(1)).alias("legs"), F.countDistinct("vehicle_id").alias("vehicles")
    )
