"""Observed travel times: their distribution by hour, slowdowns, smooth curves and corrected stop times.

All of it starts from stop-time estimates (see ``arrivals``). A stretch is the way from one
stop of a direction to the next; a direction's whole time runs from its first estimated
stop to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.operators.arrivals import GROUP, pass_tasks

BIN_S = 30
DISTRIBUTION = ["level", "direction_tag", "from_order", "from_stop", "to_stop", "hour", "bin_s"]
# A stretch is slow when its median is at least this many times, and this many seconds over, the usual one.
SLOW_FACTOR = 2.0
SLOW_MARGIN_S = 60.0
GRID_S = 60
SMALLEST_BANDWIDTH_S = 30.0


def _seconds(start: str, end: str) -> Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end)).cast("long")


def stretch_times(stop_times: DataFrame) -> DataFrame:
    """``travel_s`` from every stop order n to n + 1 of each trip, with its ``service_date`` and ``hour`` of departure.

    Each estimate finds those of the next order in a window over its trip, so the estimates are shuffled once.
    """
    keys = [*GROUP, "service_date"]
    following = Window.partitionBy(*keys).orderBy("stop_order").rangeBetween(1, 1)
    placed = stop_times.filter(" and ".join(f"{c} is not null" for c in [*keys, "stop_order"])).select(*keys, "stop_order", "stop_tag", "read_time")
    # A vehicle passes few enough stops of a direction, even in years, to stay in one task.
    placed = placed.repartition(pass_tasks(stop_times), "vehicle_id", "direction_tag")
    pairs = placed.withColumn("_next", F.collect_list(F.struct("stop_tag", "read_time")).over(following)).withColumn("_next", F.explode("_next"))
    return pairs.select(
        *keys, F.col("stop_order").cast("int").alias("from_order"), F.col("stop_tag").alias("from_stop"), F.col("_next.stop_tag").alias("to_stop"),
        F.hour("read_time").alias("hour"), _seconds("read_time", "_next.read_time").alias("travel_s"))


def direction_times(stop_times: DataFrame) -> DataFrame:
    """``travel_s`` from the first to the last estimated stop order of each trip, if they differ; columns as in ``stretch_times``.

    Finding the ends sorts the estimates by trip. They are shuffled by trip first: a stored file
    packs so many estimates that a task would need gigabytes to sort what it scans.
    """
    keys = [*GROUP, "service_date"]
    at = F.struct("stop_order", "stop_tag", "read_time")
    placed = stop_times.filter(F.col("stop_order").isNotNull()).select(*keys, "stop_order", "stop_tag", "read_time")
    placed = placed.repartition(pass_tasks(stop_times), *keys)
    ends = placed.groupBy(*keys).agg(F.min(at).alias("a"), F.max(at).alias("b"))
    ends = ends.filter("a.stop_order < b.stop_order").select("*", F.col("a.read_time").alias("_t1"), F.col("b.read_time").alias("_t2"))
    return ends.select(*GROUP, "service_date", F.col("a.stop_order").cast("int").alias("from_order"), F.col("a.stop_tag").alias("from_stop"),
                       F.col("b.stop_tag").alias("to_stop"), F.hour("_t1").alias("hour"), _seconds("_t1", "_t2").alias("travel_s"))


def daily_distributions(stop_times: DataFrame) -> DataFrame:
    """Trips per 30 s of travel time for each service day: mergeable counts that add up over days."""
    times = stretch_times(stop_times).withColumn("level", F.lit("segment")).unionByName(direction_times(stop_times).withColumn("level", F.lit("direction")))
    binned = times.withColumn("bin_s", (F.floor(F.col("travel_s") / F.lit(float(BIN_S))) * BIN_S).cast("long"))
    return binned.groupBy(*DISTRIBUTION, "service_date").agg(F.count(F.lit(1)).alias("trips"))


def all_days(daily: DataFrame) -> DataFrame:
    """The distribution over all service days of a ``daily_distributions`` table."""
    return daily.groupBy(*DISTRIBUTION).agg(F.sum("trips").cast("long").alias("trips"))


def network_slowdowns(stop_times: DataFrame) -> DataFrame:
    """Stretches whose median travel time in one hour of a day was far above the usual one of that hour.

    Times are first counted by the second. The medians of an hour and of all days come from those
    counts and are exact, and the single times are shuffled once.
    """
    place = ["direction_tag", "from_order", "hour"]
    counts = stretch_times(stop_times).filter("travel_s > 0").groupBy(*place, "service_date", "travel_s").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("from_stop", "to_stop")).alias("stops"))
    median = F.percentile("travel_s", 0.5, F.col("n"))
    hours = counts.groupBy(*place, "service_date").agg(F.min("stops").alias("stops"), F.sum("n").cast("long").alias("trips"), median.alias("median_s"))
    usual = counts.groupBy(*place).agg(median.alias("usual_s"))
    slow = hours.join(usual, place).filter(
        (F.col("median_s") >= SLOW_FACTOR * F.col("usual_s")) & (F.col("median_s") >= F.col("usual_s") + SLOW_MARGIN_S))
    return slow.select("direction_tag", "from_order", "stops.from_stop", "stops.to_stop", "service_date", "hour", "trips", "median_s", "usual_s")


def travel_time_densities(times: DataFrame) -> DataFrame:
    """A smooth curve of ``times`` (direction_tag, hour, travel_s) above 0, on a grid of whole minutes.

    Every time adds a bell curve whose width follows the spread of its group (Silverman's rule, at
    least 30 s). Equal times are counted first, so a group holds at most one entry per second.
    """
    group = ["direction_tag", "hour"]
    counts = times.filter("travel_s > 0").groupBy(*group, "travel_s").agg(F.count(F.lit(1)).alias("n"))
    mean = counts.groupBy(*group).agg(
        F.collect_list(F.struct("travel_s", "n")).alias("times"), F.sum("n").alias("trips"), F.min("travel_s").alias("low"), F.max("travel_s").alias("high"),
        (F.sum(F.col("travel_s") * F.col("n")) / F.sum("n")).alias("mean"))
    squares = F.aggregate("times", F.lit(0.0), lambda total, x: total + x["n"] * F.pow(x["travel_s"] - F.col("mean"), F.lit(2.0)))
    spread = F.when(F.col("trips") > 1, F.sqrt(squares / (F.col("trips") - 1))).otherwise(F.lit(0.0))
    wide = mean.withColumn("bandwidth_s", F.greatest(F.lit(1.06) * spread * F.pow(F.col("trips").cast("double"), F.lit(-0.2)), F.lit(SMALLEST_BANDWIDTH_S)))
    first = F.ceil((F.col("low") - 3 * F.col("bandwidth_s")) / GRID_S)
    last = F.floor((F.col("high") + 3 * F.col("bandwidth_s")) / GRID_S)
    grid = F.transform(F.sequence(first.cast("long"), last.cast("long")), lambda k: F.struct((k * GRID_S).alias("travel_s"), F.aggregate(
        "times", F.lit(0.0), lambda total, x: total + x["n"] * F.exp(-F.pow(k * GRID_S - x["travel_s"], F.lit(2.0)) / (2 * F.pow("bandwidth_s", F.lit(2.0))))).alias("weight")))
    curves = wide.select(*group, "trips", "bandwidth_s", grid.alias("grid"))
    curves = curves.withColumn("total", F.aggregate("grid", F.lit(0.0), lambda total, g: total + g["weight"]))
    return curves.select(*group, "trips", "bandwidth_s", "total", F.explode("grid").alias("g")).select(
        *group, "g.travel_s", F.col("trips").cast("long"), "bandwidth_s", (F.col("g.weight") / F.col("total")).alias("share"))


def rising(values: np.ndarray) -> np.ndarray:
    """The never decreasing numbers closest to ``values`` in squares: neighbours out of order share their mean."""
    sums, sizes = [], []
    for value in values.tolist():
        total, size = value, 1
        while sums and sums[-1] * size > total * sizes[-1]:
            total, size = total + sums.pop(), size + sizes.pop()
        sums.append(total)
        sizes.append(size)
    return np.repeat(np.array(sums, float) / np.array(sizes), sizes)


def increasing_stop_times(stop_times: DataFrame) -> DataFrame:
    """Each estimate in seconds after its trip's start, and the closest times that never decrease along the trip.

    A trip has at most as many estimates as its direction has stops, so it is one short list.
    """

    @F.arrow_udf("array<double>")
    def fitted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for trips in batches:
            yield pa.array([rising(np.array(trip)) for trip in trips.to_pylist()], pa.list_(pa.float64()))

    known = stop_times.filter(F.col("stop_order").isNotNull()).select(*GROUP, F.struct(
        F.col("stop_order").cast("int").alias("stop_order"), _seconds("trip_id", "read_time").alias("observed_s"), "stop_tag").alias("x"))
    trips = known.repartition(pass_tasks(stop_times), *GROUP).groupBy(*GROUP).agg(F.array_sort(F.collect_list("x")).alias("xs"))
    found = trips.withColumn("fitted", fitted(F.col("xs.observed_s")))
    return found.select(*GROUP, F.explode(F.arrays_zip("xs", "fitted")).alias("r")).select(
        *GROUP, "r.xs.stop_tag", "r.xs.stop_order", "r.xs.observed_s", F.col("r.fitted").alias("fitted_s"))


def vehicle_bunching(stop_times: DataFrame, close_s: int = 120, least_stops: int = 3) -> DataFrame:
    """Episodes in which two vehicles of a direction followed each other closely over several stops in a row."""
    tasks, place = pass_tasks(stop_times), ["direction_tag", "stop_tag", "service_date"]
    passes = stop_times.filter(F.col("stop_tag").isNotNull() & F.col("stop_order").isNotNull()).select(*place, "stop_order", "vehicle_id", "trip_id", "read_time")
    order = Window.partitionBy(*place).orderBy("read_time", "vehicle_id", "trip_id")
    trip = F.struct("vehicle_id", "trip_id")
    pairs = passes.repartition(tasks, *place).select("direction_tag", "service_date", F.col("stop_order").cast("int"), trip.alias("b"), F.lag(trip).over(order).alias("a"),
                          F.timestamp_diff("SECOND", F.lag("read_time").over(order), F.col("read_time")).cast("long").alias("headway_s"))
    close = pairs.filter((F.col("headway_s") <= close_s) & (F.col("a.vehicle_id") != F.col("b.vehicle_id")))
    pair = ["direction_tag", "service_date", "first", "second"]
    # Per stop order the two trips count once, whichever is ahead.
    met = close.select("direction_tag", "service_date", F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second"), "stop_order", "headway_s")
    met = met.repartition(tasks, *pair).groupBy(*pair, "stop_order").agg(F.min("headway_s").alias("headway_s"))
    run = F.col("stop_order") - F.row_number().over(Window.partitionBy(*pair).orderBy("stop_order"))
    episodes = met.withColumn("run", run).groupBy(*pair, "run").agg(
        F.min("stop_order").alias("first_order"), F.max("stop_order").alias("last_order"), F.min("headway_s").alias("min_headway_s"))
    return episodes.filter(F.col("last_order") - F.col("first_order") + 1 >= least_stops).select(
        "direction_tag", "service_date", F.col("first.vehicle_id").alias("vehicle_1"), F.col("first.trip_id").alias("trip_1"),
        F.col("second.vehicle_id").alias("vehicle_2"), F.col("second.trip_id").alias("trip_2"), "first_order", "last_order", "min_headway_s")
