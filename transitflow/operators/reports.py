"""Fleet, route and data-quality reports over the stored readings.

Date windows are written as timestamp ranges on ``read_time`` so they reach the Parquet
scan as pushed filters (and prune ``read_date`` partitions of the warehouse layout).
Every report is a partial + final aggregation; running totals are taken over the
already-aggregated rows (one per day or hour), never over readings.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitflow.functions.times import ntz

from transitflow.operators.parsing import parse_vehicle_locations


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def _count_distinct_with_null(c: str):
    """Distinct values of a column where null counts as one more value."""
    return F.countDistinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def busiest_routes(routes: DataFrame, locations: DataFrame, as_of: dt.date, days_back: int = 7) -> DataFrame:
    """Per route over readings dated on or after ``as_of - days_back``: vehicles, readings, directions.

    Readings are first made distinct on (route, direction, vehicle, time); a missing
    direction counts as one direction. Most reads first.
    """
    since = _midnight(as_of - dt.timedelta(days=days_back))
    reads = locations.filter(F.col("read_time") >= ntz(since)).select(
        "route_tag", "direction_tag", "id", "read_time"
    )
    r = routes.select(F.col("tag").alias("route_tag"), F.col("title").alias("route_title"))
    rows = reads.join(r, "route_tag").distinct()
    out = rows.groupBy("route_tag", "route_title").agg(
        F.countDistinct("id").alias("vehicles_seen"),
        F.count(F.lit(1)).alias("reads_taken"),
        _count_distinct_with_null("direction_tag").alias("active_directions"),
    )
    return out.select(
        "route_tag", "route_title", "vehicles_seen", "reads_taken", F.col("active_directions").cast("long")
    ).orderBy(F.desc("reads_taken"), "route_tag")


def direction_activity_by_weekday(
    routes: DataFrame, directions: DataFrame, locations: DataFrame, route_tag: str, as_of: dt.date,
    weeks_back: int = 1,
) -> DataFrame:
    """For one route: per direction and weekday, vehicles, readings and first / last clock times.

    Readings join on direction only. Two dates falling on the same weekday merge, and the
    first / last times are those of the earliest / latest whole timestamps.
    """
    since = _midnight(as_of - dt.timedelta(days=7 * weeks_back))
    r = routes.filter(F.col("tag") == F.lit(route_tag)).select(F.col("tag").alias("route_tag"))
    d = directions.select(
        F.col("tag").alias("direction_tag"), F.col("title").alias("direction_title"),
        F.col("name").alias("heading"), F.col("route_tag").alias("_route"),
    )
    rd = r.join(d, r["route_tag"] == d["_route"]).drop("_route")
    reads = locations.filter(F.col("read_time") >= ntz(since)).select("direction_tag", "id", "read_time")
    rows = rd.join(reads, "direction_tag")
    grouped = rows.groupBy(
        "route_tag", "direction_tag", "direction_title", "heading",
        (F.dayofweek("read_time") - 1).cast("string").alias("weekday"),
        F.date_format("read_time", "EEE").alias("day"),
    ).agg(
        F.countDistinct("id").alias("vehicles_seen"),
        F.count(F.lit(1)).alias("reads_taken"),
        F.min("read_time").alias("_first"),
        F.max("read_time").alias("_last"),
    )
    return grouped.select(
        "route_tag", "direction_tag", "direction_title", "heading", "weekday", "day", "vehicles_seen",
        "reads_taken", F.date_format("_first", "HH:mm:ss").alias("min_read_time"),
        F.date_format("_last", "HH:mm:ss").alias("max_read_time"),
    ).orderBy("route_tag", "heading", "direction_tag", "weekday")


def reads_per_day(locations: DataFrame, as_of: dt.date) -> DataFrame:
    """Daily vehicles and readings since one calendar month before ``as_of``, with a running total."""
    since = _midnight(add_months(as_of, -1))
    daily = (
        locations.filter(F.col("read_time") >= ntz(since))
        .groupBy(F.to_date("read_time").alias("date"))
        .agg(F.countDistinct("id").alias("vehicles_seen"), F.count(F.lit(1)).alias("reads_taken"))
    )
    # One row per date: the running total's single window is over a bounded table.
    running = F.sum("reads_taken").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select(
        "date", F.date_format("date", "EEE").alias("weekday"), "vehicles_seen", "reads_taken",
        running.cast("long").alias("cumul_reads"),
    ).orderBy("date")


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamping to the month's last day."""
    month0 = day.month - 1 + months
    year, month = day.year + month0 // 12, month0 % 12 + 1
    for d in range(day.day, 0, -1):
        try:
            return dt.date(year, month, d)
        except ValueError:
            continue
    raise ValueError(day)


def reads_per_hour(locations: DataFrame, day: dt.date) -> DataFrame:
    """Hourly vehicles and readings on one day, with a running total; empty hours are absent."""
    start = _midnight(day)
    hourly = (
        locations.filter((F.col("read_time") >= ntz(start)) & (F.col("read_time") < ntz(start + dt.timedelta(days=1))))
        .groupBy(F.hour("read_time").alias("hour"))
        .agg(F.countDistinct("id").alias("vehicles_seen"), F.count(F.lit(1)).alias("reads_taken"))
    )
    running = F.sum("reads_taken").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0))
    return hourly.select(
        F.lit(day).alias("date"), F.col("hour").cast("int"), "vehicles_seen", "reads_taken",
        running.cast("long").alias("cumul_reads"),
    ).orderBy("hour")


PROFILED_COLUMNS = ["route_tag", "predictable", "heading", "speed_kmhr", "lat", "lon", "id", "agency_tag", "read_time"]


def missing_data_profile(locations: DataFrame) -> DataFrame:
    """One row: total rows and a null count per checked column (direction_tag is not checked)."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}_NA") for c in PROFILED_COLUMNS]
    return locations.agg(*aggs)


def reading_gaps(locations: DataFrame, gap_s: int = 600) -> DataFrame:
    """Per vehicle and day: readings, gaps of ``gap_s`` seconds or more, and the longest gap.

    The window is per (vehicle, day), at most one reading per minute each, so a
    partition never exceeds 1,440 keyed readings.
    """
    rows = locations.filter(F.col("id").isNotNull() & F.col("read_time").isNotNull()).select(
        "id", "read_time", "key", F.to_date("read_time").alias("date")
    )
    w = Window.partitionBy("id", "date").orderBy("read_time", "key")
    gaps = rows.withColumn("gap", F.timestamp_diff("SECOND", F.lag("read_time").over(w), F.col("read_time")))
    return gaps.groupBy("id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("gap") >= gap_s).alias("long_gaps"),
        F.max("gap").cast("long").alias("max_gap_s"),
    )


def duplicate_poll_share(feed: DataFrame, agency_tag: str, endpoint: str = "vehicleLocation") -> DataFrame:
    """Per fetch date: polls archived, readings parsed from them and distinct reading keys."""
    polls = feed.filter((F.col("endpoint") == endpoint) & (F.col("agency_tag") == F.lit(agency_tag)))
    per_day = polls.groupBy(F.to_date("fetched_at").alias("date")).agg(F.count(F.lit(1)).alias("polls"))
    readings = parse_vehicle_locations(feed, agency_tag, endpoints=(endpoint,))
    per_day_r = readings.groupBy(F.to_date("fetched_at").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("key").alias("distinct_keys")
    )
    out = per_day.join(per_day_r, "date", "left")
    return out.select(
        "date", "polls", F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("distinct_keys", F.lit(0)).alias("distinct_keys"),
    )


def approx_vehicles_per_route_day(locations: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per route and day: exact readings and an HLL sketch estimate of distinct vehicles.

    The sketches (about 0.8% standard error at ``lg_config_k`` 14, exact for small
    counts) merge map-side, so a hot route costs no more than a cold one.
    """
    rows = locations.filter(F.col("route_tag").isNotNull() & F.col("read_time").isNotNull())
    out = rows.groupBy("route_tag", F.to_date("read_time").alias("date")).agg(
        F.count(F.lit(1)).alias("reads_taken"), F.hll_sketch_agg("id", lg_config_k).alias("_sk")
    )
    return out.select("route_tag", "date", "reads_taken", F.hll_sketch_estimate("_sk").alias("approx_vehicles"))


def approx_speed_quantiles(locations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per route and hour of day: readings, approximate median and 90th percentile of speed."""
    rows = locations.filter(
        F.col("route_tag").isNotNull() & F.col("read_time").isNotNull() & F.col("speed_kmhr").isNotNull()
    )
    out = rows.groupBy("route_tag", F.hour("read_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("speed_kmhr", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "route_tag", F.col("hour").cast("int"), "readings",
        F.col("_q")[0].cast("int").alias("p50_kmhr"), F.col("_q")[1].cast("int").alias("p90_kmhr"),
    )


def warehouse_size(spark: SparkSession, databases: dict[str, list[str]]) -> DataFrame:
    """Stored megabytes (bytes / 1024², one decimal) per database, from file lengths only.

    ``databases`` maps a database name to its table paths. The ``binaryFile`` scan reads
    only path and length, never file contents.
    """
    frames = []
    for db_name, paths in databases.items():
        existing = [p for p in paths if os.path.exists(p) or "://" in p]
        if not existing:
            continue
        files = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(existing)
            .select("path", "length").withColumn("db_name", F.lit(db_name))
        )
        frames.append(files)
    if not frames:
        return spark.createDataFrame([], "db_name string, tables int, files long, size_mb double")
    allf = frames[0]
    for f in frames[1:]:
        allf = allf.unionByName(f)
    out = allf.groupBy("db_name").agg(
        F.count(F.lit(1)).alias("files"), F.round(F.sum("length") / (1024 * 1024), 1).alias("size_mb")
    )
    return out.select("db_name", "files", "size_mb")
