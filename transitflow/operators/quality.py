"""Data-quality checks of the readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMPARED = ["route_tag", "direction_tag", "lat", "lon", "speed_kmhr", "heading", "predictable", "read_time"]


def validation_agreement(validation: DataFrame, main: DataFrame) -> DataFrame:
    """Per vehicle of the validation readings: readings, how many keys the main table has, how many match.

    A match compares the listed columns null-safely. The join is on the reading key.
    """
    m = main.select(F.col("key"), *[F.col(c).alias(f"_m_{c}") for c in COMPARED], F.lit(True).alias("_in"))
    joined = validation.join(m, "key", "left")
    same = F.lit(True)
    for c in COMPARED:
        same = same & F.col(c).eqNullSafe(F.col(f"_m_{c}"))
    return joined.groupBy("id").agg(
        F.count(F.lit(1)).alias("validation_reads"),
        F.count_if(F.col("_in").isNotNull()).alias("in_main"),
        F.count_if(F.col("_in").isNotNull() & same).alias("identical"),
    )


# Limits of plausible readings.
MAX_IMPLIED_KMHR = 120.0
MAX_REPORTED_KMHR = 120
MAX_OFF_ROUTE_M = 1000.0
# Readings closer in time than this are too close for GPS noise to give a meaningful speed.
MIN_JUMP_INTERVAL_S = 30


def reading_anomalies(locations: DataFrame, stops: DataFrame, max_implied_kmhr: float = MAX_IMPLIED_KMHR,
                      max_reported_kmhr: int = MAX_REPORTED_KMHR, max_off_route_m: float = MAX_OFF_ROUTE_M) -> DataFrame:
    """Readings that look abnormal, with the reasons as flags.

    * ``jump``: the move from the vehicle's previous reading, at least 30 s earlier,
      implies more than ``max_implied_kmhr`` (great-circle metres over elapsed seconds);
    * ``bad_speed``: reported speed below 0 or above ``max_reported_kmhr``;
    * ``off_route``: no stop of the reading's route within ``max_off_route_m``.

    A reading without an id or a time has no previous one and is judged by its speed and
    position. The previous reading comes from a window per vehicle and day (at most 1,440 keyed
    readings, and those of the hour before). The off-route test is a grid anti-join: readings meet only the route's
    stops in the 3 x 3 block of cells around them, so no reading is paired with every stop.
    """
    import math

    from transitflow.functions.geo import haversine_m
    from transitflow.operators.network import METRES_PER_DEGREE

    rows = locations.select("key", "id", "read_time", "route_tag", "lat", "lon", "speed_kmhr")
    placed = F.col("id").isNotNull() & F.col("read_time").isNotNull()
    dated = rows.filter(placed).withColumns({"_day": F.to_date("read_time"), "_earlier": F.lit(False)})
    # The last hour before midnight also precedes the next day's readings.
    evening = dated.filter(F.hour("read_time") == 23).withColumns({"_day": F.date_add("_day", 1), "_earlier": F.lit(True)})
    w = Window.partitionBy("id", "_day").orderBy("read_time", "key")
    prev_lat, prev_lon, prev_t = F.lag("lat").over(w), F.lag("lon").over(w), F.lag("read_time").over(w)
    step_m = haversine_m(prev_lat, prev_lon, F.col("lat"), F.col("lon"))
    step_s = F.timestamp_diff("SECOND", prev_t, F.col("read_time"))
    implied = F.when(step_s >= MIN_JUMP_INTERVAL_S, step_m / step_s * F.lit(3.6))
    moved = dated.unionByName(evening).withColumn("implied_kmhr", implied).filter(~F.col("_earlier")).drop("_day", "_earlier")
    moved = moved.unionByName(rows.filter(~placed).withColumn("implied_kmhr", F.lit(None).cast("double")))

    height = max(max_off_route_m / METRES_PER_DEGREE * 1.01, 1e-4)
    # Cell width for latitudes up to 80 degrees; the exact distance test follows.
    width = height / math.cos(math.radians(80.0))

    def cell(lat: Column, lon: Column) -> tuple[Column, Column]:
        return F.floor(lat / height).cast("long"), F.floor(lon / width).cast("long")

    cy, cx = cell(F.col("lat"), F.col("lon"))
    located = moved.withColumn("_cy", cy).withColumn("_cx", cx)
    scy, scx = cell(F.col("lat"), F.col("lon"))
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    stop_cells = stops.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("route_tag").alias("_route"), F.col("lat").alias("_slat"), F.col("lon").alias("_slon"),
        scy.alias("_scy"), scx.alias("_scx"),
    ).distinct().select("*", F.explode(offsets).alias("_o")).select(
        "_route", "_slat", "_slon", (F.col("_scy") + F.col("_o.dy")).alias("_cy"), (F.col("_scx") + F.col("_o.dx")).alias("_cx")
    )
    near = (
        (located["route_tag"] == stop_cells["_route"]) & (located["_cy"] == stop_cells["_cy"])
        & (located["_cx"] == stop_cells["_cx"])
        & (haversine_m(located["lat"], located["lon"], stop_cells["_slat"], stop_cells["_slon"]) <= max_off_route_m)
    )
    on_route = located.join(stop_cells, near, "left_semi").select("key", F.lit(True).alias("_on"))
    flagged = located.join(on_route, "key", "left").select(
        "key", "id", "read_time", "route_tag", "lat", "lon", "speed_kmhr", "implied_kmhr",
        F.coalesce(F.col("implied_kmhr") > max_implied_kmhr, F.lit(False)).alias("jump"),
        F.coalesce((F.col("speed_kmhr") < 0) | (F.col("speed_kmhr") > max_reported_kmhr), F.lit(False)).alias("bad_speed"),
        (F.col("route_tag").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
         & F.col("_on").isNull()).alias("off_route"),
    )
    return flagged.filter(F.col("jump") | F.col("bad_speed") | F.col("off_route"))
