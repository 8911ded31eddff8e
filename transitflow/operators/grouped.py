"""User-supplied aggregation over whole groups, with results handed to a sink.

Spark shuffles rows by the grouping keys and calls the user's pandas function once per
group. A function from a data frame to a data frame gets the group in one piece, which must
fit in a Python worker's memory. One from an iterator to an iterator (by its type hints) gets
it in pieces of at most ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows, so a group may
be of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

EARTH_KM = 6373.0


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A CSV file or folder with a header row, read with a declared schema."""
    return spark.read.option("header", "true").schema(schema).csv(path)


def grouped_apply(
    df: DataFrame,
    keys: list[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame] | Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: StructType | str,
    sink: str | Callable[[DataFrame], None] | None = None,
    sink_format: str = "parquet",
    order_by: list[str] | None = None,
) -> DataFrame:
    """Run ``fn`` on every whole group of ``df`` by ``keys``; write the results to ``sink`` when given.

    ``sink`` is a path (written in ``sink_format``) or a function receiving the result
    DataFrame. Returns the result DataFrame (read back from the path sink). With ``order_by``
    every group's rows come in that order, nulls first; Spark sorts them on disk if need be.
    """
    if order_by:
        df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    out = df.groupBy(*keys).applyInPandas(fn, schema)
    if sink is None:
        return out
    if callable(sink):
        sink(out)
        return out
    out.write.mode("overwrite").format(sink_format).save(sink)
    return df.sparkSession.read.format(sink_format).load(sink)


def vehicle_day_profile(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Example aggregation for one vehicle and day: readings, span, distance driven and mean reported speed.

    The pieces come in time order; only running sums and the last position are kept between them.
    Distance sums great-circle steps between consecutive readings. Readings without a time count,
    but add no span or distance.
    """
    readings, distance, speeds, speed_sum = 0, 0.0, 0, 0.0
    begin = end = None
    lat, lon = np.empty(0), np.empty(0)
    for piece in pieces:
        who, readings = piece[["id", "date"]].iloc[:1], readings + len(piece)
        speeds, speed_sum = speeds + piece["speed_kmhr"].count(), speed_sum + piece["speed_kmhr"].sum()
        timed = piece[piece["read_time"].notna()]
        if len(timed):
            begin, end = begin if begin is not None else timed["read_time"].iloc[0], timed["read_time"].iloc[-1]
            # The last position so far comes first, so the step between two pieces counts.
            lat = np.append(lat[-1:], np.radians(timed["lat"].to_numpy(float)))
            lon = np.append(lon[-1:], np.radians(timed["lon"].to_numpy(float)))
            a = np.sin(np.diff(lat) / 2) ** 2 + np.cos(lat[:-1]) * np.cos(lat[1:]) * np.sin(np.diff(lon) / 2) ** 2
            distance += np.nansum(2 * EARTH_KM * np.arctan2(np.sqrt(np.clip(a, 0, 1)), np.sqrt(np.clip(1 - a, 0, 1))))
    yield who.assign(
        readings=readings, span_s=(end - begin).total_seconds() if begin is not None else 0.0, distance_km=distance,
        mean_speed_kmhr=speed_sum / speeds if speeds else float("nan"))


VEHICLE_DAY_PROFILE = "id string, date date, readings long, span_s double, distance_km double, mean_speed_kmhr double"
