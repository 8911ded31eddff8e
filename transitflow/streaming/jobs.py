"""Streaming versions of the ingest, roster and report jobs.

All follow one pattern: ``readStream`` of a landing folder (or glob) with the declared
feed schema, per-batch parsing with the batch parsers, and a keyed merge into warehouse
tables in ``foreachBatch``. Static inputs (roster, routes) are read per batch and
joined as dimension tables. Tables keep the fetch order of each stored row in hidden
columns (``_fetched_at``, ``_response_id``, ``_pos``) so the latest poll wins whatever
order files land in.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StructField, StructType, TimestampNTZType

from transitflow import schemas
from transitflow.operators.parsing import READING_COLUMNS, latest_per_key, readings_from_reports, vehicle_reports
from transitflow.functions.times import ntz
from transitflow.operators.trips import segment_trips_by_interval
from transitflow.operators.store import reading_day, reading_hour, write_table
from transitflow.streaming.tables import (
    merge_distinct, merge_latest, read_or_empty, read_partitions, replace_partitions, touched_values, write_version,
)

ORDER = ["_fetched_at", "_response_id", "_pos"]
_ORDER_FIELDS = [
    StructField("_fetched_at", TimestampNTZType(), True),
    StructField("_response_id", LongType(), True),
    StructField("_pos", LongType(), True),
]
READING_STATE = StructType(
    list(schemas.VEHICLE_LOCATIONS.fields)
    + [StructField("read_date", DateType(), True), StructField("read_hour", IntegerType(), True)]
    + _ORDER_FIELDS
)
# Streamed readings are stored by day and hour: a micro-batch of fresh polls rewrites the
# hour or two it touches, not the whole day.
READING_PARTITIONS = ["read_date", "read_hour"]
ROSTER_STATE = StructType(list(schemas.VEHICLES.fields) + _ORDER_FIELDS)
HOUR_KEYS = StructType(
    [StructField("hour_start", TimestampNTZType(), True), StructField("key", schemas.S, True),
     StructField("id", schemas.S, True)]
)
HOUR_COUNTS = StructType(
    [StructField("hour_start", TimestampNTZType(), True), StructField("vehicles_seen", LongType(), True),
     StructField("reads_taken", LongType(), True)]
)

HOURLY_TRIPS = StructType(list(schemas.TRIPS.fields) + [StructField("interval_start", TimestampNTZType(), True)])


def _with_order(readings: DataFrame) -> DataFrame:
    return readings.withColumn("_fetched_at", F.col("fetched_at")).withColumn(
        "_response_id", F.col("response_id")
    ).withColumn("_pos", F.col("pos").cast("long"))


def landing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed feed responses (location feed layout) from a folder or glob."""
    reader = spark.readStream.schema(schemas.LOCATION_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _placed(readings: DataFrame) -> DataFrame:
    return readings.withColumn("read_date", reading_day()).withColumn("read_hour", reading_hour())


def seed_readings(spark: SparkSession, stored: DataFrame, target: str) -> None:
    """Load stored readings (without fetch order) as the starting state of a streamed table."""
    rows = _placed(stored.select(*READING_COLUMNS).dropDuplicates(["key"]))
    for f in _ORDER_FIELDS:
        rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
    rows = rows.select(*[f.name for f in READING_STATE.fields]).repartition(*READING_PARTITIONS)
    write_table(rows, target, READING_PARTITIONS, reads_target=False)


def stream_ingest_vehicle_locations(
    spark: SparkSession, source: str, roster_ids: DataFrame, agency_tag: str, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert single-vehicle polls of the roster's vehicles into the readings table at ``target``.

    The table is partitioned by ``read_date`` and ``read_hour`` (from the reading key);
    each micro-batch rewrites only the hours its readings fall in.
    """
    roster = roster_ids.select("id").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        readings = readings_from_reports(vehicle_reports(batch, agency_tag, ("vehicleLocation",)), agency_tag)
        readings = _placed(_with_order(readings.join(roster, "id", "left_semi")))
        cols = [f.name for f in READING_STATE.fields]
        winners = latest_per_key(readings, "key", ORDER, cols)
        merge_latest(batch.sparkSession, target, winners, "key", ORDER, READING_STATE, READING_PARTITIONS)

    return _run(landing_stream(spark, source, max_files_per_trigger), handle, checkpoint, trigger)


def stream_active_vehicles(
    spark: SparkSession, source: str, routes: DataFrame, agency_tag: str, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the roster at ``target`` current from per-route vehicle lists of the agency's routes."""
    route_tags = routes.filter(F.col("agency_tag") == F.lit(agency_tag)).select(F.col("tag").alias("route_tag")).distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        polls = batch.join(route_tags, "route_tag", "left_semi")
        readings = _with_order(readings_from_reports(vehicle_reports(polls, agency_tag, ("vehicleLocations",)), agency_tag))
        seen = readings.select("id", F.col("read_time").alias("last_seen_active"), "agency_tag", *ORDER)
        merge_latest(batch.sparkSession, target, seen, "id", ORDER, ROSTER_STATE)

    return _run(landing_stream(spark, source, max_files_per_trigger), handle, checkpoint, trigger)


def seed_roster(spark: SparkSession, vehicles: DataFrame, target: str) -> None:
    rows = vehicles.select("id", "last_seen_active", "agency_tag").dropDuplicates(["id"])
    for f in _ORDER_FIELDS:
        rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
    merge_latest(spark, target, rows, "id", ORDER, ROSTER_STATE)


def stream_reads_per_hour(
    spark: SparkSession, source: str, agency_tag: str, state: str, results: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Live hourly vehicles and readings from single-vehicle polls, repeat polls counted once.

    A key names a vehicle and minute, so its hour does not depend on which poll of it
    wins: the job keeps the set of (hour, key, vehicle) per hour in ``state`` and, for
    every hour a batch touches, rewrites that hour's counts in ``results``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        readings = readings_from_reports(vehicle_reports(batch, agency_tag, ("vehicleLocation",)), agency_tag)
        keys = readings.select(F.date_trunc("hour", "read_time").alias("hour_start"), "key", "id").distinct()
        merge_distinct(session, state, keys, HOUR_KEYS, "hour_start")
        touched = read_partitions(session, state, HOUR_KEYS, "hour_start", touched_values(keys, "hour_start"))
        counts = touched.groupBy("hour_start").agg(
            F.countDistinct("id").alias("vehicles_seen"), F.countDistinct("key").alias("reads_taken")
        )
        replace_partitions(counts, results, "hour_start")

    return _run(landing_stream(spark, source, max_files_per_trigger), handle, checkpoint, trigger)


def hour_range(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    out, h = [], first
    while h <= last:
        out.append(h)
        h += dt.timedelta(hours=1)
    return out


class TripEmitter:
    """Emits hourly trips from a readings table once an hour's padding has passed.

    State lives in tables under ``base``: the streamed readings (``readings``, by day),
    the hours emitted so far (``emitted``) and the latest reading time seen
    (``progress``). An hour H is complete when a reading at or after H + 1 h + offset has
    arrived; a late reading re-emits every emitted hour whose padded range holds it, so
    the result always equals a run over all readings.
    """

    def __init__(self, spark: SparkSession, base: str, first: dt.datetime, last: dt.datetime, offset_hours: float = 3):
        self.spark, self.base, self.first, self.last = spark, base, first, last
        self.pad = dt.timedelta(hours=offset_hours)
        self.offset_hours = offset_hours
        self.readings = os.path.join(base, "readings")
        self.trips = os.path.join(base, "trips")
        self.emitted = os.path.join(base, "emitted")
        self.progress = os.path.join(base, "progress")

    _EMITTED = StructType([StructField("interval_start", TimestampNTZType(), True)])
    _PROGRESS = StructType([StructField("max_read_time", TimestampNTZType(), True)])

    def _emit(self, spark: SparkSession, hours: list[dt.datetime]) -> None:
        if not hours:
            return
        lo, hi = min(hours) - self.pad, max(hours) + dt.timedelta(hours=1) + self.pad
        # The day filter prunes read_date partitions; the interval code then applies the exact time range.
        stored = read_or_empty(spark, self.readings, READING_STATE).filter(
            F.col("read_date").between(F.lit(lo.date()), F.lit(hi.date()))
        )
        trips = segment_trips_by_interval(
            stored, min(hours), max(hours), dt.timedelta(hours=1), self.offset_hours, label="interval_start"
        ).filter(F.col("interval_start").isin([ntz(h) for h in hours]))
        # An hour's trips are few: one writer per hour keeps one file per partition.
        replace_partitions(trips.repartition("interval_start"), self.trips, "interval_start", hours)
        done = spark.createDataFrame([(h,) for h in hours], self._EMITTED)
        merge_distinct(spark, self.emitted, done, self._EMITTED)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _placed(batch.select(*READING_COLUMNS))
        for f in _ORDER_FIELDS:
            rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
        merge_latest(spark, self.readings, rows, "key", ORDER, READING_STATE, READING_PARTITIONS)
        span = rows.agg(F.min("read_time").alias("lo"), F.max("read_time").alias("hi")).first()
        if span is None or span["hi"] is None:
            return
        previous = read_or_empty(spark, self.progress, self._PROGRESS).agg(F.max("max_read_time")).first()[0]
        latest = max(span["hi"], previous) if previous else span["hi"]
        write_version(spark.createDataFrame([(latest,)], self._PROGRESS), self.progress)
        emitted = {r[0] for r in read_or_empty(spark, self.emitted, self._EMITTED).collect()}
        hours = hour_range(self.first, self.last)
        complete = [h for h in hours if h + dt.timedelta(hours=1) + self.pad <= latest]
        late = [h for h in hours if h in emitted and h - self.pad <= span["hi"] and span["lo"] < h + dt.timedelta(hours=1) + self.pad]
        due = sorted({h for h in complete if h not in emitted} | set(late))
        self._emit(spark, due)

    def flush(self) -> None:
        """Emit every hour of the range not emitted yet (end of input)."""
        emitted = {r[0] for r in read_or_empty(self.spark, self.emitted, self._EMITTED).collect()}
        self._emit(self.spark, [h for h in hour_range(self.first, self.last) if h not in emitted])


def stream_trip_segmentation(
    spark: SparkSession, source: str, emitter: TripEmitter, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream readings (stored-table layout) into ``emitter``, which appends completed hours of trips."""
    reader = spark.readStream.schema(schemas.VEHICLE_LOCATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _run(reader.parquet(source), emitter.handle, checkpoint, trigger)
