"""The nightly run: take in readings, redo the service days they touch, then expire old readings.

Readings are stored by day and results by service day. A run writes only the days that
change: those of the new readings, the service days whose padded interval holds a changed
reading, and the days past retention. All other files stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.functions.times import ntz
from transitflow.operators.parsing import READING_COLUMNS, dedupe_readings
from transitflow.operators.store import apply_retention, dedupe_by_key, retention_cutoff, upsert, with_read_date, write_intervals, write_table
from transitflow.operators.travel_times import all_days
from transitflow.plans import jobs

OFFSET_HOURS = 3


class Warehouse:
    """The readings, stop times and travel-time distributions under one folder."""

    def __init__(self, spark: SparkSession, folder: str, stops: DataFrame, first_day: dt.date, last_day: dt.date):
        self.spark, self.stops, self.first_day, self.last_day = spark, stops, first_day, last_day
        self.readings_path, self.stop_times_path, self.travel_times_path = (f"{folder}/{name}" for name in ("vehicle_locations", "stop_times", "travel_times"))

    def start(self, readings: DataFrame) -> None:
        """Fill the empty warehouse from readings taken in earlier."""
        write_table(with_read_date(readings.select(*READING_COLUMNS)), self.readings_path, ["read_date"], reads_target=False)
        self.schema = with_read_date(readings.select(*READING_COLUMNS)).schema
        self.redo([self.first_day + dt.timedelta(days=k) for k in range((self.last_day - self.first_day).days + 1)])

    def readings(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.readings_path)

    def distributions(self) -> DataFrame:
        """Observed travel times over all service days."""
        return all_days(self.spark.read.parquet(self.travel_times_path))

    def merge(self, batch: DataFrame) -> list[dt.date]:
        """Upsert ``batch`` by key into the days its keys name; returns the service days that a changed reading can alter."""
        new = with_read_date(dedupe_readings(batch).select(*READING_COLUMNS)).checkpoint()
        # One value per calendar day in the batch.
        days = [r.read_date for r in new.select("read_date").distinct().collect()]
        if not days:
            return []
        named = F.col("read_date").isin([d for d in days if d]) | (F.col("read_date").isNull() if None in days else F.lit(False))
        stored = dedupe_by_key(self.readings().filter(named), "key").checkpoint()
        changed = new.exceptAll(stored).select("key").checkpoint()
        if not changed.limit(1).count():
            return []
        times = new.unionByName(stored).join(changed, "key", "left_semi").filter("read_time is not null")
        pad = F.expr(f"interval {OFFSET_HOURS} hours")
        touched = times.select(F.explode(F.array(F.to_date(F.col("read_time") - pad), F.to_date("read_time"), F.to_date(F.col("read_time") + pad))).alias("day")).distinct()
        inside = touched.filter(F.col("day").between(F.lit(self.first_day), F.lit(self.last_day)))
        service_days = sorted(r.day for r in inside.collect())
        write_table(upsert(stored, new, "key"), self.readings_path, ["read_date"], reads_target=False)
        return service_days

    def redo(self, days: list[dt.date]) -> None:
        """Stop times and distributions of the given service days, from the readings as they are now."""
        runs: list[list[dt.date]] = []
        for day in days:
            if runs and day - runs[-1][-1] == dt.timedelta(days=1):
                runs[-1].append(day)
            else:
                runs.append([day])
        for run in runs:
            out = jobs.write_daily_stop_times(self.readings().drop("read_date"), self.stops, self.stop_times_path, run[0], run[-1], OFFSET_HOURS)
            stored = self.spark.read.schema(out.schema).parquet(self.stop_times_path)
            jobs.write_travel_times(stored, self.travel_times_path, run)

    def expire(self, as_of: dt.date, keep_num_days: int) -> None:
        """Delete readings past retention; only their days are written. Stop times and distributions stay."""
        old = self.readings().filter(F.col("read_date") < F.lit(retention_cutoff(as_of, keep_num_days).date()))
        days = [r.read_date for r in old.filter(F.col("read_time") < ntz(retention_cutoff(as_of, keep_num_days))).select("read_date").distinct().collect()]
        if days:
            kept = apply_retention(old, as_of, keep_num_days).filter(F.col("read_date").isin(days)).checkpoint()
            write_intervals(kept, self.readings_path, "read_date", days)

    def update(self, batch: DataFrame, as_of: dt.date, keep_num_days: int) -> list[dt.date]:
        """One nightly run over newly parsed readings; returns the service days it did again."""
        days = self.merge(batch)
        self.redo(days)
        self.expire(as_of, keep_num_days)
        return days
