"""Keyed table maintenance: upsert, update-only, retention and table writes.

Parquet has no MERGE, so a keyed change is expressed as joins: rows of the target whose
key the batch does not touch (``left_anti``) plus the batch rows. When the target is
partitioned by day, only the days the batch touches need rewriting; ``write_table``
overwrites exactly those partitions (dynamic partition overwrite) after cutting the
lineage with a reliable checkpoint, so a table can be rewritten from itself.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitflow.functions.times import ntz

from transitflow.operators.parsing import latest_per_key
from transitflow.session import checkpoint_dir


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key for tables whose repeated keys are exact copies."""
    return df.dropDuplicates([key])


def upsert(target: DataFrame, batch: DataFrame, key: str, order_by: list[str] | None = None) -> DataFrame:
    """Insert new keys and overwrite known ones with the batch's values, nulls included.

    Columns absent from the batch keep the target's value for known keys (and are null
    for new ones). When the batch repeats a key, the row with the greatest ``order_by``
    tuple wins. Target rows with untouched keys stay as they are.
    """
    cols = target.columns
    batch_cols = [c for c in batch.columns if c in cols]
    if order_by:
        batch = latest_per_key(batch, key, order_by, batch_cols)
    else:
        batch = batch.select(*batch_cols).dropDuplicates([key])
    untouched = target.join(batch.select(key), key, "left_anti")
    missing = [c for c in cols if c not in batch_cols]
    if missing:
        kept = target.select(key, *missing)
        merged = batch.join(kept, key, "left")
    else:
        merged = batch
    return untouched.unionByName(merged.select(*cols))


def update_existing(target: DataFrame, batch: DataFrame, key: str, columns: list[str],
                    order_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``columns`` of known keys from the batch; never insert, unknown keys are ignored."""
    if order_by:
        batch = latest_per_key(batch, key, order_by, [key, *columns])
    else:
        batch = batch.select(key, *columns).dropDuplicates([key])
    b = batch.select(F.col(key).alias("_k"), F.lit(True).alias("_hit"), *[F.col(c).alias(f"_n_{c}") for c in columns])
    joined = target.join(b, target[key] == b["_k"], "left")
    out = [
        F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(target[c]).alias(c) if c in columns else target[c]
        for c in target.columns
    ]
    return joined.select(*out)


def retention_cutoff(as_of: dt.date, keep_num_days: int) -> dt.datetime:
    """Midnight of ``as_of - (keep_num_days - 1)`` days."""
    day = as_of - dt.timedelta(days=keep_num_days - 1)
    return dt.datetime(day.year, day.month, day.day)


def apply_retention(locations: DataFrame, as_of: dt.date, keep_num_days: int = 7) -> DataFrame:
    """Keep readings at or after the retention cut-off, and readings without a time."""
    cutoff = retention_cutoff(as_of, keep_num_days)
    return locations.filter(F.col("read_time").isNull() | (F.col("read_time") >= ntz(cutoff)))


# The minute at the end of a reading key, as text (no time-zone handling involved).
KEY_MINUTE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def reading_day(key: str = "key", read_time: str = "read_time"):
    """Day of a reading: from its key ('<id>_yyyy-MM-dd HH:mm'), else from its time.

    The key decides which stored row a new reading replaces, so rows are placed by the
    key's day; a stored row whose time is missing but whose key is timed still lands on
    the day of the readings that can replace it.
    """
    stamp = F.substring(F.col(key), -16, 16)
    from_key = F.when(stamp.rlike(KEY_MINUTE), F.substring(stamp, 1, 10).try_cast("date"))
    return F.coalesce(from_key, F.to_date(F.col(read_time)))


def reading_hour(key: str = "key", read_time: str = "read_time"):
    """Hour of the day (0-23) of a reading, from its key like ``reading_day``."""
    stamp = F.substring(F.col(key), -16, 16)
    from_key = F.when(stamp.rlike(KEY_MINUTE), F.substring(stamp, 12, 2).cast("int"))
    return F.coalesce(from_key, F.hour(F.col(read_time)))


def with_read_date(df: DataFrame) -> DataFrame:
    """Add the ``read_date`` partition column of reading tables."""
    return df.withColumn("read_date", reading_day())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace_partitions_only: bool = True, reads_target: bool = True) -> None:
    """Write ``df`` as the table at ``path``.

    With ``partition_by``, only the partitions present in ``df`` are replaced (dynamic
    overwrite); others stay. When ``df`` may read the table it replaces
    (``reads_target``), the data is first cached and written as a reliable checkpoint,
    so the write never reads the files it is replacing and the plan runs once; a new
    table is written straight from the plan.
    """
    data = df
    if reads_target:
        checkpoint_dir(df.sparkSession)
        cached = df.cache()
        data = cached.checkpoint(eager=True)
        cached.unpersist()
    writer = data.write.mode("overwrite")
    if partition_by:
        mode = "dynamic" if replace_partitions_only else "static"
        writer = writer.option("partitionOverwriteMode", mode).partitionBy(*partition_by)
    writer.parquet(path)


def file_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the files and folders directly under ``path`` on any file system; none if it is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in system.listStatus(folder)} if system.exists(folder) else set()


def write_intervals(df: DataFrame, path: str, column: str, values: list) -> None:
    """Write the intervals of a rerun, partitioned by ``column``.

    ``values`` names every interval that was computed. One that gives no rows this time is
    written as an empty partition, so no rows of an earlier run stay behind.
    """
    spark = df.sparkSession
    named = {str(v) for v in values}
    stored = {n: file_names(spark, f"{path}/{n}") for n in file_names(spark, path)
              if n.startswith(f"{column}=") and unquote(n.removeprefix(f"{column}=")) in named}
    write_table(df, path, [column], reads_target=False)
    empty = spark.createDataFrame([], df.drop(column).schema)
    for name, files in stored.items():
        if file_names(spark, f"{path}/{name}") == files:
            empty.write.mode("overwrite").parquet(f"{path}/{name}")
