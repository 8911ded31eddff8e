"""Keyed merges of a micro-batch into a Parquet table, rewriting only touched partitions.

A table without partitions is small and is kept as versions: every merge writes a new
``version=N`` folder from the last complete one, so a stop at any moment loses nothing.

Spark replaces a partition by deleting the old one and moving the new one in, and a stop
between the two would lose stored rows. A merge therefore first writes the new partitions
under ``_pending``, which readers ignore, and only then replaces the old ones from there.
The next merge begins by finishing one that was stopped (``finish_merges``).

Tables are found through Hadoop's file system API, wherever the path points.
"""

from __future__ import annotations

from itertools import groupby
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitflow.operators.parsing import latest_per_key
from transitflow.operators.store import file_names, write_intervals, write_table

RANK = "_rank"
PENDING = "_pending"
DONE = "_DONE"


def table_exists(spark: SparkSession, path: str) -> bool:
    return any(not name.startswith(("_", ".")) for name in file_names(spark, path))


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n.removeprefix("version=")) for n in file_names(spark, path) if n.startswith("version="))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``; of a versioned one the last complete version."""
    for version in reversed(_versions(spark, path)):
        if "_SUCCESS" in file_names(spark, f"{path}/version={version}"):
            return spark.read.schema(schema).parquet(f"{path}/version={version}")
    if table_exists(spark, path) and not _versions(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_version(df: DataFrame, path: str) -> None:
    """Write ``df``, which may read the table at ``path``, as the table's next version."""
    last = max(_versions(df.sparkSession, path), default=0)
    df.write.parquet(f"{path}/version={last + 1}")


def touched_values(batch: DataFrame, columns: str | list[str]) -> list[tuple]:
    """Distinct partition values of a micro-batch (a handful of days or hours)."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return [tuple(r) for r in batch.select(*cols).distinct().collect()]


def _partition_filter(columns: str | list[str], values: list[tuple]):
    """Literal predicate selecting the touched partitions, so the scan prunes the others."""
    *outer, inner = _as_list(columns)
    cond = F.lit(False)
    # One list of inner values for each outer one keeps the predicate flat in a long catch-up.
    for head, group in groupby(sorted(values, key=lambda v: [(x is not None, x) for x in v]), key=lambda v: v[:-1]):
        last = [v[-1] for v in group]
        part = F.col(inner).isin([v for v in last if v is not None])
        part = part | F.col(inner).isNull() if None in last else part
        for c, v in zip(outer, head):
            part = part & F.col(c).eqNullSafe(F.lit(v))
        cond = cond | part
    return cond


def read_partitions(spark: SparkSession, path: str, schema: StructType, columns: str | list[str], values: list[tuple]) -> DataFrame:
    """Only the partitions of the table at ``path`` that ``values`` name."""
    return read_or_empty(spark, path, schema).filter(_partition_filter(columns, values))


def _as_list(partition_by: str | list[str] | None) -> list[str] | None:
    if partition_by is None:
        return None
    return [partition_by] if isinstance(partition_by, str) else list(partition_by)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path object and the file system it is on."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def finish_merges(spark: SparkSession, path: str, partition_by: str | list[str]) -> None:
    """Put the partitions in place that a stopped merge had written down but perhaps not moved in.

    They hold whole partitions, so doing it twice changes nothing. The stopped run's files stay,
    marked as done.
    """
    for name in file_names(spark, f"{path}/{PENDING}"):
        written = file_names(spark, f"{path}/{PENDING}/{name}")
        if "_SUCCESS" in written and DONE not in written:
            write_table(spark.read.parquet(f"{path}/{PENDING}/{name}"), path, _as_list(partition_by), reads_target=False)
            mark, system = _file_system(spark, f"{path}/{PENDING}/{name}/{DONE}")
            system.create(mark).close()


def _replace_from_itself(merged: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Replace the partitions that ``merged``, which reads the table at ``path``, holds."""
    spark, pending = merged.sparkSession, f"{path}/{PENDING}/{uuid4().hex}"
    merged.write.parquet(pending)
    write_table(spark.read.schema(merged.schema).parquet(pending), path, _as_list(partition_by), reads_target=False)
    # Without its success mark a half-deleted folder is never taken for a finished one.
    mark, system = _file_system(spark, f"{pending}/_SUCCESS")
    system.delete(mark, False)
    system.delete(mark.getParent(), True)


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, key: str | list[str], order: list[str],
                 schema: StructType, partition_by: str | list[str] | None = None) -> None:
    """Merge ``batch`` into the table at ``path``: per key the row with the greatest ``order`` wins.

    Stored rows take part with their own order values, so a poll landing late never
    overwrites a later one, and replaying a batch rewrites identical rows. Rows whose
    order values are null (loaded from elsewhere) lose to any batch row. With
    ``partition_by`` only the partitions the batch touches are read and rewritten.
    """
    columns = [f.name for f in schema.fields]
    if partition_by:
        finish_merges(spark, path, partition_by)
    existing = table_exists(spark, path)
    current = read_or_empty(spark, path, schema)
    # The batch is used twice (touched partitions, then the merge): compute it once.
    batch = batch.select(*columns).cache()
    if partition_by:
        values = touched_values(batch, partition_by)
        if not values:
            batch.unpersist()
            return
        current = current.filter(_partition_filter(partition_by, values))
    ranked = current.withColumn(RANK, F.when(F.col(order[0]).isNull(), 0).otherwise(1)).unionByName(
        batch.select(*columns).withColumn(RANK, F.lit(1))
    )
    merged = latest_per_key(ranked, key, [RANK, *order], columns)
    if partition_by:
        # One writer per touched partition: a catch-up batch touching hundreds of
        # hours then writes one file per hour instead of one per task and hour.
        merged = merged.repartition(*_as_list(partition_by))
    if partition_by and existing:
        _replace_from_itself(merged, path, partition_by)
    elif partition_by:
        write_table(merged, path, _as_list(partition_by), reads_target=False)
    else:
        write_version(merged, path)
    batch.unpersist()


def merge_distinct(spark: SparkSession, path: str, batch: DataFrame, schema: StructType,
                   partition_by: str | list[str] | None = None) -> None:
    """Add the batch's rows to a set-valued table, rewriting only touched partitions (or all of a small one)."""
    columns = [f.name for f in schema.fields]
    if partition_by:
        finish_merges(spark, path, partition_by)
    existing = table_exists(spark, path)
    current = read_or_empty(spark, path, schema)
    batch = batch.select(*columns).cache()
    if partition_by:
        values = touched_values(batch, partition_by)
        if not values:
            batch.unpersist()
            return
        current = current.filter(_partition_filter(partition_by, values))
    merged = current.unionByName(batch).distinct()
    if partition_by and existing:
        _replace_from_itself(merged, path, partition_by)
    elif partition_by:
        write_table(merged, path, _as_list(partition_by), reads_target=False)
    else:
        write_version(merged, path)
    batch.unpersist()


def replace_partitions(df: DataFrame, path: str, partition_by: str, values: list | None = None) -> None:
    """Overwrite the partitions ``df`` holds; those of ``values`` that it leaves empty become empty.

    ``df`` must not read the table at ``path``.
    """
    write_intervals(df, path, partition_by, values or [])
