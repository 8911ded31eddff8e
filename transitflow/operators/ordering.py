"""Distributed 1-based positions over a total order.

A window ``row_number() OVER (ORDER BY ...)`` without a partition runs in one task.
Instead the rows are range-partitioned on the order and sorted inside each range; each
range counts its rows, the small per-range counts give running offsets, and a row's
position is its range's offset plus its place inside the range (read from
``monotonically_increasing_id``, which numbers a partition's rows in iteration order).
Only the range partitioning shuffles the rows. The order must be total (ties fully
broken) for stable results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitflow.session import checkpoint_dir

# monotonically_increasing_id puts the partition index above the lower 33 bits.
_ROW_BITS = 33


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    num_ranges: int | None = None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()  # the counts and the rows must come from one and the same partitioning
        .withColumn("_range", F.shiftright(F.col("_id"), _ROW_BITS))
        .withColumn("_inside", F.col("_id") - F.shiftleft(F.col("_range"), _ROW_BITS) + 1)
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: a bounded table, so the running offset may use a single window.
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_off"),
    )
    out = ranged.join(F.broadcast(offsets), "_range").withColumn(name, (F.col("_off") + F.col("_inside")).cast("long"))
    return out.drop("_id", "_range", "_inside", "_off")
