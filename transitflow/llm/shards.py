"""Shards along a Hilbert curve over document metadata.

Each dimension (say language, source and length) is quantised into bins of about equal
counts, the bins of a row are a point on a grid, and the Hilbert curve visits the grid so
that neighbours on the curve are neighbours in every dimension. Rows sorted by curve index
and cut into equal runs give shards whose files each cover a small box, so a filter on any
of the dimensions skips most files by their column statistics.

The sort is a range partitioning, never one task: every range numbers its own rows, and the
ranges' counts (one small row each) say where each begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitflow.llm.columns import free_name, let, place_among, put
from transitflow.session import checkpoint_dir


def _ordered_number(df: DataFrame, name: str, prefix: int) -> Column:
    """A double that sorts like the column: its value, or the six bytes of a string after a common prefix."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, T.NumericType | T.BooleanType):
        return c.cast("double")
    if isinstance(df.schema[name].dataType, T.DateType | T.TimestampType | T.TimestampNTZType):
        return F.unix_timestamp(c.cast("timestamp")).cast("double")
    tail = F.substring(F.encode(c.cast("string"), "utf-8"), prefix + 1, 6)
    return F.conv(F.rpad(F.hex(tail), 12, "0"), 16, 10).cast("double")


def _quantised(df: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """Each dimension as a bin from 0 to 2**bits - 1; nulls go to bin 0."""
    text = [d for d in dimensions if isinstance(df.schema[d].dataType, T.StringType)]
    ends = df.agg(*[f(f"`{d}`").alias(f"{i}{f.__name__}") for i, d in enumerate(text) for f in (F.min, F.max)]).first() if text else ()
    prefix = {}
    for i, d in enumerate(text):
        low, high = ((ends[2 * i + j] or "").encode() for j in (0, 1))
        prefix[d] = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    numbers = [_ordered_number(df, d, prefix.get(d, 0)) for d in dimensions]
    shares = [k / 2**bits for k in range(1, 2**bits)]
    cuts = df.agg(*[F.percentile_approx(n, shares, 10_000).alias(f"c{i}") for i, n in enumerate(numbers)]).first()
    return [F.coalesce(place_among(n, sorted(set(q or []))), F.lit(0)) for n, q in zip(numbers, cuts)]


def hilbert_index(bins: list[Column], bits: int) -> Column:
    """Place of a grid point on the Hilbert curve over ``len(bins)`` dimensions of ``bits`` bits each.

    Works from the highest bit down: each bit either mirrors the first axis or swaps it
    with the current one, which turns the sub-cube so that the curve stays connected.
    """
    n = len(bins)
    steps = F.array(*[F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, 0, -1) for i in range(n)])
    point = F.array(*[b.cast("long") for b in bins])

    def turn(x: Column, s: Column) -> Column:
        low, here = s["bit"] - 1, F.get(x, s["axis"])
        swap = (F.get(x, F.lit(0)).bitwiseXOR(here)).bitwiseAND(low)
        mirrored = here.bitwiseAND(s["bit"]) != 0
        return F.transform(x, lambda v, i: F.when(mirrored, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
                           .when(s["axis"] == 0, v).when((i == 0) | (i == s["axis"]), v.bitwiseXOR(swap)).otherwise(v))

    def interleaved(x: Column) -> Column:
        # Gray code: each axis is XORed with the one before it, then all with the carried low bits.
        axes = [F.get(x, F.lit(0))]
        for i in range(1, n):
            axes.append(axes[-1].bitwiseXOR(F.get(x, F.lit(i))))
        carry = F.lit(0).cast("long")
        for b in range(bits - 1, 0, -1):
            carry = carry.bitwiseXOR(F.when(axes[-1].bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)))
        return let(F.struct(F.array(*axes).alias("axes"), carry.alias("carry")), lambda s: sum(
            (F.shiftleft(F.shiftright(F.get(s["axes"], F.lit(i)).bitwiseXOR(s["carry"]), b).bitwiseAND(F.lit(1)), b * n + n - 1 - i)
             for b in range(bits) for i in range(n)), F.lit(0).cast("long")))

    return let(F.aggregate(steps, point, turn) if bits > 1 else point, interleaved)


def hilbert_shards(df: DataFrame, dimensions: list[str], ties: list[str], shards: int, bits: int = 5) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1), ``slot`` (gapless from 0 within the shard) and ``curve_index``.

    Shards are runs of the curve order whose row counts differ by one at most; ``ties``
    orders rows in the same cell. Rows equal in all of these are interchangeable, and each
    gets its own slot. Null metadata sorts first. No rows give no shards. Input columns with
    the added names are replaced.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    bins = _quantised(df, dimensions, bits)
    df = put(df, curve_index=hilbert_index(bins, bits))
    order = ["curve_index", *[f"`{t}`" for t in ties]]
    row, part, span = (free_name(df, name) for name in ("_row", "_part", "_span"))
    # Stored once, so that row numbers and range counts come from the same partitioning.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(row, F.monotonically_increasing_id()).checkpoint()
    ranged = ranged.withColumn(part, F.shiftright(row, 33)).withColumn(row, F.col(row).bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ranged.groupBy(part).agg(F.count("*").alias("n"))
    # One row per range: bounded by the number of shuffle partitions.
    starts = counts.select(part, F.struct(
        (F.sum("n").over(Window.orderBy(part)) - F.col("n")).alias("start"), F.sum("n").over(Window.partitionBy()).alias("all")).alias(span))
    placed = ranged.join(F.broadcast(starts), part)
    rank = f"({span}.start + {row})"
    shard = f"({rank} * {shards} div {span}.all)"
    first = f"(({shard} * {span}.all + {shards - 1}) div {shards})"
    return put(placed, shard=F.expr(shard).cast("int"), slot=F.expr(f"{rank} - {first}")).drop(part, row, span)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, in curve order.

    The rows are still range-partitioned along the curve, so each task writes the piece of
    one or two shards that it holds: nothing is shuffled and every file covers a short run.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
