"""Joining rows with one result row per group, when a few groups may hold most of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitflow.session import checkpoint_dir

BROADCAST_ROWS = 200_000
SALTS = 32


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], spread: Column, how: str = "inner") -> DataFrame:
    """Add the columns of ``groups``, which has one row per ``keys``; null keys are equal to each other.

    The groups are stored and counted first. Up to ``BROADCAST_ROWS`` of them are broadcast. More
    are joined on the keys and a salt drawn from ``spread``, so the rows of a large group
    meet their result in ``SALTS`` places and not in one.
    """
    checkpoint_dir(rows.sparkSession)
    groups = groups.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in groups.columns if c not in keys]).checkpoint()
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    if groups.count() <= BROADCAST_ROWS:
        joined = rows.join(F.broadcast(groups), same, how)
    else:
        salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
        copies = groups.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        joined = salted.join(copies, same & (F.col("_salt") == F.col("_copy")), how).drop("_salt", "_copy")
    return joined.drop(*[f"_key_{k}" for k in keys])
