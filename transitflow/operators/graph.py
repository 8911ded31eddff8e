"""Traversals of the transit graph (edges ``node1 -> node2``).

Both algorithms are iterative DataFrame joins driven by a short loop on the driver, in
the style of a Pregel superstep. Each round produces one frame holding the whole state,
written as a reliable checkpoint to the shared checkpoint folder: the next round's plan
starts from those files, so lineage and plan size stay constant, and a lost executor
costs at most the current round. Only a row count returns to the driver per round.
The number of rounds depends on the network's diameter, not on the data volume.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitflow.session import checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("node1").alias("a"), F.col("node2").alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def graph_nodes(edges: DataFrame) -> DataFrame:
    n1 = edges.select(F.col("node1").alias("node"))
    n2 = edges.select(F.col("node2").alias("node"))
    return n1.unionByName(n2).filter(F.col("node").isNotNull()).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node with ``cluster`` = the smallest node (code-point order) of its undirected component.

    Min-label propagation with pointer jumping: every round a node takes the smallest
    label among itself and its neighbours, then the label of its label. Labels only
    decrease and stay inside the component, and the loop stops when a round changes
    nothing, at which point each component carries its minimum.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    und = _undirected(edges).checkpoint()
    labels = graph_nodes(edges).select("node", F.col("node").alias("label"), F.lit(True).alias("changed")).checkpoint()
    while True:
        current = labels.select("node", "label")
        offered = und.join(current.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        merged = current.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = merged.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        flagged = jumped.join(current.withColumnRenamed("label", "old"), "node").select(
            "node", "label", (F.col("label") != F.col("old")).alias("changed")
        )
        labels = flagged.coalesce(parts).checkpoint()
        if labels.filter("changed").limit(1).count() == 0:
            break
    return labels.select("node", F.col("label").alias("cluster"))


def reachable_nodes(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Nodes reachable from the ``start`` nodes along directed edges, with the fewest hops.

    Breadth-first: each round joins the nodes found in the previous round to the edges
    and adds the targets not seen before. A start node in no edge is still returned
    with 0 hops.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.select(F.col("node1").alias("node"), F.col("node2").alias("next")).filter(
        F.col("node").isNotNull() & F.col("next").isNotNull()
    ).distinct().checkpoint()
    seen = start.select("node").filter(F.col("node").isNotNull()).distinct().withColumn("hops", F.lit(0)).checkpoint()
    for hop in count(1):
        frontier = seen.filter(F.col("hops") == hop - 1).select("node")
        step = frontier.join(e, "node").select(F.col("next").alias("node")).distinct()
        fresh = step.join(seen.select("node"), "node", "left_anti").withColumn("hops", F.lit(hop))
        # A union adds both sides' partitions; coalescing keeps the count fixed per round.
        seen = seen.unionByName(fresh).coalesce(parts).checkpoint()
        if seen.filter(F.col("hops") == hop).limit(1).count() == 0:
            break
    return seen.select("node", F.col("hops").cast("int"))
