"""Quickest travel between stops over the transit network: ride, wait and walk.

Costs come from the data: a ride between consecutive stops costs the median observed
travel time (falling back to the distance at ``FALLBACK_RIDE_MPS``), boarding a
direction at a stop costs half its median observed headway (falling back to
``FALLBACK_WAIT_S``), and walking a connection costs its distance at ``WALK_MPS``.

The search keeps the best arrival per physical node and repeats rounds until nothing
improves. One round boards every reached node, rides whole runs of consecutive stops
at once, alights, and walks one connection. Riding uses a running minimum over each
direction's stops in order: arriving at position p via boarding at an earlier q costs
``board(q) - cum(q) + cum(p)`` where ``cum`` sums ride seconds along the direction, so
the minimum over q is one window, not a pairing of every stop with every later stop.
Rounds therefore grow with the number of legs of the best route, and each round's
state is a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitflow.functions.geo import haversine_m
from transitflow.functions.tags import stop_node
from transitflow.session import checkpoint_dir

WALK_MPS = 1.3
FALLBACK_RIDE_MPS = 20 / 3.6
FALLBACK_WAIT_S = 300.0
# Improvements smaller than this (seconds) are float rounding of equal routes, not progress.
TOLERANCE_S = 1e-6


def direction_chains(stops: DataFrame, directions: DataFrame, agency_tag: str, ride_seconds: DataFrame | None,
                     unit_steps: bool = False) -> DataFrame:
    """Stop rows of every direction with their run id and cumulative ride seconds.

    A run is a stretch of consecutive positions (a gap in the numbering starts a new one).
    ``ride_seconds`` (direction_tag, from_stop, to_stop, seconds) gives observed times;
    the cheapest pair between two positions sets the step.
    """
    known = directions.filter(F.col("tag").isNotNull()).select(F.col("tag").alias("direction_tag")).distinct()
    rows = stops.filter(
        (F.col("agency_tag") == F.lit(agency_tag)) & F.col("tag").isNotNull() & F.col("stop_along_direction").isNotNull()
    ).join(known, "direction_tag", "left_semi").select(
        "direction_tag", F.col("stop_along_direction").alias("p"), "tag", "lat", "lon"
    ).distinct()
    positions = rows.select("direction_tag", "p").distinct()
    w = Window.partitionBy("direction_tag").orderBy("p")
    runs = positions.withColumn("run", F.col("p") - F.dense_rank().over(w))
    a = rows.select("direction_tag", F.col("p").alias("p0"), F.col("tag").alias("t0"), F.col("lat").alias("la0"), F.col("lon").alias("lo0"))
    b = rows.select("direction_tag", (F.col("p") - 1).alias("p0"), F.col("tag").alias("t1"), F.col("lat").alias("la1"), F.col("lon").alias("lo1"))
    pairs = a.join(b, ["direction_tag", "p0"])
    fallback = haversine_m(F.col("la0"), F.col("lo0"), F.col("la1"), F.col("lo1")) / F.lit(FALLBACK_RIDE_MPS)
    if unit_steps:
        cost = F.lit(1.0)
    elif ride_seconds is not None:
        obs = ride_seconds.select(
            "direction_tag", F.col("from_stop").alias("t0"), F.col("to_stop").alias("t1"), F.col("seconds").alias("_obs")
        )
        pairs = pairs.join(obs, ["direction_tag", "t0", "t1"], "left")
        cost = F.coalesce(F.greatest(F.col("_obs").cast("double"), F.lit(0.0)), fallback)
    else:
        cost = fallback
    steps = pairs.groupBy("direction_tag", (F.col("p0") + 1).alias("p")).agg(F.min(cost).alias("step"))
    run_w = Window.partitionBy("direction_tag", "run").orderBy("p").rowsBetween(Window.unboundedPreceding, 0)
    cum = runs.join(steps, ["direction_tag", "p"], "left").withColumn(
        "cum", F.sum(F.coalesce(F.col("step"), F.lit(0.0))).over(run_w)
    ).select("direction_tag", "p", "run", "cum")
    return rows.join(cum, ["direction_tag", "p"]).select(
        "direction_tag", "run", "p", "tag", stop_node(F.col("tag")).alias("node"), "cum"
    )


def fewest_hops(stops: DataFrame, directions: DataFrame, connections: DataFrame, agency_tag: str,
                source_nodes: DataFrame) -> DataFrame:
    """Fewest transit-graph edges from the source nodes to every reachable node.

    The graph's ride edges join consecutive stops of a direction and its walking edges
    are the connections, so this is ``quickest_routes`` with every ride step and walk
    costing 1 and boarding costing 0: one round rides whole directions, and the rounds
    needed follow the number of legs, not of edges.
    """
    chains = direction_chains(stops, directions, agency_tag, None, unit_steps=True)
    walks = connections.select(
        stop_node(F.col("stop1")).alias("node1"), stop_node(F.col("stop2")).alias("node2"), F.lit(1.0).alias("seconds")
    ).filter(F.col("node1") != F.col("node2"))
    zero_wait = chains.select("direction_tag", "tag", F.lit(0.0).alias("seconds")).distinct()
    out = quickest_routes(chains, walks, zero_wait, source_nodes)
    return out.select("node", F.col("travel_s").cast("int").alias("hops"))


def _best(df: DataFrame) -> DataFrame:
    """Per node the cheapest (cost, mode, from_node, direction_tag)."""
    return df.groupBy("node").agg(F.min(F.struct("cost", "mode", "from_node", "direction_tag")).alias("b")).select(
        "node", "b.cost", "b.mode", "b.from_node", "b.direction_tag"
    )


def quickest_routes(chains: DataFrame, walks: DataFrame, waits: DataFrame | None, source_nodes: DataFrame) -> DataFrame:
    """Quickest arrival (seconds) from the source nodes at every reachable node.

    ``walks`` holds (node1, node2, seconds); ``waits`` (direction_tag, tag, seconds).
    Returns node, travel_s, mode ('start', 'ride' or 'walk') of the last leg, from_node
    where that leg began and the direction ridden.
    """
    spark = chains.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    board_cost = F.lit(FALLBACK_WAIT_S)
    if waits is not None:
        chains = chains.join(waits.select("direction_tag", "tag", F.col("seconds").alias("_wait")), ["direction_tag", "tag"], "left")
        board_cost = F.coalesce(F.greatest(F.col("_wait"), F.lit(0.0)), F.lit(FALLBACK_WAIT_S))
    chains = chains.withColumn("wait", board_cost).select("direction_tag", "run", "p", "node", "cum", "wait").checkpoint()
    walks = walks.select("node1", "node2", F.col("seconds").alias("walk")).checkpoint()
    state = source_nodes.select("node").distinct().select(
        "node", F.lit(0.0).alias("cost"), F.lit("start").alias("mode"), F.lit(None).cast("string").alias("from_node"),
        F.lit(None).cast("string").alias("direction_tag"),
    ).checkpoint()
    ride_w = Window.partitionBy("direction_tag", "run").orderBy("p").rangeBetween(Window.unboundedPreceding, -1)
    while True:
        at = state.select("node", F.col("cost").alias("_d"))
        boarded = chains.join(at, "node", "left").withColumn("_b", F.col("_d") + F.col("wait") - F.col("cum"))
        # Only reached stops offer a boarding (a struct with a null field would sort first).
        offer = F.when(F.col("_b").isNotNull(), F.struct(F.col("_b").alias("v"), F.col("node").alias("n")))
        carried = boarded.withColumn("_m", F.min(offer).over(ride_w))
        rides = carried.filter(F.col("_m.v").isNotNull()).select(
            "node", (F.col("_m.v") + F.col("cum")).alias("cost"), F.lit("ride").alias("mode"),
            F.col("_m.n").alias("from_node"), "direction_tag",
        )
        after_ride = _best(state.unionByName(rides))
        walked = walks.join(after_ride.select(F.col("node").alias("node1"), F.col("cost").alias("_c")), "node1").select(
            F.col("node2").alias("node"), (F.col("_c") + F.col("walk")).alias("cost"), F.lit("walk").alias("mode"),
            F.col("node1").alias("from_node"), F.lit(None).cast("string").alias("direction_tag"),
        )
        # Keep the stored arrival unless a route is faster by more than the tolerance.
        new = _best(after_ride.unionByName(walked))
        new = new.join(state.select("node", F.struct("cost", "mode", "from_node", "direction_tag").alias("_s")), "node", "left")
        keep_old = F.col("_s").isNotNull() & (F.col("cost") >= F.col("_s.cost") - F.lit(TOLERANCE_S))
        new = new.select(
            "node",
            *[F.when(keep_old, F.col(f"_s.{c}")).otherwise(F.col(c)).alias(c) for c in ["cost", "mode", "from_node", "direction_tag"]],
        )
        new = new.coalesce(parts).checkpoint()
        changed = new.join(state.select("node", F.col("cost").alias("_old")), "node", "left").filter(
            F.col("_old").isNull() | (F.col("cost") < F.col("_old"))
        )
        if changed.limit(1).count() == 0:
            state = new
            break
        state = new
    return state.select("node", F.round("cost").cast("long").alias("travel_s"), "mode", "from_node", "direction_tag")


def transfer_clusters(stops: DataFrame, directions: DataFrame, connections: DataFrame, agency_tag: str) -> DataFrame:
    """Each node of the transit graph with ``cluster`` = the smallest node of its undirected component.

    Ride edges join consecutive stops of a direction, so every run of two or more
    consecutive positions is connected: one window minimum per run spreads a label over
    the whole run in a round. Walking edges and shared nodes carry labels between runs,
    and pointer jumping (a node takes its label's label) shortens chains of runs. Nodes
    are those on some edge: runs of a single stop add none.
    """
    spark = stops.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chains = direction_chains(stops, directions, agency_tag, None, unit_steps=True)
    run_size = Window.partitionBy("direction_tag", "run")
    chains = chains.withColumn("_n", F.size(F.collect_set("p").over(run_size))).filter(F.col("_n") >= 2).select(
        "direction_tag", "run", "node"
    ).checkpoint()
    walks = connections.select(stop_node(F.col("stop1")).alias("a"), stop_node(F.col("stop2")).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    walks = walks.unionByName(walks.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    nodes = chains.select("node").unionByName(walks.select(F.col("a").alias("node"))).distinct()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        on_runs = chains.join(labels, "node").withColumn(
            "label", F.min("label").over(Window.partitionBy("direction_tag", "run"))
        ).select("node", "label")
        walked = walks.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        merged = labels.unionByName(on_runs).unionByName(walked).groupBy("node").agg(F.min("label").alias("label"))
        parent = merged.select(F.col("node").alias("label"), F.col("label").alias("_grand"))
        jumped = merged.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_grand"), F.col("label"))).alias("label")
        ).coalesce(parts).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").filter(F.col("label") != F.col("_old"))
        labels = jumped
        if changed.limit(1).count() == 0:
            break
    return labels.select("node", F.col("label").alias("cluster"))
