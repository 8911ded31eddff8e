"""Graph traversals agree with plain breadth-first search and union-find over the same edges."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from transitflow.operators import graph
from transitflow.plans import queries as q


@pytest.fixture(scope="module")
def edges(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    g = q._graph(spark, root)
    return g, [(r["node1"], r["node2"]) for r in g.select("node1", "node2").collect()]


def test_components_match_union_find(spark, edges):
    g, pairs = edges
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for n in list(parent):
        members[find(n)].append(n)
    expected = {n: min(group) for group in members.values() for n in group}
    got = {r["node"]: r["cluster"] for r in graph.connected_components(g).collect()}
    assert got == expected


def test_reachable_matches_bfs(spark, edges):
    g, pairs = edges
    adj = collections.defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None:
            adj[a].add(b)
    start = "201"
    dist, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    start_df = spark.createDataFrame([(start,)], "node string")
    got = {r["node"]: r["hops"] for r in graph.reachable_nodes(g, start_df).collect()}
    assert got == dist


def test_isolated_start_is_returned_alone(spark, edges):
    g, _ = edges
    start_df = spark.createDataFrame([("no-such-node",)], "node string")
    assert [tuple(r) for r in graph.reachable_nodes(g, start_df).collect()] == [("no-such-node", 0)]


def test_tiny_graph_components(spark):
    e = spark.createDataFrame([("b", "c"), ("c", "b"), ("d", "d"), ("a", "e")], "node1 string, node2 string")
    got = {r["node"]: r["cluster"] for r in graph.connected_components(e).collect()}
    assert got == {"b": "b", "c": "b", "d": "d", "a": "a", "e": "a"}


def test_reachable_start_node_of_query(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = q.reachable_nodes_query(spark, root)
    start = out.filter(F.col("hops") == 0).collect()
    assert len(start) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fewest_hops_matches_bfs_over_graph(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pairs = [(r["node1"], r["node2"]) for r in q._graph(spark, root).select("node1", "node2").collect()]
    adj = collections.defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None:
            adj[a].add(b)
    got = {r["node"]: r["hops"] for r in q.reachable_nodes_query(spark, root).collect()}
    (start,) = [n for n, h in got.items() if h == 0]
    dist, frontier = {start: 0}, [start]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    assert got == dist


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transfer_clusters_match_union_find(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    pairs = [(r["node1"], r["node2"]) for r in q._graph(spark, root).select("node1", "node2").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is None or b is None:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for n in list(parent)}
    got = {r["node"]: r["cluster"] for r in q.transfer_clusters_query(spark, root).collect()}
    assert got == expected
