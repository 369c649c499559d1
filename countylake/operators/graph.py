"""Graph operators on edge DataFrames ``(src, dst)`` of string node ids.

Each round is one or two joins and an aggregate, so the graph stays spread
over the cluster.  Iterative operators checkpoint their state every round to
keep the lineage (and the plan) short; the number of rounds depends on the
graph's shape, not on the size of the data.

* ``connected_components`` -- alternating large-star / small-star rounds
  (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014);
  converges in O(log^2 n) rounds.
* ``multi_source_bfs``     -- fewest directed steps to any marked node, with
  the smallest marked node at that distance.
* ``two_hop``              -- nodes within one or two directed steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countylake.config import checkpoint_dir


def _pin(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node around u."""
    und = _undirected(e)
    m = und.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    larger = und.where(F.col("dst") > F.col("src")).join(m, "src")
    return larger.select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    und = _undirected(e)
    smaller = und.where(F.col("dst") < F.col("src"))
    m = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    linked = smaller.join(m, "src")
    out = linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select("src", F.col("m").alias("dst"))
    )
    return out.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``node, component`` where component is the smallest node id reachable.

    ``nodes`` adds isolated nodes (their own component).
    """
    e = _pin(_undirected(edges.select("src", "dst")))
    previous = None
    while True:
        e = _pin(_small_star(_large_star(e)))
        signature = e.agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64("src", "dst")).alias("h")
        ).first()
        if signature == previous:
            break
        previous = signature
    # after convergence every edge points from a node to its component's minimum
    labels = e.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component"))
    roots = labels.select(F.col("component").alias("node")).distinct().withColumn(
        "component", F.col("node")
    )
    labelled = labels.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
    if nodes is not None:
        isolated = nodes.select("node").distinct().join(labelled, "node", "left_anti")
        labelled = labelled.unionByName(isolated.withColumn("component", F.col("node")))
    return labelled


def multi_source_bfs(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``node, hops, nearest`` for nodes that can reach a source along edges.

    ``sources`` has a ``node`` column; a source has hops 0 and is its own
    nearest.  A node one step before a node at distance d gets distance d + 1
    and the smallest ``nearest`` among such next nodes.
    """
    reverse = edges.select(F.col("dst").alias("node"), F.col("src").alias("prev"))
    frontier = _pin(
        sources.select("node").distinct().select(
            "node", F.lit(0).alias("hops"), F.col("node").alias("nearest")
        )
    )
    # every level is checkpointed once; the visited set is the union of levels
    visited = frontier
    level = 0
    while True:
        level += 1
        step = (
            frontier.join(reverse, "node")
            .groupBy(F.col("prev").alias("node"))
            .agg(F.min("nearest").alias("nearest"))
            .join(visited.select("node"), "node", "left_anti")
            .select("node", F.lit(level).alias("hops"), "nearest")
        )
        frontier = _pin(step)
        if frontier.isEmpty():
            break
        visited = visited.unionByName(frontier)
    return visited


def two_hop(edges: DataFrame) -> DataFrame:
    """``src, within_two, first_ring_size, second_ring_size`` per node with an edge."""
    e = edges.select("src", "dst").distinct()
    second = (
        e.alias("a")
        .join(e.alias("b"), F.col("a.dst") == F.col("b.src"))
        .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst"))
    )
    reach = e.unionByName(second).where(F.col("src") != F.col("dst"))
    within = reach.groupBy("src").agg(F.sort_array(F.collect_set("dst")).alias("within_two"))
    first = e.where(F.col("src") != F.col("dst")).groupBy("src").agg(
        F.count("*").alias("first_ring_size")
    )
    return within.join(first, "src", "left").select(
        "src",
        "within_two",
        F.coalesce(F.col("first_ring_size"), F.lit(0)).cast("int").alias("first_ring_size"),
        (F.size("within_two") - F.coalesce(F.col("first_ring_size"), F.lit(0))).cast("int").alias(
            "second_ring_size"
        ),
    )
