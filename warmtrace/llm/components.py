"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk 2018).

Each iteration assigns every node to the lowest-hash node in its neighbourhood and drops the resulting self-loops. The
graph shrinks geometrically, so even a long chain converges in a few iterations. Each iteration is materialized and all
joins are between materialized tables, so adaptive query execution can split a large component's skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from warmtrace.operators.skew import broadcast_if_small
from warmtrace.scratch import materialize


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("left", "right")
    min_hash_node = when(
        xxhash64(lit(seed), "left") < xxhash64(lit(seed), "right"), endpoints[0]
    ).otherwise(endpoints[1])
    candidates = edges.select(
        explode(endpoints).alias("node"), min_hash_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        edges = edges.join(leaders.toDF(side, f"{side}_leader"), side)
    leader_cols = ("left_leader", "right_leader")
    contracted = edges.select(
        least(*leader_cols).alias("left"), greatest(*leader_cols).alias("right")
    )
    return contracted.filter("left != right").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized ``node`` to ``component`` mapping for edges with long columns ``left`` and ``right``.

    Every node in the edge list gets one row. A component's id is one of its node ids and is independent of edge order.
    """
    leader_maps = []
    edges = materialize(edges.select("left", "right"))
    while not leader_maps or not edges.isEmpty():
        leader_maps.append(materialize(_elect_leaders(edges, seed=len(leader_maps))))
        edges = materialize(_contract_edges(edges, broadcast_if_small(leader_maps[-1])))

    components = leader_maps.pop().toDF("node", "component")
    for leaders in reversed(leader_maps):
        joined = leaders.join(
            broadcast_if_small(components).toDF("leader", "component"), "leader", "left"
        )
        components = materialize(
            joined.select("node", coalesce("component", "leader").alias("component"))
        )
    return components
