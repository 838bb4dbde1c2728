"""Connected components by repeated contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forewatch.operators.lookups import salted_join
from forewatch.sources.scratch import materialize


def connected_components(
    edges: DataFrame, task_edges: int = 500_000, depth: int = 0
) -> DataFrame:
    """Return the `node` and `component` id of every endpoint of the (`node`, `other`) edges.

    Each node is contracted into a hub in its neighbourhood, leaving only edges between different
    hubs. The first level uses the smallest `other` as the hub, which collapses a star in one step.
    Later levels choose it pseudo-randomly, which shrinks any graph by a constant factor. Each level
    is materialized. Once at most `task_edges` edges remain, one task processes them in memory.
    """
    reversed_edges = edges.select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
    if depth:
        symmetric_edges = edges.unionByName(reversed_edges)
        hub_candidates = symmetric_edges.select(
            "node", F.explode(F.array("node", "other")).alias("hub")
        )
        hub = F.min(F.struct(F.xxhash64("hub", F.lit(depth)), "hub")).hub
    else:
        hub_candidates = edges.select(
            F.explode(F.array("node", "other")).alias("node"), edges.other.alias("hub")
        )
        hub = F.min("hub")
    hubs = materialize(hub_candidates.groupBy("node").agg(hub.alias("hub")))

    hub_edges = edges.select("node", "other")
    for _ in range(2):
        joined = salted_join(hub_edges, hubs, ["node"])
        hub_edges = joined.select(
            F.col("other").alias("node"), F.col("hub").alias("other")
        )
    hub_edges = materialize(
        hub_edges.filter(F.col("node") != F.col("other")).distinct()
    )

    if hub_edges.count() <= task_edges:
        hub_components = hub_edges.groupBy().applyInArrow(
            _components_in_memory, "node long, component long"
        )
    else:
        hub_components = connected_components(hub_edges, task_edges, depth + 1)
    labelled = salted_join(
        hubs, hub_components.withColumnRenamed("node", "hub"), ["hub"], "left"
    )
    return materialize(
        labelled.select("node", F.coalesce("component", "hub").alias("component"))
    )


def _components_in_memory(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pa.table({"node": nodes, "component": nodes[parent]})
