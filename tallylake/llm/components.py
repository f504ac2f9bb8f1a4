"""Connected components of a document graph, computed by iterative contraction of its edge list.

Each task finds the components of its own partition, and every node takes as its leader the
lowest-hash node that any task connected it to. Rehashing in each iteration shrinks even a chain by
a constant factor, and a star collapses to one node per task. Each task processes at most roughly
``links_per_task`` edges.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join
from tallylake.storage import Workspace

EDGES_PER_TASK = 1_000_000


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the roots of nodes 0 to ``num_nodes`` - 1, by min-root hooking and pointer jumping."""
    root = np.arange(num_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch[side].to_numpy(), batch[f"{side}_rank"].to_numpy()])
        for batch in batches
        for side in "ab"
    ]
    if endpoints:
        ids, ranks = np.concatenate(endpoints[0::2] + endpoints[1::2], axis=1)
        ranks, first_indices, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = ids[first_indices]
        root = _find_component_roots(len(ranks), *np.split(local_ids, 2))
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[root], "rank": ranks[root]}
        )


def _leaders(edges: DataFrame, num_partitions: int, iteration: int) -> DataFrame:
    # xxhash64 is a bijection on 64-bit integers, so node ranks are unique.
    ranked = edges.repartition(num_partitions).withColumns(
        {f"{side}_rank": F.xxhash64(F.lit(iteration), side) for side in "ab"}
    )
    local_leaders = ranked.mapInArrow(
        _find_local_components, "node bigint, leader bigint, rank bigint"
    )
    if num_partitions == 1:
        return local_leaders.drop("rank")
    return local_leaders.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def find_connected_components(
    edges: DataFrame,
    num_edges: int,
    scratch: Workspace,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Map each ``doc_id`` in the materialized ``edges`` (a, b) to its component's smallest ID."""
    members = None
    for iteration in count():
        num_partitions = max(math.ceil(num_edges / links_per_task), 1)
        leaders = scratch.store(_leaders(edges, num_partitions, iteration), "leaders")
        if members is None:
            members = leaders
        else:
            relabelled = skew_join(members, leaders.toDF("leader", "next"), ["leader"])
            relabelled = relabelled.selectExpr(
                "node", "coalesce(next, leader) AS leader"
            )
            members = scratch.store(relabelled, "members")
        if num_partitions == 1:
            break
        for side in "ab":
            edges = skew_join(edges, leaders.toDF(side, f"{side}_leader"), [side])
        contracted = edges.filter("a_leader != b_leader").selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        edges, num_edges = scratch.store_and_count(contracted.distinct(), "links")
    component_ids = members.groupBy("leader").agg(F.min("node").alias("component_id"))
    components = skew_join(members, component_ids, ["leader"]).selectExpr(
        "node AS doc_id", "component_id"
    )
    return scratch.store(components, "components")
