"""Connected components and PageRank on an undirected product graph.

Both algorithms materialize intermediate results, so executor loss only recomputes one step. Both
use ``skew_join``, so a high-degree node such as a best seller is distributed across many tasks.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.hot_keys import skew_join, repeated_lookup
from tallylake.operators.sizing import can_broadcast
from tallylake.storage import materialize, materialize_with_metrics

# PageRank checkpoints its scores at this interval to keep query plans small.
ITERATIONS_PER_CHECKPOINT = 5


def _symmetrize_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    both_directions_sql = """inline(array(
        struct(product_a AS node, product_b AS neighbour),
        struct(product_b AS node, product_a AS neighbour)))"""
    return edges.selectExpr(both_directions_sql, *extra_columns)


def _materialize_and_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(df, label, rows="count(*)")
    return materialized_df, metrics["rows"]


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain, returning each step's ``node`` to ``leader`` map.

    A node's leader is the node with the lowest hash among itself and its neighbours. Reseeding the
    hash at each step shrinks even a long path by a constant factor, so the number of steps is
    logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    leader_mappings = []
    edges, edge_count = _materialize_and_count(
        edges.select("product_a", "product_b"), "links"
    )
    for step in itertools.count():
        if not edge_count:
            return leader_mappings
        leaders = materialize(
            _symmetrize_edges(edges)
            .selectExpr("node", "explode(array(node, neighbour)) AS candidate")
            .groupBy("node")
            .agg(F.expr(f"min_by(candidate, xxhash64({step}, candidate)) AS leader")),
            "leaders",
        )
        leader_mappings.append(leaders)
        for side in "ab":
            edges = skew_join(
                edges, leaders.toDF(f"product_{side}", side), [f"product_{side}"]
            )
        contracted_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS product_a", "greatest(a, b) AS product_b"
        )
        edges, edge_count = _materialize_and_count(contracted_edges.distinct(), "links")


def find_connected_components(products: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``ProductID`` with the minimum ID and the size of its connected component."""
    members = products.selectExpr("ProductID AS node", "ProductID AS leader")
    for leaders in _contract_graph(edges):
        joined = skew_join(members, leaders.toDF("leader", "next"), ["leader"])
        members = joined.selectExpr("node", "coalesce(next, leader) AS leader")
        if not can_broadcast(leaders):
            members = materialize(members, "members")
    members = materialize(members, "members")
    components = members.groupBy("leader").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    assignments = skew_join(members, components, ["leader"])
    return assignments.selectExpr("node AS ProductID", "group_id", "group_size")


def compute_page_rank(
    edges: DataFrame, weight: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank (``score``) and degree (``neighbours``) for each linked product."""
    directed_edges = materialize(
        _symmetrize_edges(edges, f"{weight} AS weight"), "edges"
    )
    degree_aggs = [F.expr("count(*) AS neighbours"), F.expr("sum(weight) AS strength")]
    nodes, node_count = _materialize_and_count(
        directed_edges.groupBy("node").agg(*degree_aggs), "nodes"
    )
    uniform_score = 1 / max(node_count, 1)
    scores = nodes.withColumn("score", F.lit(uniform_score))
    updated_score = (1 - damping) * uniform_score + damping * F.expr(
        "sum(offer * weight)"
    )
    # Edges are symmetric, so incoming edges also give a node's strength, avoiding a second join.
    update_aggs = [*degree_aggs, updated_score.alias("score")]
    with repeated_lookup(directed_edges, ["node"]) as join_edges:
        for iteration in range(1, iterations + 1):
            contributions = join_edges(
                scores.selectExpr("node", "score / strength AS offer")
            )
            scores = contributions.groupBy(F.expr("neighbour AS node")).agg(
                *update_aggs
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    return scores.selectExpr("node AS ProductID", "neighbours", "score")
