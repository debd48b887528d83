"""Connected components by iterative graph contraction.

Each iteration merges every node into the minimum of itself and its neighbours, until no edges remain. Iterations
alternate between ordering by id, which collapses a star or clique immediately, and a fresh pseudorandom ordering. The
latter removes a constant fraction of the nodes in expectation, so even a long chain takes O(log n) iterations, and
the edge count never grows (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
All join inputs are materialized, so Spark can split the skewed partitions of high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.sources.scratch import checkpoint_to_parquet, workspace

_EDGE_COLUMNS = ("src", "dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`src`, `dst`) with its `component`, the id of one member node.

    Scans `edges` twice, so pass a materialized DataFrame.
    """
    with workspace(edges.sparkSession) as checkpoint:
        merge_maps = []
        while not merge_maps or not edges.isEmpty():
            merge_maps.append(checkpoint(_select_merge_targets(edges, len(merge_maps))))
            edges = checkpoint(_contract_edges(edges, merge_maps[-1]))

        # Propagate labels in reverse order so that the large first mapping is joined only once.
        labels = merge_maps.pop().select("node", F.col("target").alias("component"))
        while merge_maps:
            labels = _propagate_labels(merge_maps.pop(), labels)
            labels = checkpoint(labels) if merge_maps else labels
        return checkpoint_to_parquet(labels)


def _select_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    ranks = {
        column: F.xxhash64(column, F.lit(iteration)) if iteration % 2 else F.lit(0)
        for column in _EDGE_COLUMNS
    }
    min_endpoint = F.least(
        *(
            F.struct(rank.alias("draw"), F.col(column).alias("id"))
            for column, rank in ranks.items()
        )
    )
    endpoints = edges.select(
        F.explode(F.array(*_EDGE_COLUMNS)).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["id"].alias("target"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for column in _EDGE_COLUMNS:
        edges = edges.join(merge_map.toDF(column, f"new_{column}"), column)
    non_loop_edges = edges.filter("new_src != new_dst")
    return non_loop_edges.selectExpr(
        "least(new_src, new_dst) AS src", "greatest(new_src, new_dst) AS dst"
    ).distinct()


def _propagate_labels(merge_map: DataFrame, target_labels: DataFrame) -> DataFrame:
    joined = merge_map.join(target_labels.toDF("target", "later"), "target", "left")
    return joined.select("node", F.coalesce("later", "target").alias("component"))
