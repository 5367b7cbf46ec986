"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count grows with the logarithm of a component's size, not with its diameter.
Neighbours are aggregated rather than collected into lists, so high-degree nodes cause no skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    nullif,
)

from tillflow.operators.frames import union_all
from tillflow.operators.joins import skew_join
from tillflow.workspace import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, ignoring self-loops."""
    current_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    while True:
        nodes, node_count, unconverged_count = _find_min_neighbours(current_edges)
        if not unconverged_count:
            return nodes.withColumnRenamed("least", "component")

        # Large-star: reconnect each edge's higher node to the minimum neighbour of its lower node.
        min_by_low = nodes.withColumnRenamed("node", "low")
        large_star = skew_join(
            current_edges, min_by_low, ["low"], ["high"], lookup_rows=node_count
        )
        large_star = large_star.select("high", col("least").alias("low"))

        # Small-star: connect each node and all its lower neighbours to their minimum.
        min_by_high = large_star.groupBy("high").agg(F.min("low").alias("least"))
        small_star = skew_join(
            large_star, min_by_high, ["high"], ["low"], lookup_rows=node_count
        ).select(
            coalesce(nullif("low", "least"), "high").alias("high"),
            col("least").alias("low"),
        )
        current_edges = materialize(small_star.distinct(), "links")


def _find_min_neighbours(edges: DataFrame) -> tuple[DataFrame, int, int]:
    """Return each node's minimum neighbour (itself included), plus total and unconverged counts.

    A node has converged if it is the centre of a star or if its only edge leads to a lower node.
    """
    endpoints = union_all(
        [
            edges.select(col("high").alias("node"), "low"),
            edges.select(col("low").alias("node")),
        ]
    )
    nodes = endpoints.groupBy("node").agg(
        least("node", F.min("low")).alias("least"), count("*").alias("links")
    )
    is_unconverged = (col("least") < col("node")) & (col("links") > 1)
    nodes = materialize(nodes.withColumn("unsettled", is_unconverged), "nodes")
    node_count, unconverged_count = nodes.agg(count("*"), count_if("unsettled")).head()
    return nodes.select("node", "least"), node_count, unconverged_count
