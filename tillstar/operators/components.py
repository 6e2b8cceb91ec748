"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
is logarithmic in the component size, and no step collects all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillstar.operators.joins import skew_join
from tillstar.scratch import ScratchSpace


def build_edges_by_shared_value(df: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) from each `node` to the minimum node with the same `value`, avoiding all pairs."""
    bounds_df = df.groupBy("value").agg(
        F.min("node").alias("b"), F.max("node").alias("highest")
    )
    shared_values_df = bounds_df.filter("b < highest").drop("highest")
    return skew_join(df, shared_values_df, ["value"]).selectExpr("node AS a", "b")


def connected_components(nodes_df: DataFrame, input_edges_df: DataFrame) -> DataFrame:
    """Label each distinct `node` with its `component`, the minimum node reachable through edges (`a`, `b`)."""
    with ScratchSpace(nodes_df.sparkSession) as scratch:
        oriented_df = input_edges_df.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        edges_df = scratch.table(oriented_df.distinct())
        while not _is_star_forest(edges_df):
            previous_edges_df, large_star_df = edges_df, scratch.table(
                _large_star(edges_df)
            )
            edges_df = scratch.table(_small_star(large_star_df).distinct())
            scratch.release(previous_edges_df, large_star_df)
        node_roots_df = nodes_df.join(
            edges_df.selectExpr("high AS node", "low"), "node", "left"
        )
        return scratch.result(
            node_roots_df.selectExpr("node", "coalesce(low, node) AS component")
        )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = (
        edges_df.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return skew_join(edges_df, min_neighbour_df, ["low"], "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    return skew_join(edges_df, min_neighbour_df, ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or has a single edge, which points to a root."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, leads_down)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("any(leads_down) AND count(*) > 1 AS loose"))
        .filter("loose")
        .isEmpty()
    )
