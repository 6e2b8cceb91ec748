"""Weighted PageRank on an undirected graph."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillstar.operators.joins import KeySalter, skew_join
from tillstar.scratch import ScratchSpace

# The iterations between two checkpoints run as one query, in which Spark shuffles the edges only once.
CHECKPOINT_INTERVAL = 8


def pagerank(
    edges_df: DataFrame,
    cliques_df: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute the PageRank `score` of each `node`. The scores sum to 1.

    `edges_df` holds (`node`, `other`, `weight`), each edge in both directions. `cliques_df` holds (`clique`,
    `node`) for groups too large to expand into edges: each pair of members gets one extra unit of weight.

    The transition matrix of an undirected graph has real eigenvalues, so each update can be over-relaxed
    by a fixed factor (second-order Richardson iteration). This takes a third as many iterations as
    power iteration, and the iteration count is known in advance.
    """
    with ScratchSpace(edges_df.sparkSession) as scratch:
        return scratch.result(
            _run_iterations(scratch, edges_df, cliques_df, damping, tolerance)
        )


def _run_iterations(
    scratch: ScratchSpace,
    edges_df: DataFrame,
    cliques_df: DataFrame | None,
    damping: float,
    tolerance: float,
) -> DataFrame:
    nodes_df = scratch.table(_sum_node_weights(edges_df, cliques_df))
    clique_aggregator = (
        None
        if cliques_df is None
        else _CliqueAggregator(scratch.table(skew_join(cliques_df, nodes_df, ["node"])))
    )
    salter = KeySalter(edges_df, ["node"])
    # A self-loop carries each node's last two scores forward, so an iteration reads the scores only once.
    # Its negative weight also cancels the node's own contribution to its clique totals.
    self_loops_df = nodes_df.selectExpr("node", "node AS other", "-cliques AS weight")
    transitions_df = scratch.table(
        salter.deal(edges_df.select(self_loops_df.columns).union(self_loops_df))
        .join(salter.repeat(nodes_df), salter.on)
        .selectExpr(*salter.on, "other", "weight / total AS share")
    )

    initial_score, (relaxation, num_iterations) = 1 / max(
        nodes_df.count(), 1
    ), _get_relaxation_params(damping, tolerance)
    unrelaxed_score = f"{(1 - damping) * initial_score}D + {damping}D * sum(flow)"
    update_exprs = [
        expr(
            f"{relaxation}D * ({unrelaxed_score} - sum(before)) + sum(before) AS score"
        ),
        expr("sum(score) AS before"),
    ]
    scores_df = nodes_df.select(
        "node", lit(initial_score).alias("score"), lit(initial_score).alias("before")
    )
    checkpoints = []
    for iteration in range(1, num_iterations + 1):
        contributions_df = transitions_df.join(
            salter.repeat(scores_df).hint("shuffle_hash"), salter.on
        ).selectExpr(
            "other AS node",
            "share * score AS flow",
            "if(node = other, score, 0) AS score",
            "if(node = other, before, 0) AS before",
        )
        if clique_aggregator:
            contributions_df = contributions_df.union(
                clique_aggregator.flows(scores_df)
            )
        scores_df = contributions_df.groupBy("node").agg(*update_exprs)
        # Clique aggregation rereads the scores, so without a checkpoint the plan would double every iteration.
        if clique_aggregator or iteration % CHECKPOINT_INTERVAL == 0:
            scores_df = scratch.table(scores_df)
            scratch.release(*checkpoints)
            checkpoints = [scores_df]
    return scores_df.select("node", "score")


def _sum_node_weights(edges_df: DataFrame, cliques_df: DataFrame | None) -> DataFrame:
    """Return each node's `total` edge weight and the number of `cliques` it belongs to."""
    weights_df = edges_df.selectExpr("node", "weight", "0L AS cliques")
    if cliques_df is not None:
        members_df = skew_join(
            cliques_df, cliques_df.groupBy("clique").count(), ["clique"]
        )
        weights_df = weights_df.union(members_df.selectExpr("node", "count - 1", "1L"))
    return weights_df.groupBy("node").agg(
        F.sum("weight").alias("total"), F.sum("cliques").alias("cliques")
    )


class _CliqueAggregator:
    """Sums contributions per clique and joins them back to its members, at linear rather than quadratic cost."""

    def __init__(self, members_df: DataFrame):
        self._members = members_df
        self._by_node = KeySalter(members_df, ["node"])
        self._by_clique = KeySalter(members_df, ["clique"])

    def flows(self, scores_df: DataFrame) -> DataFrame:
        clique_totals_df = (
            self._joined(self._by_node, scores_df)
            .groupBy("clique")
            .agg(expr("sum(score / total) AS flow"))
        )
        return self._joined(self._by_clique, clique_totals_df).selectExpr(
            "node", "flow", "0D AS score", "0D AS before"
        )

    def _joined(self, salter: KeySalter, right_df: DataFrame) -> DataFrame:
        return salter.deal(self._members).join(salter.repeat(right_df), salter.on)


def _get_relaxation_params(damping: float, tolerance: float) -> tuple[float, int]:
    """Return the optimal relaxation factor and the number of iterations needed to converge within `tolerance`."""
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    convergence_rate = math.sqrt(relaxation - 1)
    return relaxation, next(
        n for n in count(1) if (1 + 2 * n) * convergence_rate**n <= tolerance
    )
