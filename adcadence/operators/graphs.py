"""Iterative graph algorithms on edge lists, with state checkpointed to shared storage."""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import sum_or_zero
from adcadence.operators.frames import skew_aware_join, union_by_name
from adcadence.sources.scratch import IterationState, materialized

STEPS_PER_CHECKPOINT = 6
MAX_CHECKPOINTS = 100

_RESIDUAL_COLUMNS = [f"residual_{step}" for step in range(STEPS_PER_CHECKPOINT + 1)]


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return ``(node, component)`` for every node connected to a node with a smaller ID.

    A component is identified by its minimum node ID. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which roughly
    halve path lengths per iteration, never add edges, and need only each neighbourhood's minimum.
    """
    state = IterationState()
    oriented_edges = edges.filter(F.col(source_col) != F.col(target_col)).select(
        F.greatest(source_col, target_col).alias("node"),
        F.least(source_col, target_col).alias("component"),
    )
    oriented_edges = state.save(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = state.save(_small_star(_large_star(oriented_edges)))
    return oriented_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("component")).toDF("component", "lowest")
    )
    joined = skew_aware_join(edges, min_neighbours, ["component"])
    return joined.select("node", F.coalesce("lowest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to their minimum."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    source_node = F.coalesce(F.nullif("component", "lowest"), "node")
    new_edges = skew_aware_join(edges, min_neighbours, ["node"]).select(
        source_node, "lowest"
    )
    return new_edges.toDF("node", "component").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "component")).alias("end", "node")
    )
    not_converged = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6
) -> DataFrame:
    """Compute weighted PageRank and return ``(node, score)``.

    ``nodes`` has the column ``node``, and ``edges`` has ``source``, ``target`` and ``weight``. The
    random walk follows an edge with probability ``damping``; otherwise, or from a dangling node, it
    teleports to a random node. Each score's relative error is at most ``tolerance``.

    An unnormalized score is 1 plus the incoming contributions, so dangling nodes need no special
    handling. Each node's residual in that equation is propagated along the edges for a few steps.
    The steps are then combined to minimize the residual (reduced rank extrapolation), which roughly
    halves the number of iterations.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transition_prob = damping * F.col("weight") / F.col("outflow")
    normalized_edges = skew_aware_join(edges, out_weights, ["source"]).select(
        "source", "target", transition_prob.alias("share")
    )
    # A self-loop with a null share carries each node's state into the next iteration.
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target")
    )

    state = IterationState()
    estimate = nodes.select(
        "node", F.lit(0.0).alias("score"), F.lit(1.0).alias(_RESIDUAL_COLUMNS[0])
    )
    with materialized(union_by_name([normalized_edges, self_loops])) as transitions:
        for _ in range(MAX_CHECKPOINTS):
            for residual_col, output_col in pairwise(_RESIDUAL_COLUMNS):
                estimate = _propagate_residual(
                    estimate, transitions, residual_col, output_col
                )
            estimate, residual_norm = _extrapolate_steps(state.save(estimate))
            if 2 * residual_norm <= tolerance:
                total = estimate.agg(F.sum("score")).scalar()
                return estimate.select("node", (F.col("score") / total).alias("score"))
    raise RuntimeError(f"the scores did not settle to within {tolerance}")


def _propagate_residual(
    estimate: DataFrame, transitions: DataFrame, residual_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the weighted sum of ``residual_col`` over each node's incoming edges."""
    state_cols = [name for name in estimate.columns if name != "node"]
    return (
        skew_aware_join(
            transitions,
            estimate.withColumnRenamed("node", "source"),
            ["source"],
            "inner",
        )
        .groupBy(F.col("target").alias("node"))
        .agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE share IS NULL) AS {name}")
                for name in state_cols
            ),
            sum_or_zero(F.col(residual_col) * F.col("share")).alias(output_col),
        )
    )


def _extrapolate_steps(steps: DataFrame) -> tuple[DataFrame, float]:
    """Combine the steps with weights that sum to 1; return the estimate and its residual norm."""
    dot_products = ", ".join(
        f"sum({left} * {right})"
        for left in _RESIDUAL_COLUMNS
        for right in _RESIDUAL_COLUMNS
    )
    sums = steps.selectExpr(f"array({dot_products})").first()[0]
    gram = np.array([value or 0.0 for value in sums]).reshape(
        len(_RESIDUAL_COLUMNS), -1
    )
    # Regularize to keep the system solvable when residuals are linearly dependent or zero.
    gram += np.diag(np.diag(gram) * 1e-13 + 1e-40)
    weights = np.linalg.solve(gram, np.ones(len(gram)))
    weights /= weights.sum()

    def combine_residuals(factors: np.ndarray) -> Column:
        return sum(
            F.col(name) * factor
            for name, factor in zip(_RESIDUAL_COLUMNS, factors.tolist())
        )

    score = F.col("score") + combine_residuals(1 - weights.cumsum())
    estimate = steps.select(
        "node",
        score.alias("score"),
        combine_residuals(weights).alias(_RESIDUAL_COLUMNS[0]),
    )
    return estimate, float(np.sqrt(abs(weights @ gram @ weights)))
