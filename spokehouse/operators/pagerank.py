"""Weighted PageRank over an edge DataFrame with ``src``, ``dst`` and a positive ``weight``."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from spokehouse.operators.joins import join_groups
from spokehouse.sources.work import materialize, materialize_with_metrics

STEPS_PER_PASS = 6

_STEP_PAIRS = list(combinations_with_replacement(range(STEPS_PER_PASS), 2))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute a ``score`` per ``node``. Scores sum to 1, with a total error of about ``tolerance``.

    The random walk follows an edge with probability ``damping`` and otherwise teleports to a
    random node. Dangling nodes always teleport, which only scales all scores uniformly, so the
    iteration omits their contribution and normalises once at the end.

    Each pass runs several power iteration steps (a join and a pre-aggregated sum each) and is
    materialized to a work folder. The next pass starts from the combination of iterates with the
    smallest residual (reduced rank extrapolation; Sidi, 2008), roughly halving the step count.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    if tolerance < 1e-13:
        raise ValueError("rounding errors alone exceed this tolerance")
    transitions = materialize(_build_transitions(materialize(edges, "edges")), "moves")
    last_iterate = f"x{STEPS_PER_PASS}"
    metric_exprs = {
        "mass": F.sum(last_iterate),
        "movement": expr(f"sum(abs({last_iterate} - x{STEPS_PER_PASS - 1}))"),
        **{
            f"product_{i}_{j}": expr(f"sum((x{i + 1} - x{i}) * (x{j + 1} - x{j}))")
            for i, j in _STEP_PAIRS
        },
    }
    scores = transitions.filter("stays").select(
        col("dst").alias("node"), lit(1.0).alias("x0")
    )
    extrapolating = True
    previous_residual = float("inf")
    while True:
        for _ in range(STEPS_PER_PASS):
            scores = _add_next_iterate(scores, transitions, damping)
        scores, metrics = materialize_with_metrics(scores, "scores", **metric_exprs)
        mass = metrics["mass"] or 1.0
        residual = metrics["movement"] or 0.0
        if residual * damping / (1 - damping) <= tolerance * mass:
            return scores.select("node", (col(last_iterate) / mass).alias("score"))
        # Plain power iteration guarantees this convergence rate; stop extrapolating if slower.
        extrapolating &= residual <= previous_residual * damping**STEPS_PER_PASS
        previous_residual = residual
        initial_score = (
            _extrapolate_scores(metrics) if extrapolating else col(last_iterate)
        )
        scores = scores.select("node", initial_score.alias("x0"))


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Compute transition probabilities and add a zero-weight self-loop (``stays``) per node."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    transitions = join_groups(edges, out_weights, ["src"]).selectExpr(
        "src AS node", "dst", "weight / leaving AS share", "false AS stays"
    )
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    return transitions.union(nodes.selectExpr("node", "node AS dst", "0D", "true"))


def _add_next_iterate(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Add the next iterate as a column, carrying earlier ones forward on the ``stays`` rows."""
    iterates = scores.columns[1:]
    previous_iterates = [
        expr(f"max({name}) FILTER (WHERE stays) AS {name}") for name in iterates
    ]
    incoming_score = expr(f"sum(share * {iterates[-1]})")
    return (
        join_groups(transitions, scores, ["node"])
        .groupBy(col("dst").alias("node"))
        .agg(
            *previous_iterates,
            (1 - damping + damping * incoming_score).alias(f"x{len(iterates)}"),
        )
    )


def _extrapolate_scores(metrics: dict[str, float]) -> Column:
    """Combine a pass's iterates using weights that sum to 1 and minimize the residual norm."""
    gram_matrix = np.empty((STEPS_PER_PASS, STEPS_PER_PASS))
    for i, j in _STEP_PAIRS:
        gram_matrix[i, j] = gram_matrix[j, i] = metrics[f"product_{i}_{j}"]
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(STEPS_PER_PASS)
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return sum(
        col(f"x{i + 1}") * float(w) for i, w in enumerate(weights / weights.sum())
    )
