"""Community detection on weighted graphs, using a parallel variant of the Louvain method.

The method optimizes modularity: the fraction of edge weight within communities, minus the fraction
expected by chance. This keeps a highly connected hub from merging all nodes into one community.
"""

from itertools import count
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, when, xxhash64

from spokehouse.operators.groups import sum_by
from spokehouse.operators.joins import join_groups
from spokehouse.sources.work import materialize, materialize_with_metrics

# Minimum fraction of a level's total modularity gain that a pass must add for another pass to run.
_NEXT_PASS_THRESHOLD = 0.25


class _AssignmentEvaluation(NamedTuple):
    """A scored assignment of ``nodes``, with their current ``community`` and preferred one (``wanted``).

    ``promised`` is the sum of the modularity gains of those moves, each assuming no other node moves.
    """

    nodes: DataFrame
    modularity: float
    promised: float


def detect_communities(edges: DataFrame, min_gain: float = 0.002) -> DataFrame:
    """Assign a ``community`` to each ``node`` in an edge list of ``src``, ``dst`` and ``weight``.

    Edges are treated as undirected, and each community is labelled with one of its nodes. Nodes
    move between communities while modularity improves by ``min_gain``; each community is then
    collapsed into one node and the process repeats. It terminates because modularity is at most 1.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    # Zero-weight self-loops ensure that every node's current community is one of its candidates.
    symmetric_edges = edges.selectExpr(
        "stack(4, src, dst, double(weight), dst, src, double(weight), src, src, 0D, dst, dst, 0D)"
        " AS (node, other, weight)"
    )
    adjacency, metrics = materialize_with_metrics(
        _build_adjacency(symmetric_edges), "links", weight=F.sum("weight")
    )
    memberships = _init_singleton_communities(adjacency).drop("degree")
    while metrics["weight"]:
        assignment, gain = _optimize_modularity(adjacency, metrics["weight"], min_gain)
        memberships = _relabel(memberships, "community", assignment)
        if gain < min_gain:
            break
        coarsened_edges = _relabel(
            _relabel(adjacency.drop("degree"), "node", assignment), "other", assignment
        )
        adjacency = materialize(_build_adjacency(coarsened_edges), "links")
    return memberships.select("node", "community")


def _build_adjacency(edges: DataFrame) -> DataFrame:
    """Sum ``weight`` per (``node``, ``other``) pair and add the node's weighted ``degree``."""
    adjacency = sum_by(edges, ["node", "other"])
    return join_groups(
        adjacency,
        adjacency.groupBy("node").agg(F.sum("weight").alias("degree")),
        ["node"],
    )


def _init_singleton_communities(adjacency: DataFrame) -> DataFrame:
    return adjacency.filter("node = other").selectExpr(
        "node", "degree", "node AS community"
    )


def _relabel(df: DataFrame, column: str, assignment: DataFrame) -> DataFrame:
    labels = assignment.select("node", "community").toDF(column, "_label")
    return df.join(labels, column).withColumn(column, col("_label")).drop("_label")


def _optimize_modularity(
    adjacency: DataFrame, total_weight: float, min_gain: float
) -> tuple[DataFrame, float]:
    """Run the local moving phase from singleton communities; return the best assignment and its gain.

    Simultaneous moves can conflict. Whenever they do, the fraction of nodes allowed to move is
    halved. Once a pass adds little to the level's total gain, further optimization is deferred to
    the next level, where passes over the smaller graph are cheaper.
    """
    initial = best = _evaluate_assignment(
        adjacency, _init_singleton_communities(adjacency), total_weight
    )
    num_buckets = 1
    for seed in count():
        if best.promised / num_buckets < min_gain:
            break
        can_move = pmod(xxhash64(lit(seed), "node"), lit(num_buckets)) == 0
        community = when(can_move, col("wanted")).otherwise(col("community"))
        trial = _evaluate_assignment(
            adjacency, best.nodes.withColumn("community", community), total_weight
        )
        gain = trial.modularity - best.modularity
        best = max(best, trial, key=attrgetter("modularity"))
        if max(gain, min_gain) < _NEXT_PASS_THRESHOLD * (
            best.modularity - initial.modularity
        ):
            break
        if gain < min_gain:
            num_buckets *= 2
    return best.nodes, best.modularity - initial.modularity


def _evaluate_assignment(
    adjacency: DataFrame, assignment: DataFrame, total_weight: float
) -> _AssignmentEvaluation:
    """Compute an assignment's modularity and find the best neighbouring community for each node."""
    community_stats = assignment.groupBy("community").agg(
        F.sum("degree").alias("volume"), (F.count("*") == 1).alias("alone")
    )
    neighbours = join_groups(
        assignment.selectExpr("node AS other", "community"),
        community_stats,
        ["community"],
    )
    candidates = (
        adjacency.join(neighbours, "other")
        .groupBy("node", "degree", "community", "volume", "alone")
        .agg(
            expr("bool_or(node = other) AS at_home"),
            expr("sum(weight) AS weight"),
            expr("sum(if(node = other, 0, weight)) AS pull"),
        )
    )
    expected_weight = expr("degree * (volume - if(at_home, degree, 0))") / total_weight
    scored_candidate = struct(
        ((col("pull") - expected_weight) / total_weight).alias("fit"),
        "at_home",
        struct("volume", "community").alias("rank"),
        "alone",
        ((col("weight") - expr("degree * volume") / total_weight) / total_weight).alias(
            "modularity"
        ),
    )
    best_candidates = candidates.groupBy("node", "degree").agg(
        F.max(scored_candidate).alias("best"),
        F.max(when(col("at_home"), scored_candidate)).alias("home"),
    )
    # Two singletons that select each other would just swap communities, so the higher-ranked one stays.
    chosen = expr("if(home.alone AND best.alone AND best.rank < home.rank, home, best)")
    nodes = best_candidates.withColumn("chosen", chosen).selectExpr(
        "node",
        "degree",
        "home.rank.community",
        "chosen.rank.community AS wanted",
        "home.modularity",
        "2 * (chosen.fit - home.fit) AS promised",
    )
    nodes, metrics = materialize_with_metrics(
        nodes, "grouping", modularity=F.sum("modularity"), promised=F.sum("promised")
    )
    return _AssignmentEvaluation(nodes, **metrics)
