"""Graph reachability over an edge DataFrame with ``src`` and ``dst`` columns.

Each pass uses only joins and partial aggregation and never collects adjacency lists, so a
high-degree node is just a skewed join key, which Spark splits. Each pass is materialized to a
work folder, so executor loss requires recomputing at most the current pass.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from spokehouse.operators.joins import join_groups
from spokehouse.sources.work import materialize, materialize_with_metrics


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for each pair of distinct nodes connected by a directed path.

    Each pass doubles the length covered: a shortest path of between k and 2k hops is one of
    exactly k followed by one of at most k. A chain of 1,000 nodes takes ten passes.
    """
    not_self_loop = col("src") != col("dst")
    direct_edges = edges.filter(not_self_loop).select("src", "dst").distinct()
    paths = new_paths = materialize(direct_edges.withColumn("hops", lit(1)), "paths")
    max_hops = 1
    while True:
        prefixes = new_paths.filter(col("hops") == max_hops).select(
            "src", col("dst").alias("via")
        )
        new_paths = (
            prefixes.join(paths.withColumnRenamed("src", "via"), "via")
            .filter(not_self_loop)
            .groupBy("src", "dst")
            .agg((F.min("hops") + max_hops).alias("hops"))
            .join(paths, ["src", "dst"], "left_anti")
        )
        new_paths, metrics = materialize_with_metrics(
            new_paths, "paths", most_hops=F.max("hops")
        )
        paths = paths.union(new_paths)
        max_hops *= 2
        if metrics["most_hops"] != max_hops:
            return paths


def prune_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Prune nodes that cannot be on a cycle and return the remaining edges, preserving all cycles.

    A node on a cycle has incoming and outgoing walks of every length. Each pass keeps only nodes
    with both and doubles the length, discarding shorter walks. A 1,000-node chain takes ten passes.
    """

    def induce_subgraph(graph_edges: DataFrame, nodes: DataFrame) -> DataFrame:
        out_edges = graph_edges.join(nodes.toDF("src"), "src", "left_semi")
        return out_edges.join(nodes.toDF("dst"), "dst", "left_semi").select(
            "src", "dst"
        )

    walks = edges.filter(col("src") != col("dst"))
    previous_count = None
    while True:
        candidates = walks.select("src").intersect(walks.select("dst"))
        candidates, metrics = materialize_with_metrics(
            candidates, "inner", nodes=F.count("*")
        )
        if metrics["nodes"] in (0, previous_count):
            return induce_subgraph(edges, candidates)
        pruned_walks = induce_subgraph(walks, candidates)
        previous_count = metrics["nodes"]
        doubled_walks = pruned_walks.toDF("src", "via").join(
            pruned_walks.toDF("via", "dst"), "via"
        )
        walks = materialize(doubled_walks.select("src", "dst").distinct(), "walks")


def reachable_from(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from a few start nodes, without traversing the rest of the graph.

    ``start_nodes`` has a ``node`` column plus any columns that identify the search. The result has
    the same columns, with one row per reachable node, including the start nodes.
    """
    id_columns = [name for name in start_nodes.columns if name != "node"]
    out_edges = edges.select(col("src").alias("node"), "dst")
    visited = frontier = materialize(start_nodes.distinct(), "reached")
    while True:
        neighbours = frontier.join(out_edges, "node").select(
            *id_columns, col("dst").alias("node")
        )
        unvisited = neighbours.distinct().join(
            visited, start_nodes.columns, "left_anti"
        )
        frontier, metrics = materialize_with_metrics(
            unvisited, "reached", nodes=F.count("*")
        )
        if not metrics["nodes"]:
            return visited
        visited = visited.unionByName(frontier)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the lowest node id) and the component's ``size``.

    Edges are treated as undirected. In each pass every node merges into the neighbour, or itself,
    with the lowest hash. This shrinks any graph, including long chains, by a constant factor
    (randomised contraction; Boegeholz, Brand and Todor, 2020).
    """
    labels = nodes.select("node", col("node").alias("label"))
    for seed in count():
        non_loop_edges = edges.filter(col("src") != col("dst"))
        undirected = non_loop_edges.select(
            least("src", "dst"), greatest("src", "dst")
        ).toDF("src", "dst")
        undirected, metrics = materialize_with_metrics(
            undirected.distinct(), "links", links=F.count("*")
        )
        if not metrics["links"]:
            break
        merges = materialize(_choose_merge_targets(undirected, seed), "merges")
        labels = _apply_merges(labels, "label", merges)
        edges = _apply_merges(_apply_merges(undirected, "src", merges), "dst", merges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_groups(labels, components, ["label"]).select(
        "node", "component", "size"
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_hash_node = when(hash_node("src") < hash_node("dst"), col("src")).otherwise(
        col("dst")
    )
    candidates = edges.select(
        explode(array("src", "dst")).alias("node"), min_hash_node.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("target")
    )


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "_target"), column, "left")
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")
