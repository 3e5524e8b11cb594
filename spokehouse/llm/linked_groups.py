"""Connected components over 64-bit node IDs, where most are small and a few may be very large."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spokehouse.llm.arrays import coalesce_batches
from spokehouse.operators.joins import join_groups
from spokehouse.operators.reachability import connected_components
from spokehouse.sources.work import materialize, materialize_with_metrics

_EDGE_BYTES = 16


class UnionFind:
    """Union-find over the values of one batch. Each component's root is its minimum value."""

    def __init__(self, values: np.ndarray):
        self.nodes, self._node_at = np.unique(values, return_inverse=True)
        self._parents = np.arange(len(self.nodes))

    @property
    def roots(self) -> np.ndarray:
        """The root of each node in ``nodes``."""
        return self.nodes[self._parents]

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of nodes, given as indices into the input values."""
        left = self._node_at[left]
        right = self._node_at[right]
        while (is_disjoint := self._parents[left] != self._parents[right]).any():
            left = self._parents[left[is_disjoint]]
            right = self._parents[right[is_disjoint]]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self._parents[self._parents], self._parents
            ):
                self._parents = grandparents


def find_connected_components(
    edges: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Label each ``node`` in the (``src``, ``dst``) edges with its component's minimum as ``group``.

    Each task first runs union-find on a bounded subset of the edges, which resolves the small
    components. Only edges connecting components from different tasks enter the iterative joins.
    """
    rebalanced_edges = edges.distinct().hint("rebalance", "dst")
    edges, metrics = materialize_with_metrics(
        rebalanced_edges, "links", links=count("*")
    )

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, links_per_task * _EDGE_BYTES):
            union_find = UnionFind(
                np.concatenate([batch["src"].to_numpy(), batch["dst"].to_numpy()])
            )
            union_find.unite(np.arange(len(batch)), np.arange(len(batch)) + len(batch))
            yield pa.record_batch({"node": union_find.nodes, "root": union_find.roots})

    coalesced_edges = edges.coalesce(max(1, ceil(metrics["links"] / links_per_task)))
    roots = materialize(
        coalesced_edges.mapInArrow(find_local_components, "node long, root long"),
        "roots",
    )
    min_roots = roots.groupBy("node").agg(F.min("root").alias("home"))
    root_edges = (
        join_groups(roots, min_roots, ["node"])
        .select("root", "home")
        .toDF("src", "dst")
    )
    components = connected_components(
        roots.select(col("root").alias("node")).distinct(), root_edges
    )
    root_labels = components.select(
        col("node").alias("home"), col("component").alias("group")
    )
    return join_groups(min_roots, root_labels, ["home"]).select("node", "group")
