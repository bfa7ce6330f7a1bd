"""Connected components, using union-find within a task and graph contraction across the cluster."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import materialize
from tickloom.llm.tasks import Columns, map_groups
from tickloom.runtime import temporary_snapshots

# Once contraction has reduced the graph to at most this many edges, a single task processes the rest.
MAX_LINKS_IN_TASK = 500_000


class UnionFind:
    """Disjoint sets over the integers in ``range(size)``. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def find(self, members: np.ndarray) -> np.ndarray:
        roots = self._parents[members]
        while not np.array_equal(parents := self._parents[roots], roots):
            self._parents[roots] = self._parents[parents]
            roots = self._parents[roots]
        self._parents[members] = roots
        return roots

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every i."""
        while len(left):
            left, right = self.find(left), self.find(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def connected_components(
    links: DataFrame, max_links_in_task: int = MAX_LINKS_IN_TASK
) -> DataFrame:
    """Return ``node, component`` for each node in the edge list ``a, b``. A component's id is one of its nodes.

    ``links`` is read multiple times. Each round contracts every node into its lowest-ranked neighbour, ranking by id in
    the first round and randomly after that. This shrinks any graph by a constant factor (Bögeholz, Brand and Todor,
    2020).
    """

    def find_components(edges: DataFrame, depth: int) -> DataFrame:
        pairs = (
            F.struct(F.col(src).alias("node"), F.col(dst).alias("near"))
            for src in "ab"
            for dst in "ab"
        )
        priority = F.xxhash64("near", F.lit(depth)) if depth else F.col("near")
        neighbours = edges.select(F.inline(F.array(*pairs))).groupBy("node")
        parents = materialize(
            neighbours.agg(F.min_by("near", priority).alias("parent"))
        )
        for endpoint in "ab":
            edges = edges.join(parents.toDF(endpoint, f"{endpoint}_parent"), endpoint)
        endpoints = F.least("a_parent", "b_parent").alias("a"), F.greatest(
            "a_parent", "b_parent"
        ).alias("b")
        edges = materialize(edges.select(*endpoints).filter("a != b").distinct())
        n_edges = edges.count()
        if not n_edges:
            return parents.toDF("node", "component")
        if n_edges > max_links_in_task:
            parent_components = find_components(edges, depth + 1)
        else:
            parent_components = map_groups(
                edges.withColumn("task", F.lit(0)),
                ["task"],
                _compute_local_components,
                "node long, component long",
            )
        joined = parents.join(
            parent_components.toDF("parent", "component"), "parent", "left"
        )
        return joined.select(
            "node", F.coalesce("component", "parent").alias("component")
        )

    with temporary_snapshots() as retain:
        return retain(materialize(find_components(links, 0)))


def _compute_local_components(links: pa.RecordBatch) -> Columns:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    union_find = UnionFind(len(nodes))
    union_find.union(*np.split(endpoints, 2))
    return {"node": nodes, "component": nodes[union_find.find(np.arange(len(nodes)))]}
