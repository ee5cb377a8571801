"""Connected components: a distributed join-based implementation, and a NumPy one for use within a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.joins import lookup_join
from riskframe.sources.workspace import StageFn


def connected_components(edge_list: DataFrame, stage: StageFn) -> DataFrame:
    """Label each ``id`` in a two-column edge list with the smallest id reachable from it, as ``component``.

    The smallest id of each component is omitted from the result. Large-star and small-star steps (Kiveris et al., 2014)
    alternate until only stars remain. Each is an aggregation plus a salted join, so no task receives all edges of a node.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("id"), F.least(*endpoint_cols).alias("parent")
    ).where("id != parent")
    edges = stage(edges.distinct())
    while not _has_converged(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("id").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined = lookup_join(edges, _min_parents(edges, "parent"), ["parent"])
    return joined.select("id", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node's other parents to its smallest parent."""
    joined = lookup_join(edges, _min_parents(edges, "id"), ["id"])
    return joined.selectExpr(
        "IF(parent = lowest, id, parent) AS id", "lowest AS parent"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the graph contains only stars, i.e. every node with a parent has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "id")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("max(is_child) = 1 AND count(*) > 1").alias("is_unsettled")
    )
    return nodes.where("is_unsettled").count() == 0


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node ``0 .. num_nodes - 1``, given edges ``(left, right)``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return root
