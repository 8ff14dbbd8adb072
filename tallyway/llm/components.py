"""Distributed connected components.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
alternate until every component is a star centered on its smallest node. Between rounds, each task
contracts its partition's edges locally, which leaves those steps little or no work for compact components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.skew import checkpoint_step, salted_left_join

EDGE_SCHEMA = "node long, root long"


def find_component_roots(
    edges_df: DataFrame, edges_at_once: int = 1_000_000
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges_df` follows `EDGE_SCHEMA`, with the smaller endpoint as `root`. Each task contracts up to
    `edges_at_once` edges at a time.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            edge_buffer = np.hstack(
                [edge_buffer, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
            )
            while edge_buffer.shape[1] > edges_at_once:
                yield contract_to_stars(*edge_buffer[:, :edges_at_once])
                edge_buffer = edge_buffer[:, edges_at_once:]
        yield contract_to_stars(*edge_buffer)

    while True:
        edges_df = checkpoint_step(
            edges_df.distinct().mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges_df):
            return edges_df.distinct()
        edges_df = _small_star(checkpoint_step(_large_star(edges_df)))


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Contract edges into a star forest with the same connected components, as `EDGE_SCHEMA` rows."""
    nodes, endpoint_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = merge_roots(np.arange(len(nodes)), *endpoint_idx.reshape(2, -1))
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to the union-find array `roots` and return the result. `roots[i]` is the smallest index connected to `i`."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its smallest neighbor."""
    min_neighbor_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return salted_left_join(edges_df, min_neighbor_df, "root", "node").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbor_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    return salted_left_join(edges_df, min_neighbor_df, "node", "root").selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node has exactly one root, treating each root as its own root."""
    assignments_df = edges_df.selectExpr("explode(array(node, root)) AS node", "root")
    return (
        assignments_df.groupBy("node")
        .agg(F.expr("min(root) < max(root) AS torn"))
        .filter("torn")
        .isEmpty()
    )
