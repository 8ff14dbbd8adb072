"""Candidate generation for set similarity using chosen-path trees (Christiani, Pagh and Sivertsen, 2018).

All sets start at the root of each tree. A node's path hash selects several samples of MinHash signature
positions, and sets with the same tokens at the sampled positions form a child. A similar pair shares
more than one child on average, so it has a constant probability of sharing a node at any depth.
Independent trees raise that probability to the target recall.

A node stops splitting in three cases. A singleton is dropped. A small node has all its pairs compared.
A dense node, which retains over half of its parent's sets, is emitted as a single candidate group:
its sets are similar on average, so further splitting would only replicate them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.batches import chunk_by_size, texts_to_bytes
from tallyway.llm.components import merge_roots
from tallyway.llm.shingles import SIGNATURE_LENGTH
from tallyway.llm.skew import adaptive_left_join
from tallyway.session import checkpoint

CANDIDATES_SCHEMA = "node long, leaf long"

_MAX_STRIDE = 8
_SIGNATURE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class ChosenPathForest:
    """Forest parameters that find a pair at exactly `min_percent` Jaccard similarity with probability about `recall`.

    Recall is much higher for more similar pairs. Nodes of up to `leaf_size` sets are compared exhaustively.
    """

    min_percent: int = 80
    recall: float = 0.999999
    leaf_size: int = 128

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "min_percent must be from 1 to 100, and recall between 0 and 1"
            )

    @property
    def stride(self) -> int:
        """Number of tokens sampled per child, chosen so that a pair at the threshold collides about half of the time."""
        return min(
            range(1, _MAX_STRIDE + 1),
            key=lambda stride: abs((self.min_percent / 100) ** stride - 0.5),
        )

    @property
    def n_children(self) -> int:
        """Number of position samples drawn at each node."""
        return math.ceil(1.5 / (self.min_percent / 100) ** self.stride)

    @property
    def n_trees(self) -> int:
        """Number of trees needed to stay within half of the false-negative budget.

        Derived from the extinction probability of a pair's shared nodes in a single tree.
        """
        collision_prob, extinction_prob = (self.min_percent / 100) ** self.stride, 0.0
        for _ in range(200):
            extinction_prob = (
                1 - collision_prob + collision_prob * extinction_prob
            ) ** self.n_children
        return next(
            n_trees
            for n_trees in count(1)
            if extinction_prob**n_trees <= (1 - self.recall) / 2
        )

    @property
    def min_tokens(self) -> int:
        """Minimum number of matching signature tokens. This cutoff uses the other half of the false-negative budget."""
        threshold = self.min_percent / 100
        pmf = (
            math.comb(SIGNATURE_LENGTH, n)
            * threshold**n
            * (1 - threshold) ** (SIGNATURE_LENGTH - n)
            for n in range(SIGNATURE_LENGTH)
        )
        return sum(
            cumulative_prob <= (1 - self.recall) / 2
            for cumulative_prob in accumulate(pmf)
        )


def find_candidate_groups(
    signatures_df: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Return overlapping groups of `signatures_df` (`node`, `signature`) such that every similar pair shares a group.

    Each row assigns `node` to the group whose smallest member is `leaf`. Pairs are never materialized.
    """
    signatures_df = signatures_df.select("node", "signature")
    root_exprs = (
        f"explode(sequence(1L, {forest.n_trees})) AS path",
        "bigint(NULL) AS parent_size",
    )
    frontier_df = signatures_df.selectExpr("*", *root_exprs)
    level_dfs = []
    is_small = F.col("size") <= forest.leaf_size
    is_dense = ~is_small & F.expr("(2 * size > parent_size) IS TRUE")
    while True:
        level_dfs.append(
            checkpoint(
                _filter_shared_nodes(
                    _expand_frontier(frontier_df, forest), forest.leaf_size
                )
            )
        )
        to_split_df = level_dfs[-1].filter(~is_small & ~is_dense)
        if to_split_df.isEmpty():
            break
        frontier_df = to_split_df.selectExpr(
            "node", "path", "size AS parent_size"
        ).join(signatures_df, "node")

    def compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunk_by_size(
                pc.list_value_length(batch["members"]).to_numpy(), _SIGNATURE_BATCH_SIZE
            ):
                yield _compare_leaf_signatures(batch["members"][start:stop], min_tokens)

    members_df = reduce(DataFrame.union, level_dfs)
    min_tokens = forest.min_tokens
    leaves = members_df.filter(is_small).join(signatures_df, "node").groupBy("path")
    leaves = leaves.agg(
        F.sort_array(F.collect_list(F.struct("node", "signature"))).alias("members")
    )
    groups_df = leaves.select("members").mapInArrow(compare_leaves, CANDIDATES_SCHEMA)
    return checkpoint(
        groups_df.union(members_df.filter(is_dense).select("node", "leaf")).distinct()
    )


def _expand_frontier(frontier_df: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return one row for each set and each child node that it hashes to."""
    position_exprs = (
        f"2 * int(pmod(xxhash64(path, child, {step}), {SIGNATURE_LENGTH})) + 1"
        for step in range(forest.stride)
    )
    tokens_sql = ", ".join(
        f"substring(signature, {position}, 2)" for position in position_exprs
    )
    return frontier_df.selectExpr(
        "*", f"explode(sequence(1, {forest.n_children})) AS child"
    ).selectExpr("node", f"xxhash64(path, child, {tokens_sql}) AS path", "parent_size")


def _filter_shared_nodes(entries_df: DataFrame, leaf_size: int) -> DataFrame:
    """Keep entries in non-singleton tree nodes, adding the node's `size` and its smallest member as `leaf`.

    Near-duplicates collide in many trees, so small nodes with identical members are deduplicated.
    """
    node_stats_df = entries_df.groupBy("path").agg(
        F.expr("count(*) AS size"),
        F.expr("min(node) AS leaf"),
        F.expr("bit_xor(xxhash64(node)) AS members"),
    )
    grouped_nodes = node_stats_df.filter("size > 1").groupBy(
        "size", "leaf", F.expr(f"if(size <= {leaf_size}, members, path)")
    )
    deduplicated_df = grouped_nodes.agg(F.min("path").alias("path")).select(
        "path", "size", "leaf"
    )
    return adaptive_left_join(entries_df, deduplicated_df, "path", "node").filter(
        "size IS NOT NULL"
    )


def _compare_leaf_signatures(leaves: pa.ListArray, min_tokens: int) -> pa.RecordBatch:
    """Compare all signature pairs within each leaf and return the connected components of the matching pairs."""
    nodes, signatures = leaves.flatten().flatten()
    nodes = nodes.to_numpy()
    tokens = np.frombuffer(texts_to_bytes(signatures)[0], np.uint16).reshape(
        -1, SIGNATURE_LENGTH
    )
    sizes = pc.list_value_length(leaves).to_numpy()
    roots = np.arange(len(nodes))
    left = np.arange(len(nodes))
    leaf_ends = np.repeat(sizes.cumsum(), sizes)
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < leaf_ends[left]]
        unmerged = left[roots[left] != roots[left + offset]]
        matched = unmerged[
            np.count_nonzero(tokens[unmerged] == tokens[unmerged + offset], axis=1)
            >= min_tokens
        ]
        roots = merge_roots(roots, matched, matched + offset)
    has_match = np.bincount(roots, minlength=len(roots))[roots] > 1
    return pa.record_batch({"node": nodes[has_match], "leaf": nodes[roots[has_match]]})
