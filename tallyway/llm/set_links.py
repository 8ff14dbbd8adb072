"""Verify candidate groups against their full sets, without materialising candidate pairs.

Sets are large, so each should be shuffled about once. Sets are partitioned by `home`, the smallest node
they share a group with, and one task computes all exact intersections and returns a spanning forest.
Oversized partitions are split into blocks, which overlap slightly so that a large cluster of
near-duplicates is connected in a single pass.

A group is resolved if all its members share a block or a connected component. For the remaining groups,
blocks are compared pairwise. Blocks of the same large component are not compared with each other, so a
large cluster costs its size times the number of blocks filled by its candidates outside that component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.components import EDGE_SCHEMA, find_component_roots, merge_roots
from tallyway.llm.skew import adaptive_left_join
from tallyway.session import checkpoint

# Fixed overhead added to each set's size. It bounds the sets per block, and thus the intersection matrix.
_SET_WEIGHT = 256
# One in this many sets of a block is also replicated to its parent block (`part div 2`).
_OVERLAP = 8
_COLUMN_BATCH_SIZE = 1024
_ROW_BATCH_SIZE = 64


def find_similar_set_roots(
    groups: DataFrame, sets: DataFrame, min_percent: int, block_weight: int = 1 << 19
) -> DataFrame:
    """Return each non-root `node` of the similarity graph, with the smallest node in its component as `root`.

    `groups` is the output of `find_candidate_groups`, and `sets` has each member's `node`, `home` and `elements`.
    Every similar pair within a group ends up connected, and only similar pairs create edges. A
    block holds about `block_weight` elements, or a single larger set.
    """
    weighted = checkpoint(
        sets.selectExpr(
            "node", "home AS owner", f"size(elements) + {_SET_WEIGHT} AS weight"
        )
    )
    assigned = _assign_blocks(weighted, block_weight)
    overlap_part = f"if(pmod(hash(node), {_OVERLAP}) = 0, part div 2, part)"
    tile_members = assigned.selectExpr(
        "*", f"explode(array_distinct(array(part, {overlap_part}))) AS visited"
    )
    tile_members = tile_members.selectExpr(
        "node", "node AS component", "xxhash64(owner, visited) AS tile"
    )
    roots = checkpoint(
        find_component_roots(_find_similarity_edges(tile_members, sets, min_percent))
    )

    assigned = assigned.join(roots, "node", "left").withColumn(
        "component", F.coalesce("root", "node")
    )
    members = checkpoint(
        groups.join(assigned.select("node", "weight", "block", "component"), "node")
    )
    unresolved = checkpoint(_find_unresolved_sets(members))
    if unresolved.isEmpty():
        return roots
    return find_component_roots(
        roots.union(
            _find_similarity_edges(
                _assign_comparison_tiles(unresolved, block_weight), sets, min_percent
            )
        )
    )


def _assign_blocks(sets: DataFrame, block_weight: int) -> DataFrame:
    """Split each `owner`'s sets into blocks, adding the `block` id and its index within the owner as `part`."""
    n_parts = F.expr(f"(sum(weight) - 1) div {block_weight} + 1 AS n_parts")
    partitioned = adaptive_left_join(
        sets, sets.groupBy("owner").agg(n_parts).filter("n_parts > 1"), "owner", "node"
    )
    partitioned = partitioned.withColumn(
        "part", F.expr("pmod(xxhash64(node), coalesce(n_parts, 1))")
    )
    return partitioned.withColumn("block", F.xxhash64("owner", "part")).drop("n_parts")


def _find_unresolved_sets(members: DataFrame) -> DataFrame:
    """Return the sets in unresolved groups, with those groups as `leaves` and their smallest component as `area`."""
    is_unresolved = (
        "min(component) < max(component) AND min(block) < max(block) AS is_open"
    )
    unresolved_groups = (
        members.groupBy("leaf")
        .agg(F.expr("min(component) AS area"), F.expr(is_unresolved))
        .filter("is_open")
    )
    return (
        adaptive_left_join(members, unresolved_groups, "leaf", "node")
        .filter("is_open")
        .groupBy("node", "component", "weight")
        .agg(F.min("area").alias("area"), F.collect_list("leaf").alias("leaves"))
    )


def _assign_comparison_tiles(unresolved: DataFrame, block_weight: int) -> DataFrame:
    """Assign each set to one `tile` per block it shares a group with, skipping blocks of its own large component."""
    components = unresolved.groupBy("component").agg(
        F.expr(f"4 * sum(weight) > {block_weight} AS is_large")
    )
    keyed = adaptive_left_join(
        unresolved, components.filter("is_large"), "component", "node"
    )
    keyed = keyed.withColumn(
        "owner", F.expr("xxhash64(is_large, if(is_large, component, area))")
    )
    members = _assign_blocks(keyed, block_weight).withColumn(
        "leaf", F.explode("leaves")
    )
    group_blocks = members.groupBy("leaf", "owner").agg(
        F.collect_set("block").alias("blocks")
    )
    group_blocks = group_blocks.groupBy("leaf").agg(
        F.expr("collect_list((owner AS other, blocks)) AS present")
    )
    return (
        adaptive_left_join(
            members,
            group_blocks,
            "leaf",
            "node",
            weight=F.expr("size(flatten(present.blocks))"),
        )
        .select("*", F.inline("present"))
        .filter("is_large IS NULL OR owner != other")
        .select("node", "component", "block", F.explode("blocks").alias("met"))
        .selectExpr(
            "node",
            "component",
            "xxhash64(least(block, met), greatest(block, met)) AS tile",
        )
        .distinct()
    )


def _find_similarity_edges(
    tile_members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return edges between components that give the same connectivity as all similar pairs within each `tile`."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(tile["elements"]).to_numpy().astype(np.int64)
        intersections = compute_intersection_sizes(
            pc.list_flatten(tile["elements"]).to_numpy(), sizes
        )
        components, component_idx = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(components))
        for start in range(0, len(sizes), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            labels = roots[component_idx]
            is_similar = np.int64(100) * intersections[rows] >= min_percent * (
                sizes[rows, None] + sizes - intersections[rows]
            )
            left, right = np.nonzero(is_similar & (labels[rows, None] != labels))
            roots = merge_roots(
                roots, component_idx[left + start], component_idx[right]
            )
        is_merged = components != components[roots]
        return pa.table(
            {"node": components[is_merged], "root": components[roots[is_merged]]}
        )

    tiles = tile_members.join(sets, "node").select("tile", "component", "elements")
    return tiles.groupBy("tile").applyInArrow(build_spanning_forest, EDGE_SCHEMA)


def compute_intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of concatenated sets: exact above the diagonal, a lower bound elsewhere.

    Rare elements are counted pair by pair. Common elements are counted with a matrix product.
    """
    n_sets = len(sizes)
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_idx = np.repeat(np.arange(n_sets), sizes)[order]
    column_idx = np.cumsum(np.append(0, elements[1:] != elements[:-1]))
    is_common = np.bincount(column_idx)[column_idx] > max(8, n_sets // 32)
    intersections = np.zeros(n_sets * n_sets, np.int32)

    left = np.flatnonzero(~is_common)
    gap = 1
    padded = np.append(column_idx, -1)
    while len(left := left[padded[left] == padded[left + gap]]):
        np.add.at(
            intersections, set_idx[left] * n_sets + set_idx[left + gap], np.int32(1)
        )
        gap += 1

    set_idx = set_idx[is_common]
    column_idx = np.unique(column_idx[is_common], return_inverse=True)[1]
    for start in range(0, column_idx.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(column_idx, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((n_sets, _COLUMN_BATCH_SIZE), np.float32)
        incidence[set_idx[batch], column_idx[batch] - start] = 1
        np.add(
            intersections,
            (incidence @ incidence.T).ravel(),
            out=intersections,
            casting="unsafe",
        )
    return intersections.reshape(n_sets, n_sets)
