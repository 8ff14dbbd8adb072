"""Approximate k-nearest-neighbour search over site profiles, without an all-pairs comparison.

The profile space is partitioned into about sqrt(n) Voronoi cells, as in an inverted file (IVF) index.
Each site first searches its own cell. The distance to the neighbours found there sets a per-site search
radius, and the site then probes only those other cells whose boundary lies within that radius.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyway.models.arrays import as_matrix, as_vectors, mean_vector
from tallyway.operators.order_statistics import top_k_per_group
from tallyway.session import checkpoint

_MAX_DISTANCES_PER_BATCH = 4_000_000


def similar_sites(
    vectors: DataFrame,
    k: int = 5,
    radius_factor: float = 0.4,
    block_size: int = 100_000,
) -> DataFrame:
    """Return the `k` nearest neighbours of each `site_id, vector` as `site_id, rank, neighbour_id, distance`.

    A site probes the cells whose boundary is within `radius_factor` times the distance to the k-th neighbour
    in its own cell. A factor of 1 gives exact results. In high dimensions a neighbour rarely lies directly
    across a boundary, so a much smaller factor still gives high recall. Distances are always exact.

    A cell with more than `block_size` indexed sites or queries is split across several tasks.
    """
    points = checkpoint(vectors)
    n_sites = points.count()
    if not n_sites:
        return points.selectExpr(
            "site_id", "1 AS rank", "site_id AS neighbour_id", "0D AS distance"
        )
    seeds = as_matrix(_sample_sites(points, n_sites, math.isqrt(n_sites))["vector"])
    centres = _fit_cell_centres(points, seeds, min_residents=2 * (k + 1))
    indexed = checkpoint(points.withColumn("cell", _nearest_cells(centres, 1)[0]))

    def top_k(candidates: DataFrame) -> DataFrame:
        return top_k_per_group(
            candidates, k, key=["site_id"], order=["distance", "neighbour_id"]
        )

    same_cell = checkpoint(
        top_k(_find_candidate_neighbours(indexed, indexed, k, block_size))
    )
    queries = indexed.join(same_cell.filter(F.col("rank") == k), "site_id")
    probe_cell = F.explode(
        _cells_within_radius(centres, radius_factor * F.col("distance"))
    ).alias("cell")
    cross_cell = _find_candidate_neighbours(
        checkpoint(queries.select("site_id", "vector", probe_cell)),
        indexed,
        k,
        block_size,
    )
    return top_k(same_cell.drop("rank").union(cross_cell)).select(
        "site_id", "rank", "neighbour_id", "distance"
    )


def _find_candidate_neighbours(
    queries: DataFrame, indexed: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Find each query's nearest indexed sites in the `cell` it probes.

    In column names, `visitor` is the query side and `resident` is the indexed side.
    """
    # Keep at most k + 1 sites per duplicate vector, since no query can need more.
    targets = top_k_per_group(indexed, k + 1, key=["vector"], order=["site_id"])
    cell_assignments = indexed.selectExpr("cell", "true AS resides").union(
        queries.selectExpr("cell", "false")
    )
    buckets_per_cell = cell_assignments.groupBy("cell").agg(
        F.expr(f"1 + count_if(resides) div {block_size} AS resident_parts"),
        F.expr(f"1 + count_if(NOT resides) div {block_size} AS visitor_parts"),
    )

    def group_by_block(sites: DataFrame, side: str, other_side: str) -> GroupedData:
        """Hash each site into one bucket on its own side and replicate it to every bucket of the other side."""
        return (
            sites.join(F.broadcast(buckets_per_cell), "cell")
            .selectExpr(
                f"site_id AS {side}_id",
                f"vector AS {side}_vector",
                "bigint(cell) AS cell",
                f"pmod(xxhash64(site_id), {side}_parts) AS {side}_part",
                f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
            )
            .groupBy("cell", "visitor_part", "resident_part")
        )

    blocks = group_by_block(queries, "visitor", "resident").cogroup(
        group_by_block(targets, "resident", "visitor")
    )
    return blocks.applyInArrow(
        lambda query_block, target_block: _search_neighbours(
            query_block, target_block, k
        ),
        "site_id string, neighbour_id string, distance double",
    )


def _sample_sites(points: DataFrame, n_sites: int, size: int) -> pa.Table:
    """Sample `size` sites deterministically by hash, prefiltering so that only about twice as many are sorted."""
    hash_bucket = F.pmod(F.xxhash64("site_id"), n_sites)
    return (
        points.filter(hash_bucket < 2 * size)
        .orderBy(hash_bucket, "site_id")
        .limit(size)
        .toArrow()
    )


def _nearest_indices(queries: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's `k` nearest targets, nearest first."""
    k = min(k, len(targets))
    origin = targets.mean(axis=0)
    queries = queries - origin
    targets = targets - origin
    sq_norms = (targets**2).sum(axis=1)
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(targets))
    results = []
    for start in range(0, len(queries), batch_size):
        scores = sq_norms - 2 * queries[start : start + batch_size] @ targets.T
        top_k = np.argpartition(scores, k - 1, axis=1)[:, :k]
        results.append(
            np.take_along_axis(
                top_k, np.take_along_axis(scores, top_k, 1).argsort(axis=1), 1
            )
        )
    return np.vstack(results)


def _nearest_cells(centres: np.ndarray, n_cells: int) -> Column:
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return as_vectors(_nearest_indices(as_matrix(vectors), centres, n_cells))

    return F.arrow_udf(assign_cells, "array<bigint>")("vector")


def _fit_cell_centres(
    points: DataFrame, seeds: np.ndarray, min_residents: int
) -> np.ndarray:
    """Balance the cells with one k-means iteration, then drop those too small to supply enough neighbours."""

    def group_by_cell(centres: np.ndarray) -> GroupedData:
        return points.withColumn("cell", _nearest_cells(centres, 1)[0]).groupBy("cell")

    means = (
        group_by_cell(np.unique(seeds, axis=0))
        .agg(mean_vector(seeds.shape[1]))
        .collect()
    )
    centres = np.array([mean for _, mean in sorted(means)])
    large_cells = sorted(
        cell
        for cell, size in group_by_cell(centres).count().collect()
        if size >= min_residents
    )
    return centres[large_cells or [0]]


def _cells_within_radius(centres: np.ndarray, radius: Column) -> Column:
    """Return the other cells whose boundary (bisecting hyperplane) with a site's `cell` is within `radius` of it."""
    origin = centres.mean(axis=0)
    centres = centres - origin
    sq_norms = (centres**2).sum(axis=1)

    def find_probe_cells(
        vectors: pa.Array, cells: pa.Array, radii: pa.Array
    ) -> pa.Array:
        results = []
        batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(centres))
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(vectors), batch_size)
        ):
            own_cell = np.asarray(cells[rows])
            scores = sq_norms - 2 * (as_matrix(vectors[rows]) - origin) @ centres.T
            sq_dist_diff = scores - np.take_along_axis(scores, own_cell[:, None], 1)
            centre_dist = np.sqrt(
                (
                    sq_norms
                    + sq_norms[own_cell, None]
                    - 2 * centres[own_cell] @ centres.T
                ).clip(min=0)
            )
            in_radius = (
                sq_dist_diff < 2 * centre_dist * np.asarray(radii[rows])[:, None]
            ) & (np.arange(len(centres)) != own_cell[:, None])
            results.append(
                pa.ListArray.from_arrays(
                    np.append(0, in_radius.sum(axis=1).cumsum()),
                    np.nonzero(in_radius)[1],
                )
            )
        return pa.concat_arrays(results)

    return F.arrow_udf(find_probe_cells, "array<bigint>")("vector", "cell", radius)


def _closest_pairs(
    queries: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return flat arrays of query indices, target indices and distances for each query's `k` nearest targets."""
    nearest = _nearest_indices(queries, targets, k)
    query_idx = np.arange(len(queries)).repeat(nearest.shape[1])
    target_idx = nearest.ravel()
    return (
        query_idx,
        target_idx,
        np.linalg.norm(queries[query_idx] - targets[target_idx], axis=1),
    )


def _search_neighbours(
    query_block: pa.Table, target_block: pa.Table, k: int
) -> pa.Table:
    """Return each query's nearest targets within one block, excluding self-matches."""
    query_idx = np.empty(0, int)
    target_idx = np.empty(0, int)
    distance = np.empty(0)
    if len(query_block) and len(target_block):
        queries = as_matrix(query_block["visitor_vector"])
        targets = as_matrix(target_block["resident_vector"])
        query_idx, target_idx, distance = _closest_pairs(queries, targets, k + 1)
    site_id = query_block["visitor_id"].take(query_idx)
    neighbour_id = target_block["resident_id"].take(target_idx)
    pairs = pa.table(
        {"site_id": site_id, "neighbour_id": neighbour_id, "distance": distance}
    )
    return pairs.filter(pc.not_equal(site_id, neighbour_id))
