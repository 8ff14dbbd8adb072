"""K-means clustering of sites into traffic types.

Plain k-means can converge to a poor local optimum, so many restarts run in parallel. Each pass over the
sites updates every restart, and the best one is then refined. Initial centres are sampled by hashing,
so the result is independent of input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyway.models.arrays import as_matrix, as_vectors, mean_vector, uniform_draws
from tallyway.session import checkpoint

_N_RESTARTS = 40
_MAX_ITERATIONS = 1000
# The best restart is selected once no restart improves by more than this fraction of the lowest cost.
_CONVERGENCE_TOLERANCE = 0.01
# Refinement stops once at most this fraction of sites is closer to another cluster's mean.
_MAX_MISASSIGNED_FRACTION = 0.005


class Clustering(NamedTuple):
    """Sites with their assigned `cluster`, and the mean and size of each cluster."""

    members: DataFrame
    means: np.ndarray
    sizes: list[int]


def cluster_site_profiles(vectors: DataFrame, k: int = 4) -> DataFrame:
    """Return the `cluster`, `cluster_size` and `distance` to the cluster mean for each `site_id, vector` row.

    Clusters are numbered from 0, ordered by their smallest site id. There are `k` clusters, or one per
    distinct vector if that is fewer.
    """
    points = checkpoint(vectors)
    first_row = points.first()
    if first_row is None:
        return points.selectExpr(
            "site_id", "0 AS cluster", "0L AS cluster_size", "0D AS distance"
        )
    clustering = refine_clusters(
        points, _init_centres(points, len(first_row.vector), k)
    )
    return clustering.members.select(
        "site_id",
        "cluster",
        F.get(F.lit(clustering.sizes), "cluster").cast("bigint").alias("cluster_size"),
        F.sqrt(F.get(_squared_distances(clustering.means), "cluster")).alias(
            "distance"
        ),
    )


def refine_clusters(points: DataFrame, centres: np.ndarray) -> Clustering:
    """Run Lloyd's algorithm on all sites, reinitialising empty clusters at the site farthest from its nearest centre."""
    for _ in range(_MAX_ITERATIONS):
        clustering = _assign_clusters(points, centres)
        n_empty = len(centres) - len(clustering.means)
        if (
            not n_empty
            and _misassigned_fraction(clustering) <= _MAX_MISASSIGNED_FRACTION
        ):
            return clustering
        centres = clustering.means
        for _ in range(n_empty):
            farthest = points.orderBy(
                F.array_min(_squared_distances(centres)).desc(), "site_id"
            ).first()
            centres = np.vstack([centres, farthest.vector])
    raise ArithmeticError(
        f"the clusters have not settled after {_MAX_ITERATIONS} passes"
    )


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> Clustering:
    assignments = points.withColumn("centre", _nearest_centre(centres))
    summaries = assignments.groupBy("centre").agg(
        mean_vector(centres.shape[1]).alias("mean"),
        F.count("*").alias("size"),
        F.min("site_id").alias("first_site"),
    )
    clusters = sorted(summaries.collect(), key=lambda cluster: cluster.first_site)
    cluster_id = (
        F.array_position(
            F.lit([cluster.centre for cluster in clusters]), F.col("centre")
        )
        - 1
    )
    return Clustering(
        assignments.withColumn("cluster", cluster_id.cast("int")),
        np.array([cluster.mean for cluster in clusters]),
        [cluster.size for cluster in clusters],
    )


def _misassigned_fraction(clustering: Clustering) -> float:
    is_misassigned = _nearest_centre(clustering.means) != F.col("cluster")
    return clustering.members.agg(F.avg(is_misassigned.cast("int"))).first()[0]


def _squared_distances(centres: np.ndarray) -> Column:
    """Return an array column of the squared distances from `vector` to each centre."""
    literals = (
        "array(" + ", ".join(f"{value!r}D" for value in centre) + ")"
        for centre in centres.tolist()
    )
    sq_distance_sql = "aggregate(zip_with(vector, centre, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap)"
    return F.expr(
        f"transform(array({', '.join(literals)}), centre -> {sq_distance_sql})"
    )


def _nearest_centre(centres: np.ndarray) -> Column:
    indexed_distances = F.transform(
        _squared_distances(centres),
        lambda sq_distance, idx: F.struct(sq_distance, idx.alias("place")),
    )
    return F.array_min(indexed_distances)["place"]


def _init_centres(points: DataFrame, n_dims: int, k: int) -> np.ndarray:
    """Run multiple k-means++ restarts on all sites and return the centres with the lowest cost."""
    restarts = np.empty((_N_RESTARTS, 0, n_dims))
    while restarts.shape[1] < k and (
        next_centres := _sample_next_centres(points, restarts)
    ):
        restarts = np.concatenate([restarts, np.array(next_centres)[:, None]], axis=1)
    previous_costs = np.inf
    while True:
        costs, restarts = _lloyd_step(points, restarts)
        if (previous_costs - costs).max() <= _CONVERGENCE_TOLERANCE * costs.min():
            return restarts[costs.astype(np.float32).argmin()]
        previous_costs = costs


def _sample_next_centres(points: DataFrame, restarts: np.ndarray) -> list[list[float]]:
    """Sample one site per restart, weighted by squared distance to its nearest centre, or none if all distances are 0."""

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            weights = np.array(
                [
                    (
                        _pairwise_squared_distances(vectors, centres).min(axis=1)
                        if len(centres)
                        else [1]
                    )
                    for centres in restarts
                ]
            )
            priorities = weights / -np.log(
                uniform_draws(batch["seed"].to_numpy(), len(restarts)).T
            )
            sampled_vectors = as_vectors(vectors[priorities.argmax(axis=1)])
            yield pa.record_batch(
                {
                    "start": np.arange(len(restarts)),
                    "bid": priorities.max(axis=1),
                    "vector": sampled_vectors,
                }
            )

    seeded = points.select(
        "vector", F.xxhash64("site_id", F.lit(restarts.shape[1])).alias("seed")
    )
    candidates = seeded.mapInArrow(
        sample_candidates, "start long, bid double, vector array<double>"
    ).filter("bid > 0")
    return [
        vector
        for _, vector in sorted(
            candidates.groupBy("start").agg(F.max_by("vector", "bid")).collect()
        )
    ]


def _lloyd_step(
    points: DataFrame, restarts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one Lloyd iteration for all restarts. Return their costs before the update and their updated centres."""
    n_restarts, k, n_dims = restarts.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_restarts, k, n_dims + 2))
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            for restart_sums, centres in zip(sums, restarts):
                sq_distances = _pairwise_squared_distances(vectors, centres)
                restart_sums += (
                    np.eye(k)[sq_distances.argmin(axis=1)].T
                    @ np.c_[vectors, np.ones(len(vectors)), sq_distances.min(axis=1)]
                )
        yield pa.record_batch({"place": np.arange(sums.size), "sum": sums.ravel()})

    partial_sums = points.select("vector").mapInArrow(
        compute_partial_sums, "place long, sum double"
    )
    sums = (
        partial_sums.groupBy("place")
        .sum("sum")
        .toArrow()
        .sort_by("place")[1]
        .to_numpy()
        .reshape(n_restarts, k, -1)
    )
    sizes = sums[..., -2:-1]
    return sums[..., -1].sum(axis=1), np.where(
        sizes > 0, sums[..., :-2] / sizes.clip(min=1), restarts
    )


def _pairwise_squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - centres) ** 2).sum(axis=2)
