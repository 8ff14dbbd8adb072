"""Tests that compare nearest-neighbour search and clustering with brute-force baselines."""

import itertools

import numpy as np
import pandas as pd
import pytest

from tallyway.models.clusters import cluster_site_profiles, refine_clusters
from tallyway.models.neighbours import similar_sites
from tallyway.plans import estimates
from tests.support import assert_same_rows, run_reference_sql, to_pandas

RNG = np.random.default_rng(3)
BLOBS = RNG.normal(size=(4, 19))[RNG.integers(4, size=1500)] + RNG.normal(
    0, 0.2, (1500, 19)
)


def load_site_profiles(input_dir) -> pd.DataFrame:
    factors = run_reference_sql("site_traffic_profile", input_dir)
    return factors.pivot(
        index="site_id", columns=["dimension", "slot"], values="factor"
    ).dropna()


def label_vectors(vectors) -> pd.DataFrame:
    return pd.DataFrame(
        np.asarray(vectors, float), [f"site {i}" for i in range(len(vectors))]
    )


def make_vectors_df(spark, vectors: pd.DataFrame):
    rows = list(zip(vectors.index, vectors.to_numpy().tolist()))
    return spark.createDataFrame(rows, "site_id string, vector array<double>")


def assert_neighbour_recall(result, vectors: pd.DataFrame) -> None:
    result = to_pandas(result).sort_values(["site_id", "rank"])
    k = min(5, len(vectors) - 1)
    assert len(result) == max(k, 0) * len(vectors)
    hits = 0
    for site_id, rows in result.groupby("site_id"):
        distances = np.sqrt(
            ((vectors.drop(site_id) - vectors.loc[site_id]) ** 2).sum(axis=1)
        )
        neighbours = list(zip(rows.distance, rows.neighbour_id))
        assert list(rows["rank"]) == list(range(1, k + 1)) and neighbours == sorted(
            set(neighbours)
        )
        assert list(rows.distance) == pytest.approx(
            list(distances[rows.neighbour_id]), abs=1e-9
        )
        hits += (rows.distance <= distances.nsmallest(k).max() + 1e-9).sum()
    assert hits >= 0.9 * len(result)


def test_similar_sites(spark, input_dir):
    assert_neighbour_recall(
        estimates.similar_sites(spark, input_dir), load_site_profiles(input_dir)
    )


@pytest.mark.parametrize(
    "vectors",
    [
        pytest.param(RNG.normal(size=(1500, 19)), id="no structure"),
        pytest.param(
            np.vstack([BLOBS[:800], BLOBS[[0] * 400], 1000 * BLOBS[:2]]),
            id="a third are copies",
        ),
        pytest.param(np.ones((40, 19)), id="all equal"),
        *(pytest.param(BLOBS[:size], id=f"{size} sites") for size in (0, 1, 2, 6)),
    ],
)
def test_neighbour_recall_on_edge_cases(spark, vectors):
    assert_neighbour_recall(
        similar_sites(make_vectors_df(spark, label_vectors(vectors))),
        label_vectors(vectors),
    )


def test_splitting_oversized_cells_does_not_change_neighbours(spark):
    vectors_df = make_vectors_df(spark, label_vectors(BLOBS[:400]))
    assert_same_rows(
        similar_sites(vectors_df, block_size=16), similar_sites(vectors_df)
    )


def compute_inertia(vectors: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((vectors[labels == label] - vectors[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def find_min_inertia(vectors: np.ndarray) -> float:
    """Return the exact minimum inertia for up to 8 vectors, otherwise the best of 100 k-means runs."""
    if len(vectors) <= 8:
        assignments = itertools.product([0], *[range(4)] * (len(vectors) - 1))
        return min(compute_inertia(vectors, np.array(labels)) for labels in assignments)
    min_inertia = np.inf
    rng = np.random.default_rng(4)
    sq_distances = ((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)
    for attempt in range(100):
        centroids = rng.choice(
            vectors,
            4,
            replace=False,
            p=sq_distances / sq_distances.sum() if attempt % 2 else None,
        )
        for _ in range(15):
            labels = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        min_inertia = min(min_inertia, compute_inertia(vectors, labels))
    return min_inertia


def assert_clusters_near_optimal(result, vectors: pd.DataFrame) -> None:
    result = to_pandas(result).set_index("site_id").sort_index()
    vectors = vectors.sort_index()
    assert list(result.index) == list(vectors.index)
    points = vectors.to_numpy()
    labels = result.cluster.to_numpy()
    assert list(result.cluster.unique()) == list(
        range(min(4, len(vectors.drop_duplicates())))
    )
    assert list(result.cluster_size) == list(np.bincount(labels)[labels])
    distances = np.linalg.norm(
        points[:, None] - vectors.groupby(labels).mean().to_numpy(), axis=2
    )
    assert list(result.distance) == pytest.approx(
        list(distances[np.arange(len(points)), labels]), abs=1e-9
    )
    assert np.mean(result.distance <= distances.min(axis=1) + 1e-9) >= 0.99
    assert compute_inertia(points, labels) <= 1.2 * find_min_inertia(points) + 1e-12


def test_site_clusters(spark, input_dir):
    assert_clusters_near_optimal(
        estimates.cluster_site_profiles(spark, input_dir), load_site_profiles(input_dir)
    )


@pytest.mark.parametrize(
    "vectors",
    [
        pytest.param(np.vstack([BLOBS, 300 * BLOBS[:1]]), id="one site far out"),
        pytest.param(RNG.normal(size=(1200, 19)), id="no structure"),
        pytest.param(RNG.normal(size=(8, 19)), id="eight sites"),
        pytest.param(BLOBS[[0, 1, 0, 1, 2, 0]], id="three distinct vectors"),
        pytest.param(BLOBS[:1], id="one site"),
    ],
)
def test_clusters_are_near_optimal_on_edge_cases(spark, vectors):
    assert_clusters_near_optimal(
        cluster_site_profiles(make_vectors_df(spark, label_vectors(vectors))),
        label_vectors(vectors),
    )


def test_empty_cluster_is_reinitialised(spark):
    vectors_df = make_vectors_df(
        spark, label_vectors([[0.0], [1.0], [10.0], [11.0], [30.0]])
    )
    assert refine_clusters(vectors_df, np.array([[5.0], [1000.0], [2000.0]])).sizes == [
        2,
        2,
        1,
    ]


def test_clusters_do_not_depend_on_partitioning(spark):
    vectors_df = make_vectors_df(spark, label_vectors(BLOBS))
    assert_same_rows(
        cluster_site_profiles(vectors_df.repartition(3)),
        cluster_site_profiles(vectors_df),
    )


def test_neighbours_and_clusters_scale_to_20k_sites(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(6, 19))[rng.integers(6, size=20_000)] + rng.normal(
        0, 0.2, (20_000, 19)
    )
    vectors_df = make_vectors_df(spark, label_vectors(points))
    assert_clusters_near_optimal(
        cluster_site_profiles(vectors_df), label_vectors(points)
    )
    distances = to_pandas(similar_sites(vectors_df)).pivot(
        index="site_id", columns="rank", values="distance"
    )
    kth_distances = [
        np.partition(np.linalg.norm(points - point, axis=1), 5)[5]
        for point in points[::20]
    ]
    assert distances.shape == (20_000, 5)
    assert (
        distances.loc[label_vectors(points).index[::20]].to_numpy().T
        <= np.add(kth_distances, 1e-9)
    ).mean() >= 0.9
