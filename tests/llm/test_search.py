"""Tests for cover trees and maximum inner product search against brute force."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tallyway.llm.cover_tree import DualTreeSearch, build_tree
from tallyway.llm.queries import nearest_vectors
from tallyway.llm.search import plan_search, top_inner_products
from tests.llm.support import run_reference_sql, write_corpus
from tests.support import assert_same_rows


def brute_force_knn(queries, data, k):
    """Yield each query's top `k` matches by inner product. `queries` and `data` are lists of (id, vector)."""
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in data
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )


def generate_clustered_points(n_points: int, spread: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.integers(-200, 200, (30, 8))
    return centres[rng.integers(30, size=n_points)] + rng.integers(
        spread, size=(n_points, 8)
    )


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    report = nearest_vectors(spark, sample_dir).toArrow()
    expected = run_reference_sql("nearest_vectors", sample_dir)
    assert report.schema.types == expected.schema.types
    assert_same_rows(report, expected)


def test_tree_satisfies_covering_and_separation_invariants():
    tree = build_tree(np.arange(1000), generate_clustered_points(1000, 40), leaf_size=1)
    for node in np.flatnonzero(tree.n_children):
        (children,) = tree.refine(np.array([node]))
        members = tree.points(np.array([node]))
        assert np.array_equal(tree.points(children), members)
        distances = np.linalg.norm(tree.vectors[members] - tree.centre[node], axis=1)
        assert distances.max() == pytest.approx(tree.radius[node])
        assert np.array_equal(tree.centre[children[0]], tree.centre[node])
        sibling_distances = np.linalg.norm(
            tree.centre[children, None] - tree.centre[children], axis=2
        )
        assert (
            sibling_distances[np.triu_indices(len(children), 1)].min()
            > tree.radius[children].max()
        )


def test_prunes_most_pairs_on_clustered_data():
    vectors = generate_clustered_points(8000, 10)
    data_tree = build_tree(np.arange(8000), vectors, 16)
    query_tree = build_tree(np.arange(800), vectors[:800], 16)
    search = DualTreeSearch(query_tree, data_tree, k=5, tile=1024)
    matches = search.run()
    products = vectors[:800] @ vectors.T - np.eye(800, 8000, dtype=int) * 10**9
    assert np.array_equal(
        matches["vec_id"].reshape(-1, 5),
        np.argsort(-products, kind="stable")[query_tree.ids, :5],
    )
    assert search.n_scored < 0.15 * products.size


@pytest.mark.parametrize("spread", [1, 2, 100])
def test_matches_brute_force_with_multiple_blocks_and_ties(spark, spread):
    data = list(enumerate(generate_clustered_points(900, spread).tolist()))
    df = spark.createDataFrame(data, "vec_id long, vector array<long>")
    matches = top_inner_products(
        df.filter("vec_id % 3 = 0"), df, k=4, block_rows=200, leaf_size=3
    )
    assert_same_rows(matches, brute_force_knn(data[::3], data, 4))


def test_prunes_most_block_pairs_before_shuffle_with_many_query_blocks(spark):
    vectors = generate_clustered_points(4000, 10)
    df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    plan = plan_search(df, df, k=3, block_rows=100, leaf_size=16)
    assert plan.query_trees.count() >= 40
    assert plan.pairs.count() < 0.1 * plan.query_trees.count() * plan.data_trees.count()

    products = vectors @ vectors.T - np.eye(4000, dtype=int) * 10**9
    top_matches = np.ndenumerate(np.argsort(-products, kind="stable")[:, :3])
    expected = [
        (query, rank + 1, int(match), int(products[query, match]))
        for (query, rank), match in top_matches
    ]
    assert_same_rows(
        top_inner_products(df, df, k=3, block_rows=100, leaf_size=16), expected
    )


def test_handles_invalid_and_edge_case_vectors(spark, tmp_path):
    invalid_rows = [
        (50, None),
        (100, [1.0, None]),
        (1, [math.nan, 1.0]),
        (2, [math.inf, 1.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.001]),
        (-50, [2.0**22 + 0.5, 1 / 256]),
        (4, [2.0**22, 1 / 256]),
        (5, [0.5]),
        (6, []),
    ]
    valid_rows += [(150, [0.0, 0.0])] * 2
    matches = nearest_vectors(
        spark,
        write_corpus(
            tmp_path, [], embeddings=[*invalid_rows, (None, [9.0, 9.0]), *valid_rows]
        ),
    )
    data = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    assert_same_rows(matches, brute_force_knn([data[0], data[1], data[-1]], data, 5))


def test_large_norm_vectors_work_as_queries_and_candidates(spark, tmp_path):
    # The inner products of vector 50 with itself and with vector 2 overflow a long, but are not among its top matches.
    embeddings = [
        (0, [0.5, 0.25]),
        (50, [0.0, 2.0**40]),
        (1, [1e7, 0.0]),
        (2, [0.0, -(2.0**40)]),
    ]
    embeddings += [(vec_id, [1.0, vec_id / 4]) for vec_id in range(3, 8)]
    data = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    matches = nearest_vectors(spark, write_corpus(tmp_path, [], embeddings=embeddings))
    assert_same_rows(matches, brute_force_knn(data[:2], data, 5))


@pytest.mark.parametrize("component", [1e30, 1e15, -1e15])
def test_raises_when_match_score_overflows_long(spark, tmp_path, component):
    input_dir = write_corpus(
        tmp_path, [], embeddings=[(0, [1.0, 0.0]), (3, [component, 0.0])]
    )
    with pytest.raises(PySparkException, match="does not fit a long"):
        nearest_vectors(spark, input_dir).collect()
