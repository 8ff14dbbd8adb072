"""Tests for SimHash fingerprints, Hamming distance search and connected components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from tallyway.llm.components import EDGE_SCHEMA, find_component_roots
from tallyway.llm.queries import near_duplicates
from tallyway.llm.simhash import find_near_duplicate_edges, drop_near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    lower_ascii,
    generate_text,
    read_input_rows,
    split_words,
)
from tests.support import assert_same_rows


def simhash(text) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, max_distance) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = min_labels[min_labels]
    return labels


def test_near_duplicates_matches_brute_force(spark, corpus_dir):
    ids, texts = zip(*read_input_rows(corpus_dir))
    fingerprints = [simhash(text) for text in texts]
    labels = find_connected_components(fingerprints, 2)
    min_doc_ids = {}
    for doc_id, label in sorted(
        (doc_id, label) for doc_id, label in zip(ids, labels) if doc_id is not None
    ):
        min_doc_ids.setdefault(label, doc_id)
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids.get(label))
        for doc_id, value, label in zip(ids, fingerprints, labels)
    ]
    assert_same_rows(near_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("max_distance", "max_block"),
    [(0, 1024), (1, 2), (2, 1024), (2, 2), (3, 1024), (3, 2)],
)
def test_edges_preserve_connectivity_in_dense_clusters_and_split_blocks(
    spark, max_distance, max_block
):
    rng, values = random.Random(max_distance), set()
    for n_variants in [400] + [2] * 500:
        centre = rng.getrandbits(64)
        for _ in range(n_variants):
            values.add(
                (
                    centre
                    ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
                )
                - 2**63
            )
    values = sorted(values)
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    roots = find_component_roots(
        find_near_duplicate_edges(fingerprints, max_distance, max_block)
    )
    expected = [
        (value, values[root])
        for value, root in zip(values, find_connected_components(values, max_distance))
    ]
    assert_same_rows(roots, [(node, root) for node, root in expected if node != root])


def test_finds_components_too_large_for_one_task(spark):
    path = random.Random(0).sample(range(100, 160), 60)
    edges = [(max(endpoints), min(endpoints)) for endpoints in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(500, 700)
    ]
    roots = find_component_roots(
        spark.createDataFrame(edges, EDGE_SCHEMA), edges_at_once=2
    )
    expected = [(node, 100) for node in range(101, 160)] + [
        (node, 500) for node in [*range(501, 700), 999]
    ]
    assert_same_rows(roots, expected)


def test_drop_near_duplicates_keeps_one_row_per_group(corpus):
    near_duplicate = (50, generate_text(9, 30_000) + " and a new ending", "en", "web")
    deduplicated = drop_near_duplicates(
        corpus([*EDGE_CASE_ROWS, near_duplicate, *[(60, generate_text(60))] * 50])
    )
    expected = [-(2**63), 1, 3, 6, 7, 8, 9, 10, 11, 12, 13, 14, 14, 60, 2**63 - 1, None]
    assert (simhash(near_duplicate[1]) ^ simhash(EDGE_CASE_ROWS[8][1])).bit_count() <= 2
    assert_same_rows(deduplicated.select("doc_id"), [(doc_id,) for doc_id in expected])
