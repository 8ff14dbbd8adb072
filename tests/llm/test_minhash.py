"""Tests for MinHash near-duplicate detection against exact all-pairs Jaccard similarity."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyway.llm import skew
from tallyway.llm.chosen_path import ChosenPathForest
from tallyway.llm.minhash import drop_similar_documents, minhash_groups
from tallyway.llm.queries import similar_documents
from tallyway.llm.set_links import compute_intersection_sizes
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    lower_ascii,
    generate_text,
    read_input_rows,
    split_words,
)
from tests.support import assert_same_rows, count_shuffled_rows


def brute_force_deduplicate(rows, shingle_words: int, min_percent: int) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    labels = np.arange(len(rows))
    for index, (_, text) in enumerate(rows):
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            shingles := {
                tuple(words[start : start + shingle_words]) for start in starts
            }
        )
        for other, n_shared in Counter(
            other for shingle in shingles for other in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= min_percent * (
                len(shingles) + len(shingle_sets[other]) - n_shared
            ):
                labels[labels == labels[index]] = labels[other]
        for shingle in shingles:
            inverted_index[shingle].append(index)
    min_doc_ids = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_doc_ids.setdefault(label, doc_id)
    return [
        (
            row[0],
            len(shingles),
            min_doc_ids.get(label),
            row[0] == min_doc_ids.get(label),
        )
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.randrange(10**6)}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def test_similar_documents_matches_brute_force(spark, corpus_dir):
    assert_same_rows(
        similar_documents(spark, corpus_dir),
        brute_force_deduplicate(read_input_rows(corpus_dir), 3, 85),
    )


def test_drop_similar_documents_preserves_all_columns(corpus):
    def with_conflicting_columns(rows):
        return corpus(rows).select(
            "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        )

    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{generate_text(1)} and a little more", "de", "books"),
    ]
    expected_rows = [
        row
        for row, (*_, is_kept) in zip(
            rows, brute_force_deduplicate([row[:2] for row in rows], 5, 80)
        )
        if is_kept
    ]
    assert len(expected_rows) == len(rows) - 3
    assert_same_rows(
        drop_similar_documents(with_conflicting_columns(rows)),
        with_conflicting_columns(expected_rows),
    )


def test_links_pairs_at_threshold_but_not_just_below(corpus):
    # With single-word shingles, Jaccard similarity is exactly 85% for 17/20 and 84.8% for 28/33.
    lengths = [(17, 20), (28, 33)] * 1500
    texts = [
        " ".join(f"{pair_id}-{n}" for n in range(length))
        for pair_id, pair_lengths in enumerate(lengths)
        for length in pair_lengths
    ]
    groups = minhash_groups(corpus(enumerate(texts)), 1, ChosenPathForest(85))
    assert_same_rows(
        groups.filter("NOT kept"),
        [(first_id + 1, 20, first_id, False) for first_id in range(0, len(texts), 4)],
    )


def test_dense_clusters_outliers_and_chains_are_exact_with_small_blocks_and_no_broadcast(
    corpus, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    rng = random.Random(0)
    base = [f"word{n}" for n in range(200)]
    variant = apply_random_edits(base, 8, rng)
    texts = [
        apply_random_edits(original, rng.choice([0, 1, 1, 2, 3, 5, 6, 7]), rng)
        for original in [base] * 250 + [variant] * 80
    ]
    texts.append([f"link{n}" for n in range(100)])
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    expected = brute_force_deduplicate(rows, 3, 85)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 150
    assert_same_rows(
        minhash_groups(
            corpus(rows), 3, ChosenPathForest(85, leaf_size=16), block_weight=12_000
        ),
        expected,
    )


def test_shuffle_size_scales_linearly_with_near_duplicate_count(spark, corpus):
    def measure_shuffle_size(n_copies: int) -> int:
        rng = random.Random(1)
        base = [f"word{n}" for n in range(150)]
        documents = corpus(
            (n, " ".join(apply_random_edits(base, 1, rng))) for n in range(n_copies)
        )

        def run_grouping() -> None:
            assert (
                minhash_groups(documents, block_weight=40_000)
                .filter("component_id = 0")
                .count()
                == n_copies
            )

        return count_shuffled_rows(spark, run_grouping)

    assert measure_shuffle_size(4000) <= 4.5 * measure_shuffle_size(1000)


def test_intersection_sizes_are_exact_for_rare_and_common_elements():
    rng = np.random.default_rng(0)
    sets = [set(rng.zipf(1.1, rng.integers(1, 9000)) % 50_000) for _ in range(40)]
    intersection_sizes = compute_intersection_sizes(
        np.concatenate([list(elements) for elements in sets]),
        np.array([len(elements) for elements in sets]),
    )
    assert all(
        intersection_sizes[b, a] <= intersection_sizes[a, b] == len(sets[a] & sets[b])
        for a, b in combinations(range(40), 2)
    )


def test_higher_recall_needs_more_trees_and_invalid_recall_is_rejected():
    assert (
        ChosenPathForest(85, 0.9).n_trees < ChosenPathForest(85).n_trees
        and ChosenPathForest(85, 0.9).min_tokens > ChosenPathForest(85).min_tokens
    )
    assert (ChosenPathForest(100).n_trees, ChosenPathForest(100).min_tokens) == (1, 128)
    with pytest.raises(ValueError):
        ChosenPathForest(85, recall=1)
