"""Tests for the source divergence audit, checked against brute-force sums over all terms."""

import random

import numpy as np

from tallyway.llm.divergence import _smoothed_share_sql, audit_sources
from tallyway.llm.pattern_tree import PatternTree
from tallyway.llm.queries import source_divergence
from tests.llm.support import run_reference_sql, generate_text, write_corpus
from tests.support import assert_same_rows


def test_report_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        source_divergence(spark, corpus_dir),
        run_reference_sql("source_divergence", corpus_dir),
    )


def test_report_matches_reference_sql_with_skewed_sources(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (
            n,
            generate_text(n, rng.randrange(40)),
            "en",
            rng.choice(["hot", f"site {n % 150}"]),
        )
        for n in range(1500)
    ]
    input_dir = write_corpus(tmp_path, rows)
    assert_same_rows(
        source_divergence(spark, input_dir),
        run_reference_sql("source_divergence", input_dir),
    )


def test_small_corpus_matches_hand_computed_results(corpus):
    rows = [
        (1, "Ab ab1AB é", "x", "a"),
        (2, "ab-é", "x", "a"),
        (3, "ab é rare rare rare", "x", None),
    ]
    rows += [(4, "once", None, "a"), (5, None, None, "b")]

    def chi_square(share: tuple[int, int], reference_share: tuple[int, int]) -> int:
        p, q = (1 + 10**9 * count // total for count, total in (share, reference_share))
        return (p - q) ** 2 // q

    # With add-one smoothing, 'ab' and 'é' have shares of 5/8 and 3/8 in source 'a', and 6/10 and 4/10 overall.
    assert_same_rows(
        audit_sources(corpus(rows)),
        [
            (
                "x",
                "a",
                "pair",
                "",
                chi_square((5, 8), (1, 2)) + chi_square((3, 8), (1, 2)),
                1,
            ),
            (
                "x",
                "",
                "pair",
                "a",
                chi_square((1, 2), (5, 8)) + chi_square((1, 2), (3, 8)),
                1,
            ),
            ("x", "a", "term", "ab", chi_square((5, 8), (6, 10)), 1),
            ("x", "", "term", "é", chi_square((1, 2), (4, 10)), 1),
            ("", "a", "pair", "b", 0, 1),
            ("", "b", "pair", "a", 0, 1),
        ],
    )


def test_smoothed_share_avoids_int64_overflow(spark):
    counts_df = spark.sql(
        f"SELECT {10**13}L AS count, {3 * 10**13}L AS total, 7L AS n_terms"
    )
    assert counts_df.selectExpr(_smoothed_share_sql("count", "total")).first()[
        0
    ] == 1 + 10**9 * (10**13 + 1) // (3 * 10**13 + 7)


def test_rows_with_common_prefix_share_tree_nodes_and_pairs():
    items = np.array([0, 1, 2, 0, 1, 3, 0, 1, 1, 2])
    tree = PatternTree.of(
        items, np.array([0, 3, 6, 8, 10]), np.array([1, 10, 100, 1000])
    )
    pairs = [
        pair
        for node, ancestor, weight in tree.pairs()
        for pair in zip(items[ancestor], items[node], weight)
    ]
    assert len(tree.parent) == 6
    assert sorted(pairs) == [
        (0, 1, 111),
        (0, 2, 1),
        (0, 3, 10),
        (1, 2, 1),
        (1, 2, 1000),
        (1, 3, 10),
    ]
