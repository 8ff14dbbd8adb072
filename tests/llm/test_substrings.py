"""Tests for exact substring deduplication against brute force."""

import hashlib
import random

import pytest

from tallyway.llm.queries import repeated_passages
from tallyway.llm.substrings import drop_repeated_substrings, remove_repeats
from tests.llm.support import EDGE_CASE_ROWS, run_reference_sql, split_words
from tests.support import assert_same_rows


def reference_substring_dedup(rows, window):
    """Return the words remaining after deduplication for each distinct (doc_id, text)."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words[doc_id, text] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return remaining_words


def test_repeated_passages_matches_reference_sql(spark, sample_dir):
    report = repeated_passages(spark, sample_dir).toArrow()
    expected = run_reference_sql("repeated_passages", sample_dir)
    assert report.schema.types == expected.schema.types
    assert_same_rows(report, expected)


def test_edge_case_rows_match_brute_force(spark, odd_dir):
    words_by_document = reference_substring_dedup(EDGE_CASE_ROWS, 20)
    expected = []
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        n_words = len(split_words(text))
        remaining_words = words_by_document[doc_id, text]
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(remaining_words),
                hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
            )
        )
    assert_same_rows(repeated_passages(spark, odd_dir), expected)


@pytest.mark.parametrize("window", [1, 7])
def test_removes_overlapping_repeats_across_many_buckets(corpus, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abcA", k=rng.randrange(90))))
        for doc_id in range(-50, 50)
    ]
    words_by_document = reference_substring_dedup(rows, window)
    deduplicated = (
        remove_repeats(corpus(rows), window, bucket_bytes=500)
        .orderBy("doc_id")
        .collect()
    )
    assert [split_words(row.text) for row in deduplicated] == [
        words_by_document[row] for row in rows
    ]
    assert all(
        span.stop < next_span.start
        for row in deduplicated
        for span, next_span in zip(row.removed, row.removed[1:])
    )


def test_preserves_whitespace_in_remaining_text(corpus):
    rows = [
        (1, "a b c"),
        (2, " x\ty  a\nb c\nz\n\nw a b c\n"),
        (3, "a  b c"),
        (4, " "),
        (5, None),
    ]
    deduplicated = remove_repeats(corpus(rows), window=3).orderBy("doc_id").collect()
    assert [row.text for row in deduplicated] == [
        "a b c",
        " x\ty  z\n\nw",
        "",
        " ",
        None,
    ]
    assert [tuple(span) for span in deduplicated[1].removed] == [(2, 5), (7, 10)]
    assert sorted(
        row.doc_id for row in drop_repeated_substrings(corpus(rows), window=3).collect()
    ) == [1, 2, 4, 5]


def test_keeps_one_occurrence_when_different_texts_share_a_doc_id(corpus):
    deduplicated = remove_repeats(
        corpus([(1, "x a b c"), (1, "y a b c"), (None, "p q r"), (None, "p q r s")]),
        window=3,
    )
    assert_same_rows(
        deduplicated.select("doc_id", "n_removed"),
        [(1, 0), (1, 3), (None, 0), (None, 3)],
    )


def test_heavily_duplicated_rows_get_identical_results(corpus):
    rows = (
        [(1, "a b c d")] * 3000
        + [(2, "x a b c y")] * 3000
        + [(None, None)] * 3000
        + [(3, "b c d")]
    )
    result_counts = (
        remove_repeats(corpus(rows), window=3, bucket_bytes=5000)
        .groupBy("doc_id", "text", "n_removed")
        .count()
    )
    assert_same_rows(
        result_counts,
        [
            (1, "a b c d", 0, 3000),
            (2, "x y", 3, 3000),
            (3, "", 3, 1),
            (None, None, 0, 3000),
        ],
    )
