"""Tests for frequent phrases and collocations, checked against brute-force phrase counts."""

import re
from collections import Counter

import numpy as np
import pytest

from tallyway.llm import packets, phrases, skew
from tallyway.llm.collocations import top_collocations
from tallyway.llm.pair_tiles import count_pairs
from tallyway.llm.phrases import PhraseCounts, count_phrases
from tallyway.llm.queries import collocations
from tests.llm.support import EDGE_CASE_ROWS, run_reference_sql, lower_ascii
from tests.support import assert_same_rows


def test_report_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        collocations(spark, corpus_dir), run_reference_sql("collocations", corpus_dir)
    )


@pytest.mark.parametrize("max_ranked", [0, 150, 10**6])
def test_counts_are_exact_for_any_max_ranked(corpus, monkeypatch, max_ranked):
    monkeypatch.setattr(phrases, "_WORDS_PER_BUCKET", 4000)
    monkeypatch.setattr(phrases, "_MAX_FILTER_WORDS", 40)
    monkeypatch.setattr(packets, "FAN_OUT", 3)
    reference_counts = Counter()
    for _, text, lang, _ in EDGE_CASE_ROWS:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for n in range(1, 5):
                reference_counts.update(
                    (lang or "und", " ".join(words[i : i + n]), n)
                    for i in range(len(words) - n + 1)
                )
    counts = count_phrases(corpus(EDGE_CASE_ROWS), min_count=3, max_ranked=max_ranked)
    expected = [(*key, count) for key, count in reference_counts.items() if count >= 3]
    assert_same_rows(
        counts.phrases.select("lang", "phrase", "n_words", "count"), expected
    )


def test_input_is_scanned_once_per_phrase_length_despite_rank_limit(spark, corpus):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = corpus([(1, "a a a a a a a a a b c"), (2, "a b c"), (3, "a b c")])
    counts = count_phrases(
        documents_df.mapInArrow(count_rows_read, documents_df.schema),
        max_words=3,
        min_count=3,
        max_ranked=1,
    )
    assert_same_rows(
        counts.phrases.filter("n_words = 3").select("phrase", "count"),
        [("a a a", 7), ("a b c", 3)],
    )
    assert rows_read.value == 3 * 3


def test_small_corpus_matches_hand_computed_results(corpus, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    # 'new york' is a fragment, since four of its five occurrences are followed by 'city'. 'la la' overlaps itself.
    rows = [(n, "New York\tcity", "en") for n in range(4)] + [
        (4, "new york, city", "en"),
        (5, "la la la la", None),
    ]
    counts = count_phrases(corpus((*row, "web") for row in rows), min_count=3)
    assert_same_rows(
        top_collocations(counts),
        [
            ("en", 1, "new york city", 4, 5, 5, 15, 800_000),
            ("und", 1, "la la", 3, 4, 4, 4, 750_000),
        ],
    )


def test_scores_avoid_int64_overflow_and_ties_break_by_count_then_bytes(spark):
    large_count = 4 * 10**18
    rows = [
        (word, count, 1)
        for word, count in {
            "a": large_count,
            "b": large_count + 1,
            "z": 9,
            "é": 9,
            "y": 8,
        }.items()
    ]
    rows += [("a b", large_count, 2), ("é é", 9, 2), ("z z", 9, 2), ("y y", 8, 2)]
    phrases_df = spark.createDataFrame(
        rows, "phrase string, count long, n_words int"
    ).selectExpr("*", "'x' AS lang")
    actual_df = top_collocations(
        PhraseCounts(spark.sql("SELECT 'x' AS lang, 0L AS n"), phrases_df), top=4
    )
    expected = [
        (1, "z z", 10**6),
        (2, "é é", 10**6),
        (3, "y y", 10**6),
        (4, "a b", 999_999),
    ]
    assert_same_rows(actual_df.select("rank", "phrase", "score"), expected)


def test_pair_counts_are_exact_for_dense_sparse_and_large_id_tiles():
    left, right = np.random.default_rng(0).zipf(1.05, (2, 900_000)) % 100_000
    left[::3], right[::3] = left[::3] % 600, right[::3] % 300 + 256
    left[::7], right[::11] = 2**63 - 1 - left[::7], right[::11] + 2**31 - 2
    expected = Counter(zip(left.tolist(), right.tolist()))
    assert sorted(count_pairs(left, right).tolist()) == sorted(
        (*pair, n) for pair, n in expected.items()
    )
    weighted_counts = count_pairs(left, right, np.full(len(left), 3))
    assert sorted(weighted_counts.tolist()) == sorted(
        (*pair, 3 * n) for pair, n in expected.items()
    )
