"""Tests for the Bloom filter, the n-gram model built on it and the unigram baseline, checked against exact counts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyway.llm import language_model, packets
from tallyway.llm.bloom import CountCodebook, build_shard, lookup_levels, get_key_tags
from tallyway.llm.language_model import fit_language_model, score_texts
from tallyway.llm.queries import language_model_scores
from tallyway.llm.unigrams import count_tokens, unigram_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    lower_ascii,
    get_physical_plan,
    read_input_rows,
    split_words,
)
from tests.support import assert_same_rows


def tokenize(text):
    return [*split_words(lower_ascii(text)), None]


def exact_unigram_scores(text, counts):
    tokens, total = tokenize(text), counts.total()
    score = sum(
        math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in tokens
    )
    return len(tokens), sum(token in counts for token in tokens), total, score


def generate_markov_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(80):
        word_ids.append((word_ids[-1] * 7 + rng.choice([1, 2, 3])) % 101)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_level_lookup_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=200_000, dtype=np.uint64)
    levels = CountCodebook().levels(
        np.append(rng.zipf(2.0, 100_000), np.zeros(100_000))
    )
    filter_words = build_shard(get_key_tags(keys, 1), levels)
    estimated_levels = lookup_levels(
        keys, filter_words, np.array([0, len(filter_words)])
    )
    assert (estimated_levels >= levels).all()
    assert (estimated_levels > levels).mean() < 0.015


def test_quantized_counts_have_bounded_relative_error():
    codebook = CountCodebook(base=1.5)
    counts = np.append(np.arange(1, 5000), [10**9, 2**62])
    ratio = codebook.counts(codebook.levels(counts)) / counts
    assert np.abs(np.log(ratio)).max() <= math.log(1.5) / 2 + 1e-9
    assert codebook.counts(codebook.levels(np.array([0, 1, 2, 3]))).tolist() == [
        0,
        1,
        2,
        3,
    ]


def test_baseline_matches_exact_unigram_scores(spark, corpus_dir):
    rows = read_input_rows(corpus_dir)
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id not in held_out_ids
        for token in tokenize(text)
    )
    scored_rows = language_model_scores(spark, corpus_dir).collect()
    expected = [
        (doc_id, doc_id in held_out_ids, *exact_unigram_scores(text, counts))
        for doc_id, text in rows
    ]
    assert_same_rows([row[:-1] for row in scored_rows], expected, tolerance=1e-6)
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_unigram_scores_are_exact_when_rare_tokens_are_joined(corpus):
    counts = Counter(token for row in EDGE_CASE_ROWS[:9] for token in tokenize(row[1]))
    scored_df = unigram_scores(
        corpus(EDGE_CASE_ROWS).select("doc_id", "text"),
        count_tokens(corpus(EDGE_CASE_ROWS[:9])),
        50,
    )
    assert_same_rows(
        scored_df,
        [(row[0], *exact_unigram_scores(row[1], counts)) for row in EDGE_CASE_ROWS],
        tolerance=1e-6,
    )


@pytest.mark.parametrize(
    "order, codebook, tolerance",
    [
        *((order, CountCodebook(1.05), 0.02) for order in (1, 2, 3)),
        (2, CountCodebook(), 0.05),
    ],
)
def test_scores_approximate_exact_ngram_scores(corpus, order, codebook, tolerance):
    counts = Counter()
    for seed in range(200):
        tokens = (None, *tokenize(generate_markov_text(seed)))
        counts.update(
            tokens[end - n : end]
            for n in range(1, order + 1)
            for end in range(max(n, 2), len(tokens) + 1)
        )
    unigrams = Counter(
        {ngram: count for ngram, count in counts.items() if len(ngram) == 1}
    )

    def compute_exact_score(text):
        tokens, log_prob = (None, *tokenize(text)), 0.0
        for end in range(2, len(tokens) + 1):
            probability = (counts[tokens[end - 1 : end]] + 1) / (
                unigrams.total() + len(unigrams) + 1
            )
            for ngram in (tokens[end - n : end] for n in range(2, min(order, end) + 1)):
                weight = 0.7 * counts[ngram[:-1]] / (counts[ngram[:-1]] + 50)
                probability = (
                    weight * counts[ngram] / max(counts[ngram[:-1]], 1)
                    + (1 - weight) * probability
                )
            log_prob += math.log10(probability)
        return log_prob

    model = fit_language_model(
        corpus((seed, generate_markov_text(seed)) for seed in range(200)),
        order,
        codebook,
        20_000,
    )
    texts = [
        generate_markov_text(1000),
        " ".join(reversed(generate_markov_text(1000).split())),
        "never seen " * 40,
    ]
    scores = [
        row.score
        for row in score_texts(corpus(enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]
    assert scores == pytest.approx(
        [compute_exact_score(text) for text in texts], rel=tolerance
    )
    assert order == 1 or scores[0] > scores[1] / 2


@pytest.mark.parametrize("fan_out", [4, packets.FAN_OUT])
def test_sharded_scoring_matches_broadcast_and_shuffles_texts_once(
    corpus, monkeypatch, fan_out
):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    monkeypatch.setattr(language_model, "SLICE_BYTES", 40_000)
    documents_df = corpus(EDGE_CASE_ROWS)
    model = fit_language_model(
        corpus(EDGE_CASE_ROWS[:8]), order=3, shard_bytes=10 if fan_out > 4 else 150
    )
    sharded_scores_df = score_texts(documents_df, model, max_broadcast_bytes=0)
    assert_same_rows(sharded_scores_df.collect(), score_texts(documents_df, model))
    assert re.search(
        r"ReusedExchange \[bucket#\d+, row#", get_physical_plan(sharded_scores_df)
    )


def test_model_fit_on_empty_corpus_scores_zero(corpus):
    assert {
        row.score
        for row in score_texts(
            corpus(EDGE_CASE_ROWS), fit_language_model(corpus([]))
        ).collect()
    } == {0.0}


def test_model_outperforms_baseline_on_held_out_texts(spark, sample_dir):
    totals_df = (
        language_model_scores(spark, sample_dir)
        .filter("held_out")
        .selectExpr("sum(score)", "sum(base_score)")
    )
    model_score, baseline_score = totals_df.first()
    assert model_score > baseline_score
