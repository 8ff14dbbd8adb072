"""Tests for quality filtering: text statistics against plain Python, and robust estimates against injected outliers."""

import re
from collections import Counter

import numpy as np
import pytest

from tallyway.llm.quality import STATISTICS, drop_low_quality, evaluate_quality
from tallyway.llm.queries import quality_verdicts
from tallyway.llm.robust_covariance import CovarianceModels, chi2_quantile, fit_mcd
from tests.llm.support import (
    get_physical_plan,
    generate_text,
    read_input_rows,
    split_words,
)
from tests.support import assert_same_rows


def reference_text_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_text_statistics_match_reference(spark, corpus_dir):
    report = quality_verdicts(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:7] for row in report],
        [
            (i, *reference_text_statistics(text))
            for i, text in read_input_rows(corpus_dir)
        ],
    )
    assert all(
        row.kept is False and row.distance is None for row in report if row.base_failed
    )
    assert all(
        row.kept is not None and row.distance >= 0
        for row in report
        if not row.base_failed
    )


def test_mcd_is_robust_to_20_percent_outliers_per_group(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8, 0], [0.8, 1.0, 0], [0, 0, 4.0]])
    rows = []
    for group in (0, 100):
        inliers = rng.multivariate_normal([group, 0, 0], covariance, 3000)
        # Multivariate outliers: each coordinate is plausible on its own, but the combination is not.
        outliers = rng.normal([group + 2.5, -2.5, 0], 0.5, (750, 3))
        rows += [(group, vector) for vector in np.vstack([inliers, outliers]).tolist()]
    points = spark.createDataFrame(
        [*rows, (7, [1.0, 2.0, 3.0])], "group int, vector array<double>"
    )
    models = {
        row.group: row for row in fit_mcd(points, floors=[0.01] * 3).rows.collect()
    }
    for group in (0, 100):
        assert models[group].centre == pytest.approx([group, 0, 0], abs=0.12)
        assert np.linalg.inv(models[group].precision) == pytest.approx(
            covariance, rel=0.15, abs=0.12
        )
        assert models[group].log_det == pytest.approx(
            -np.linalg.slogdet(models[group].precision)[1]
        )
    assert models[7].centre == [1, 2, 3]


def test_uses_salted_join_when_models_exceed_broadcast_limit(spark):
    schema = "group int, centre array<double>, precision array<array<double>>"
    models = spark.createDataFrame([(0, [0.0], [[1.0]]), (0, [1.0], [[2.0]])], schema)
    rows = [*((0, [float(x)]) for x in range(50)), (1, None)]
    points = spark.createDataFrame(rows, "group int, vector array<double>")
    distances = (
        CovarianceModels(models, n_groups=10**9, n_axes=1)
        .measure(points)
        .select("group", "distance2")
    )
    expected = [
        (0, float(distance2))
        for x in range(50)
        for distance2 in (x**2, 2 * (x - 1) ** 2)
    ]
    assert_same_rows(distances, [*expected, (1, None)])
    assert "salt" in get_physical_plan(distances)


def test_chi_squared_quantiles_match_tabulated_values():
    assert [chi2_quantile(0.975, 5), chi2_quantile(0.5, 3)] == pytest.approx(
        [12.833, 2.366], rel=0.01
    )


def test_drops_low_quality_text_unless_typical_for_its_source(corpus):
    def generate_table_text(seed):
        return generate_text(seed).replace(" ", " | ")

    clean_rows = [(i, generate_text(i, 60 + 5 * i), "en", None) for i in range(60)] + [
        (60, generate_text(60, 20_000), "en", None)
    ]
    clean_rows += [
        (61, generate_text(61) + " & more", "en", None),
        (62, generate_text(62), None, None),
        (62, generate_text(62), None, None),
    ]
    table_rows = [(100 + i, generate_table_text(i), "en", "tables") for i in range(30)]
    low_quality_texts = [
        generate_table_text(1),
        generate_text(2).upper(),
        "ok\n".join(generate_text(3, 40).split(" ")).replace("ok", "\nok"),
        "too short",
        None,
    ]
    duplicate_rows = [
        (1000 + i, generate_table_text(4), "en", None) for i in range(300)
    ]
    rows = [
        *clean_rows,
        *table_rows,
        *((200 + i, text, "en", None) for i, text in enumerate(low_quality_texts)),
        *duplicate_rows,
    ]
    assert_same_rows(
        drop_low_quality(corpus(rows)).drop("n_chars"), clean_rows + table_rows
    )


def test_verdicts_agree_with_held_out_labels(spark, sample_dir):
    kept_by_id = {
        row.doc_id: row.kept
        for row in quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .collect()
    }
    labels = [
        (doc_id, is_good)
        for doc_id, is_good in read_input_rows(
            sample_dir, "labels", ("doc_id", "quality")
        )
    ]
    assert (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, is_good in labels
                if is_good and doc_id in kept_by_id
            ]
        )
        >= 0.97
    )
    assert (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, is_good in labels
                if not is_good and doc_id in kept_by_id
            ]
        )
        <= 0.2
    )


def reference_mcd_distances(points: np.ndarray, floors: np.ndarray) -> np.ndarray:
    """Return squared Mahalanobis distances under the reweighted MCD estimate, using exact sorting and random restarts."""

    def fit_and_score(
        support: np.ndarray, consistency_factor: float = 1.0
    ) -> tuple[float, np.ndarray]:
        covariance = consistency_factor * np.cov(
            points[support].T, bias=True
        ) + np.diag(floors**2)
        deviations = points - points[support].mean(axis=0)
        return np.linalg.det(covariance), np.einsum(
            "ij,ji->i", deviations, np.linalg.solve(covariance, deviations.T)
        )

    rng, supports = np.random.default_rng(0), []
    for _ in range(20):
        support = rng.choice(len(points), 6, replace=False)
        for _ in range(20):
            support = np.argsort(fit_and_score(support)[1])[: -(len(points) // 4)]
        supports.append(support)
    # Consistency factors: trimming a 5-D Gaussian to its central 75% or 97.5% underestimates the variance by these ratios.
    raw_distances = fit_and_score(
        min(supports, key=lambda support: fit_and_score(support)[0]), 1.412
    )[1]
    return fit_and_score(raw_distances <= chi2_quantile(0.975, 5), 1.056)[1]


def test_verdicts_match_reference_minimum_covariance_determinant(corpus, sample_dir):
    texts = sorted(
        {
            text
            for text, lang in read_input_rows(sample_dir, columns=("text", "lang"))
            if lang == "en"
        }
    )
    verdicts = (
        evaluate_quality(corpus(enumerate(texts))).filter("NOT base_failed").collect()
    )

    def compute_features(row) -> list[float]:
        text = texts[row.doc_id]
        n_lines = sum(bool(split_words(line)) for line in text.split("\n"))
        ratios = [
            row.n_symbols / row.word_chars,
            sum(map(str.isupper, text)) / row.word_chars,
        ]
        ratios += [row.n_dup_lines / n_lines, row.n_repeat_words / row.n_words]
        return [np.log(row.word_chars / row.n_words), *np.sqrt(ratios)]

    distances = reference_mcd_distances(
        np.array([compute_features(row) for row in verdicts]),
        np.array([*STATISTICS.values()]),
    )
    assert [row.distance for row in verdicts] == pytest.approx(
        np.sqrt(distances), rel=0.02, abs=0.02
    )
    assert [row.kept for row in verdicts] == (
        distances <= chi2_quantile(0.9999, 5)
    ).tolist()
    assert 0 < sum(not row.kept for row in verdicts) < len(verdicts) / 4
