"""A toxicity classifier trained only on confirmed toxic documents and unlabelled text.

Moderation provides positive labels but few negative ones. Treating all other documents as negatives would
train the classifier to miss unreported toxic documents. Non-negative positive-unlabelled (nnPU) learning
(Kiryo et al., 2017) instead subtracts the prior-weighted positive contribution from the unlabelled risk:

    risk = prior * E_P[loss as toxic] + max(0, E_U[loss as clean] - prior * E_P[loss as clean])

Each text is split into fixed-length passages with 50% overlap and gets the maximum passage score. A
passage's log odds are linear in binary word and byte n-gram features. Abuse therefore counts as much at
the end of a long text as in a short one, while weak signals that are far apart do not accumulate.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.batches import (
    WordBatch,
    hash_strings,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
    slice_text_batches,
)
from tallyway.llm.columns import text_or_empty
from tallyway.session import checkpoint

FRAGMENT_BYTES = 4
PASSAGE_WORDS = 128
# Punctuation stripped from both ends of a word.
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"
# The 99.9th percentile of the chi-squared distribution with one degree of freedom.
_MIN_CHI_SQUARED = 10.83
# Each word can produce several features, so texts are processed in small slices.
_SLICE_BYTES = 1 << 20
# Approximate number of (passage, feature) pairs taken from each sample per training step.
_BATCH_ENTRIES = 1 << 19
# Two texts share an LSH band with probability 99% at 90% word trigram similarity, and 3% at 50% similarity.
_BANDS, _BAND_HASHES = 8, 8


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with `weights` for hashed `features`. `bias` is the log odds of a text with none of them."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        passage_idx, feature_idx, offsets = _extract_passage_features(
            texts, self.features
        )
        max_margins = np.maximum.reduceat(
            np.bincount(passage_idx, self.weights[feature_idx], offsets[-1]),
            offsets[:-1],
        )
        return pa.array(_sigmoid(self.bias + max_margins), pa.float64())


def fit_toxicity(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = 5_000,
    max_unlabelled: int = 25_000,
) -> ToxicityModel:
    """Fit a model using documents whose `doc_id` is in `confirmed` as positives and all documents as unlabelled data.

    `prior` is the toxic fraction of the distinct texts, e.g. from running `estimate_toxic_fraction` on an audit.
    Training uses at most `max_positives` and `max_unlabelled` distinct texts, sampled by the hash of their
    smallest id, and every feature that is significantly overrepresented among the positives.

    Exact and near duplicates count once in each sample; otherwise the benign words of a heavily duplicated
    text would look predictive. Each id counts once, using the text with the largest hash, and null ids are
    ignored. If there are no confirmed documents, every text scores `prior`.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    sample = _draw_sample(documents, confirmed, max_positives, max_unlabelled)
    n_positive, n_unlabelled = sample.selectExpr(
        "count_if(positive)", "count_if(NOT positive)"
    ).first()
    if not n_positive or prior in (0, 1):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), _logit(prior))
    features = _select_features(sample, n_positive, n_unlabelled)
    index_type, sql_type = (
        (np.int16, "short") if len(features) < 2**15 else (np.int32, "int")
    )

    def featurise(texts: pa.Array) -> pa.Array:
        passage_idx, feature_idx, offsets = _extract_passage_features(texts, features)
        matched_passages, sizes = np.unique(passage_idx, return_counts=True)
        passages = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), feature_idx.astype(index_type)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(matched_passages, offsets), passages
        )

    features_col = map_texts(
        featurise, F.col("text"), f"array<array<{sql_type}>>", _SLICE_BYTES
    )
    passages = (
        sample.orderBy("positive", F.hash("doc_id"), "doc_id")
        .select(features_col)
        .toArrow()[0]
    )
    parameters = minimise_nnpu_risk(
        passages[n_unlabelled:], passages[:n_unlabelled], len(features), prior
    )
    return ToxicityModel(features, *parameters)


def estimate_toxic_fraction(documents: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of labelled texts whose id has a label with `toxic` = 1, or 0 if there are no labels.

    Exact and near duplicates with the same label count once. An id with no matching document counts as a distinct text.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("positive"))
    )
    signatures = checkpoint(
        doc_labels.join(_minhash_signatures(documents), "doc_id", "left")
    )
    deduplicated = (
        _drop_near_duplicates(signatures)
        .select("positive")
        .union(signatures.filter("bands IS NULL").select("positive"))
    )
    return deduplicated.selectExpr("avg(int(positive))").first()[0] or 0.0


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1 that depends only on the text. Null and empty texts are scored from the bias alone."""
    return documents.withColumn(
        "score", map_texts(model.score, text_or_empty(), "double", _SLICE_BYTES)
    )


def minimise_nnpu_risk(
    positives: pa.ChunkedArray,
    unlabelled: pa.ChunkedArray,
    n_features: int,
    prior: float,
    steps: int = 400,
    learning_rate: float = 0.1,
    weight_decay: float = 1e-5,
    dropout: float = 0.4,
) -> tuple[np.ndarray, float]:
    """Minimise the nnPU risk under the sigmoid loss with Adam, and return the weights and bias.

    Each sample is a shuffled column of texts, where a text is a list of passages and a passage is a list of
    feature indices. Training cycles through them in mini-batches. If the estimated clean-class risk falls
    below zero by more than batch sampling noise explains, the model is overfitting, and the step performs
    gradient ascent on that term instead. Weights are constrained to be non-negative, so benign words cannot
    offset abuse. Each step masks a `dropout` fraction of the features, so the model learns to recognise
    words from only some of their n-grams.
    """
    parameters = np.append(np.zeros(n_features), _logit(prior))
    first_moment, second_moment = np.zeros((2, n_features + 1))
    rng = np.random.default_rng(0)
    for step, positive_batch, unlabelled_batch in zip(
        range(1, steps + 1),
        cycle(_split_into_batches(positives)),
        cycle(_split_into_batches(unlabelled)),
    ):
        batch = _Batch.of(
            pa.concat_arrays(positive_batch.chunks + unlabelled_batch.chunks)
        )
        is_positive = np.arange(batch.n_texts) < len(positive_batch)
        toxic_loss_weights = prior * is_positive / len(positive_batch)
        clean_loss_weights = ~is_positive / len(unlabelled_batch) - toxic_loss_weights
        tolerance = 3 * np.sqrt(
            prior * (1 / len(unlabelled_batch) - 1 / len(unlabelled))
        )

        # Check the non-negativity constraint without dropout, to match the model used at inference.
        is_risk_negative = (
            clean_loss_weights @ batch.scores(parameters[:-1], parameters[-1])[0]
            < -tolerance
        )
        keep_mask = is_risk_negative | (rng.random(n_features) >= dropout)
        scores, passage_weights = batch.scores(
            parameters[:-1] * keep_mask, parameters[-1]
        )
        logit_grad = (
            scores
            * (1 - scores)
            * (
                -clean_loss_weights
                if is_risk_negative
                else clean_loss_weights - toxic_loss_weights
            )
        )
        weight_grad = (
            np.bincount(
                batch.feature,
                np.repeat(logit_grad[batch.text] * passage_weights, batch.sizes),
                n_features,
            )
            * keep_mask
        )
        gradient = np.append(
            weight_grad + weight_decay * parameters[:-1], logit_grad.sum()
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        step_size = learning_rate * (1 - step / steps)
        parameters -= (
            step_size
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


class _Batch(NamedTuple):
    """A mini-batch: each passage's `text` index and feature count (`sizes`), plus the flattened `feature` indices."""

    n_texts: int
    text: np.ndarray
    sizes: np.ndarray
    feature: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Batch:
        arrays = (
            texts.value_parent_indices(),
            texts.flatten().value_lengths(),
            texts.flatten().flatten(),
        )
        return cls(len(texts), *(array.to_numpy().astype(np.int64) for array in arrays))

    def scores(self, weights: np.ndarray, bias: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and each passage's max-pooling weight: split evenly among top passages, else 0."""
        margins = np.add.reduceat(
            weights.take(self.feature), lengths_to_offsets(self.sizes)[:-1]
        )
        max_margins = np.zeros(self.n_texts)
        np.maximum.at(max_margins, self.text, margins)
        is_max = margins == max_margins[self.text]
        return (
            _sigmoid(bias + max_margins),
            is_max / np.bincount(self.text, is_max)[self.text],
        )


def _split_into_batches(texts: pa.ChunkedArray) -> list[pa.ChunkedArray]:
    n_entries = len(pc.list_flatten(pc.list_flatten(texts)))
    boundaries = (
        np.linspace(0, len(texts), min(n_entries // _BATCH_ENTRIES + 1, len(texts)) + 1)
        .round()
        .astype(int)
    )
    return [texts[start:stop] for start, stop in pairwise(boundaries)]


def _minhash_signatures(documents: DataFrame) -> DataFrame:
    """Return `text_hash` and `bands` for one text per non-null `doc_id`, to deduplicate without shuffling texts."""
    bands = map_texts(_minhash_band_keys, text_or_empty(), "array<long>")
    signature = F.struct(
        F.xxhash64(text_or_empty()).alias("text_hash"), bands.alias("bands")
    ).alias("signature")
    signatures = documents.filter("doc_id IS NOT NULL").select("doc_id", signature)
    return (
        signatures.groupBy("doc_id")
        .agg(F.max("signature").alias("signature"))
        .select("doc_id", "signature.*")
    )


def _minhash_band_keys(texts: pa.Array) -> pa.Array:
    """Compute MinHash band keys over word trigrams. Exact duplicates share all bands, and near duplicates some."""
    words = split_words(texts)
    vocabulary, codes = words.distinct()
    has_words = np.diff(words.offsets) > 0
    starts = words.offsets[:-1][has_words]
    shingles = hashes = hash_strings(vocabulary, 0)[codes]
    for _ in range(2):
        previous = np.roll(shingles, 1)
        previous[starts] = 0
        shingles = hashes + mix64(previous)

    keys = np.tile(np.arange(_BANDS, dtype=np.uint64), (len(texts), 1))
    for hash_idx, multiplier in enumerate(
        mix64(np.arange(_BANDS * _BAND_HASHES, dtype=np.uint64)) | 1
    ):
        band = has_words, hash_idx % _BANDS
        keys[band] = mix64(
            keys[band] ^ np.minimum.reduceat(shingles * multiplier, starts)
        )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * _BANDS, keys.ravel().view(np.int64)
    )


def _drop_near_duplicates(signatures: DataFrame) -> DataFrame:
    """Return `positive`, `doc_id` and `text_hash` for texts that share no band with a smaller id of the same label."""
    band_entries = signatures.selectExpr(
        "positive", "struct(doc_id, text_hash) AS text", "explode(bands) AS band"
    )
    first_per_band = band_entries.groupBy("positive", "band").agg(
        F.min("text").alias("text")
    )
    return (
        first_per_band.groupBy("positive", "text")
        .count()
        .filter(F.col("count") == _BANDS)
        .select("positive", "text.*")
    )


def _draw_sample(
    documents: DataFrame, confirmed: DataFrame, max_positives: int, max_unlabelled: int
) -> DataFrame:
    """Return `doc_id`, `positive` and `text` for both samples. The unlabelled sample may include confirmed documents."""
    signatures = checkpoint(_minhash_signatures(documents))

    def sample_distinct(candidates: DataFrame, limit: int, positive: bool) -> DataFrame:
        deduplicated = _drop_near_duplicates(
            candidates.withColumn("positive", F.lit(positive))
        )
        return deduplicated.orderBy(F.xxhash64("doc_id", "positive")).limit(limit)

    positives = sample_distinct(
        signatures.join(confirmed.select("doc_id").distinct(), "doc_id"),
        max_positives,
        True,
    )
    sampled_keys = positives.union(sample_distinct(signatures, max_unlabelled, False))
    texts = documents.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )
    texts = texts.join(F.broadcast(sampled_keys), ["doc_id", "text_hash"])
    return checkpoint(
        texts.groupBy("doc_id", "positive").agg(F.max("text").alias("text"))
    )


def _select_features(
    sample: DataFrame, n_positive: int, n_unlabelled: int
) -> np.ndarray:
    """Select all features that are significantly overrepresented among confirmed documents, using a G-test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            words = split_words(batch["text"])
            word_idx, feature_idx, features = _match_word_features(words)
            text_idx, feature_idx = _distinct_pairs(words.owners[word_idx], feature_idx)
            is_positive = batch["positive"].to_numpy(zero_copy_only=False)[text_idx]
            counts = [
                np.bincount(feature_idx[mask], minlength=len(features))
                for mask in (is_positive, ~is_positive)
            ]
            yield pa.record_batch([features, *counts], ["feature", "p", "u"])

    feature_counts = sample.mapInArrow(count_features, "feature long, p long, u long")
    feature_counts = feature_counts.groupBy("feature").agg(
        F.sum("p").alias("p"), F.sum("u").alias("u")
    )
    positive_rate = n_positive / (n_positive + n_unlabelled)
    p, u = F.col("p"), F.col("u")
    g_statistic = 2 * (
        p * F.log(p / (p + u) / positive_rate)
        + u * F.log(F.greatest(u, F.lit(1)) / (p + u) / (1 - positive_rate))
    )
    significant = feature_counts.filter(
        (p > positive_rate * (p + u)) & (g_statistic >= _MIN_CHI_SQUARED)
    )
    return (
        significant.orderBy(g_statistic.desc(), "feature")
        .select("feature")
        .toArrow()["feature"]
        .to_numpy()
    )


def _extract_passage_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (passage, feature) matches as two index arrays, and the passage offsets of each text."""
    words = split_words(texts)
    stride = PASSAGE_WORDS // 2
    offsets = lengths_to_offsets(np.diff(words.offsets) // stride + 1)
    word_idx, feature_idx, _ = _match_word_features(words, features)
    text_idx = words.owners[word_idx]
    passage_idx = offsets[text_idx] + (word_idx - words.offsets[text_idx]) // stride
    return (
        *_distinct_pairs(
            np.append(passage_idx, np.maximum(passage_idx - 1, offsets[text_idx])),
            np.tile(feature_idx, 2),
        ),
        offsets,
    )


def _distinct_pairs(
    row_idx: np.ndarray, feature_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs, _ = np.unique(row_idx << 32 | feature_idx, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _match_word_features(
    words: WordBatch, features: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (word, feature) matches as two index arrays, and `features`, which defaults to all features found."""
    vocabulary, codes = words.distinct()
    vocab_idx, keys = _hash_word_features(vocabulary)
    if features is None:
        features = pc.unique(keys).to_numpy()
    match_idx = pc.index_in(keys, pa.array(features)).fill_null(-1).to_numpy()
    match_counts = np.bincount(vocab_idx[match_idx >= 0], minlength=len(vocabulary))
    feature_idx = match_idx[match_idx >= 0][
        concat_ranges(lengths_to_offsets(match_counts)[codes], match_counts[codes])
    ]
    return np.repeat(np.arange(len(codes)), match_counts[codes]), feature_idx, features


def _hash_word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending word indices and their feature keys: each normalised word's hash, then its byte n-grams."""
    normalised = pc.utf8_trim(pc.utf8_lower(vocabulary.cast(pa.string())), _PUNCTUATION)
    padded = pc.binary_join_element_wise(" ", normalised, " ", "")
    lengths = pc.binary_length(padded).to_numpy()
    n_features = 1 + np.maximum(lengths - FRAGMENT_BYTES + 1, 0)
    byte_values = np.frombuffer(padded.buffers()[2] or b"", np.uint8)

    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], n_features - 1)
    ngrams = sum(
        byte_values[starts + shift].astype(np.int64) << 8 * shift
        for shift in range(FRAGMENT_BYTES)
    )
    keys = np.insert(
        ngrams,
        lengths_to_offsets(n_features - 1)[:-1],
        hash_strings(normalised, 0).view(np.int64),
    )
    return np.repeat(np.arange(len(vocabulary)), n_features), keys


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _logit(probability: float) -> float:
    return float(np.log(probability + 1e-12) - np.log(1 - probability + 1e-12))
