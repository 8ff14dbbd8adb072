"""Add-one unigram scores from unrounded counts: the baseline that a language model has to beat.

Tokens are those of `language_model`, and are told apart by the same 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyway.llm.batches import (
    hash_strings,
    map_texts,
    lengths_to_offsets,
    broadcast_worker_singleton,
    split_words,
    slice_text_batches,
)
from tallyway.llm.columns import text_or_empty
from tallyway.llm.hash_table import HashTable
from tallyway.llm.language_model import END_TOKEN_KEY
from tallyway.session import checkpoint

# Tokens whose count has a smaller bit length are cheaper to join than to hold in every worker's memory.
_MIN_BITS = 3
# The same worker may also hold a language model's filter, so texts are scored in small slices.
_SCORE_SLICE_BYTES = 1 << 20
_PARTIAL_SCORE_SCHEMA = (
    "struct<n_tokens long, n_known long, log_sum double, rare array<long>>"
)


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return the `count` of each `token` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words, counts = (
                split_words(pc.ascii_lower(batch["text"]))
                .values.value_counts()
                .flatten()
            )
            tokens = hash_strings(words, 0).view(np.int64)
            yield pa.record_batch(
                {
                    "token": np.append(tokens, END_TOKEN_KEY),
                    "count": np.append(counts, len(batch)),
                }
            )

    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "token long, count long"
    )
    return checkpoint(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def unigram_scores(
    documents: DataFrame, counts: DataFrame, max_frequent: int = 1_000_000
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known` (tokens found in `counts`), `train_tokens` and `base_score`.

    The score is the sum of log10((count + 1) / (total count + vocabulary size + 1)) over a text's tokens.
    Null texts are treated as empty, and every row is scored, including duplicates.

    Up to `max_frequent` of the most frequent tokens are looked up in a broadcast table. The remaining
    tokens are joined, so the join has no hot keys.
    """
    histogram = counts.groupBy(F.expr("length(bin(count)) AS bits")).agg(
        F.expr("count(*) AS n_types"),
        F.expr("sum(count) AS n_tokens"),
        F.expr(f"sum(if(token = {END_TOKEN_KEY}, count, 0)) AS n_ends"),
    )
    histogram = sorted(histogram.collect(), reverse=True)
    n_types, n_train, n_ends = (
        sum(bucket[name] for bucket in histogram)
        for name in ("n_types", "n_tokens", "n_ends")
    )
    cumulative_types = accumulate(bucket.n_types for bucket in histogram)
    broadcast_bit_lengths = [
        bucket.bits
        for bucket, n in zip(histogram, cumulative_types)
        if n <= max_frequent and bucket.bits >= _MIN_BITS
    ]
    tokens, token_counts = (
        counts.filter(F.length(F.bin("count")).isin(broadcast_bit_lengths))
        .toArrow()
        .columns
    )
    get_frequent_table = broadcast_worker_singleton(
        documents.sparkSession,
        HashTable.of,
        tokens.to_numpy().view(np.uint64),
        token_counts.to_numpy(),
    )

    def score_frequent(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        vocabulary, codes = words.distinct()
        keys = hash_strings(vocabulary, 0)
        vocab_counts = get_frequent_table().get(keys)
        log_sum = np.bincount(
            words.owners, np.log10(vocab_counts.clip(0) + 1)[codes], len(texts)
        ) + math.log10(n_ends + 1)
        is_rare = (vocab_counts < 0)[codes]
        rare_offsets = lengths_to_offsets(is_rare)[words.offsets]
        rare_tokens = pa.ListArray.from_arrays(
            rare_offsets, keys[codes[is_rare]].view(np.int64)
        )
        n_words = np.diff(words.offsets)
        fields = [
            n_words + 1,
            n_words - np.diff(rare_offsets) + (n_ends > 0),
            log_sum,
            rare_tokens,
        ]
        return pa.StructArray.from_arrays(
            fields, ["n_tokens", "n_known", "log_sum", "rare"]
        )

    partial_scores = checkpoint(
        documents.select(
            F.monotonically_increasing_id().alias("number"),
            F.struct("*").withField("text", F.lit("")).alias("row"),
            map_texts(
                score_frequent,
                text_or_empty(),
                _PARTIAL_SCORE_SCHEMA,
                _SCORE_SLICE_BYTES,
            ).alias("part"),
        )
    )
    rare_scores = (
        partial_scores.select("number", F.explode("part.rare").alias("token"))
        .join(counts, "token")
        .groupBy("number")
        .agg(F.count("*").alias("n_known"), F.expr("sum(log10(count + 1)) AS log_sum"))
    )
    log_total = math.log10(n_train + n_types + 1)
    row = (
        F.col("row")
        .withField("n_tokens", F.col("part.n_tokens"))
        .withField("n_known", F.expr("part.n_known + coalesce(n_known, 0)"))
        .withField("train_tokens", F.lit(n_train).cast("long"))
        .withField(
            "base_score",
            F.expr("part.log_sum + coalesce(log_sum, 0)")
            - F.col("part.n_tokens") * log_total,
        )
    )
    return (
        partial_scores.join(rare_scores, "number", "left")
        .select(row.alias("row"))
        .select("row.*")
        .drop("text")
    )
