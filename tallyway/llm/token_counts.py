"""Single-pass token counting without shuffling pre-tokens.

Each pre-token's length in tokens is looked up in a two-tier cache: first a broadcast hash table of
frequent pre-tokens, then a worker-local cache that calls the tokenizer on a miss.
Caching affects only performance, never the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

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
    slice_text_batches,
)
from tallyway.llm.columns import document_identity, total_text_bytes, text_or_empty
from tallyway.llm.hash_table import HashTable
from tallyway.llm.pretokens import CachingEncoder, broadcast_encoder

_SAMPLE_TASKS = 4
_MIN_SAMPLE_DIVISOR = 10
_LENGTH_TYPE = np.int8


def with_token_counts(
    documents: DataFrame,
    tokenizer_path: str,
    sample_bytes: int = 32 << 20,
    max_frequent: int = 1 << 20,
) -> DataFrame:
    """Add `n_tokens`, the number of tokens in the full text, with no special tokens added.

    Null and empty texts have 0 tokens, and every row is counted, including duplicates. The broadcast table
    holds at most `max_frequent` pre-tokens at 14 bytes each, taken from a sample of about `sample_bytes`.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    frequent_table = _sample_frequent_token_counts(
        documents, get_encoder, sample_bytes, max_frequent // _SAMPLE_TASKS
    )
    get_frequent_table = broadcast_worker_singleton(
        spark, HashTable, frequent_table.keys, frequent_table.values
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        pretokens = get_encoder().vocabulary.split(texts)
        distinct, codes = pretokens.distinct()
        keys = hash_strings(distinct, 0)
        lengths = get_frequent_table().get(keys)
        is_miss = lengths < 0
        lengths[is_miss] = pc.list_value_length(
            get_encoder().encode(distinct.filter(is_miss), keys[is_miss])
        )
        return pa.array(np.diff(lengths_to_offsets(lengths[codes])[pretokens.offsets]))

    return documents.withColumn(
        "n_tokens", map_texts(count_tokens, text_or_empty(), "long")
    )


def _sample_frequent_token_counts(
    documents: DataFrame,
    get_encoder: Callable[[], CachingEncoder],
    sample_bytes: int,
    max_per_task: int,
) -> HashTable:
    """Build a table of token counts for the most frequent pre-tokens in each partition of a sample of the texts."""

    def find_top_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = [
            get_encoder().vocabulary.split(batch["text"]).values
            for batch in slice_text_batches(batches)
        ]
        pretokens, counts = (
            pa.chunked_array(chunks, pa.large_binary()).value_counts().flatten()
        )
        counts = counts.to_numpy()
        top_indices = np.argsort(-counts)[:max_per_task]
        pretokens = pretokens.take(top_indices[counts[top_indices] > 1])
        keys = hash_strings(pretokens, 0)
        lengths = pc.list_value_length(get_encoder().encode(pretokens, keys))
        yield pa.record_batch({"key": keys.view(np.int64), "length": lengths})

    sample_divisor = max(
        total_text_bytes(documents) // sample_bytes, _MIN_SAMPLE_DIVISOR
    )
    sample = documents.filter(
        F.pmod(F.xxhash64(document_identity()), F.lit(sample_divisor)) == 0
    ).select(text_or_empty().alias("text"))
    candidates = (
        sample.distinct()
        .coalesce(_SAMPLE_TASKS)
        .mapInArrow(find_top_pretokens, "key long, length long")
    )
    entries = candidates.filter(F.col("length") <= np.iinfo(_LENGTH_TYPE).max).toArrow()
    keys, first_indices = np.unique(
        entries["key"].to_numpy().view(np.uint64), return_index=True
    )
    return HashTable.of(
        keys, entries["length"].to_numpy()[first_indices].astype(_LENGTH_TYPE)
    )
